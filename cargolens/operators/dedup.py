"""Deduplication: distinct payloads, first row per key and repeat statistics.

All three are hash aggregates with map-side combine, so repeated rows collapse
before the shuffle and no group is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_payload(
    df: DataFrame, payload: Sequence[str], id_col: str = "record_id"
) -> DataFrame:
    """One row per distinct payload, represented by the smallest ``id_col``.

    Grouping is null-safe and NaN equals NaN; the id is not part of the payload.
    """
    return df.groupBy(*payload).agg(F.min(id_col).alias(id_col))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Sequence[str],
    nulls_last: bool = True,
    count_col: str | None = None,
) -> DataFrame:
    """Per group of ``keys`` keep the row that sorts first by ``order``.

    ``order`` columns sort ascending, nulls last when ``nulls_last``; the
    remaining columns of ``keep`` are taken from that row. The winning row is
    found with ``min`` over a struct, a mergeable aggregate.
    """
    parts = []
    for c in order:
        if nulls_last:
            parts.append(F.col(c).isNull().alias(f"_null_{c}"))
        parts.append(F.col(c).alias(f"_ord_{c}"))
    parts += [F.col(c).alias(f"_keep_{c}") for c in keep]
    aggs = [F.min(F.struct(*parts)).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys]
    for c in order:
        if c not in keys and c not in keep:
            cols.append(F.col(f"_first._ord_{c}").alias(c))
    cols += [F.col(f"_first._keep_{c}").alias(c) for c in keep if c not in keys]
    if count_col:
        cols.append(count_col)
    return out.select(*cols)


def duplicate_stats(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Rows, distinct groups, repeats after the first of each group, and their share."""
    groups = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("_c"))
    return groups.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("groups"),
    ).select(
        "rows",
        "groups",
        (F.col("rows") - F.col("groups")).alias("repeats"),
        F.try_divide(F.lit(100.0) * (F.col("rows") - F.col("groups")), F.col("rows")).alias("pct"),
    )
