"""Table profiles: summaries, missing values, type mixes and per-group statistics.

Several columns are profiled in one pass by reshaping them into a long
``(column, value)`` table, so one aggregate (and one quantile job) covers all
of them instead of one scan per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.numeric import is_missing, nan_to_null
from cargolens.operators.keys import join_on_keys
from cargolens.operators.quantiles import group_quantiles

PROFILE_PROBS = (0.01, 0.05, 0.5, 0.9, 0.95, 0.99)
PROFILE_NAMES = ("q01", "q05", "q50", "q90", "q95", "q99")


def to_long(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str]) -> DataFrame:
    """Reshape ``measures`` (label -> column) into rows ``(keys..., measure, x)``."""
    items = [
        F.struct(F.lit(label).alias("measure"), nan_to_null(F.col(c).cast("double")).alias("x"))
        for label, c in measures.items()
    ]
    return df.select(*keys, F.explode(F.array(*items)).alias("_m")).select(
        *keys, "_m.measure", "_m.x"
    )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    probs: Sequence[float],
    names: Sequence[str],
    moments: Sequence[str] = ("count", "mean", "std", "min", "max"),
) -> DataFrame:
    """Long summary: one row per group and measure with moments and quantiles.

    Null and NaN values are left out; a group and measure with no values keeps
    its row with count 0 and nulls elsewhere.
    """
    long = to_long(df, keys, measures)
    gkeys = [*keys, "measure"]
    agg = {
        "count": F.count("x").alias("count"),
        "mean": F.avg("x").alias("mean"),
        "std": F.stddev_samp("x").alias("std"),
        "min": F.min("x").alias("min"),
        "max": F.max("x").alias("max"),
        "total": F.sum("x").alias("total"),
    }
    moms = long.groupBy(*gkeys).agg(*[agg[m] for m in moments])
    qs = group_quantiles(long, gkeys, "x", probs, names).drop("_n")
    return join_on_keys(moms, qs, gkeys, "left")


def wide_profile(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    probs: Sequence[float] = PROFILE_PROBS,
    names: Sequence[str] = PROFILE_NAMES,
    rows_col: str = "rows",
) -> DataFrame:
    """One row per group: size, then ``<label>_mean, _min, _max, _q..`` per measure."""
    long = summarize(df, keys, measures, probs, names, ("mean", "min", "max"))
    stats = ["mean", "min", "max", *names]
    cols = []
    for label in measures:
        for s in stats:
            cols.append(F.max(F.when(F.col("measure") == label, F.col(s))).alias(f"{label}_{s}"))
    wide = long.groupBy(*keys).agg(*cols)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows_col))
    return join_on_keys(sizes, wide, keys, "left")


def describe(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    names: Sequence[str] = ("q25", "q50", "q75"),
) -> DataFrame:
    """Per column: count, mean, sample std, min, quantiles and max."""
    long = summarize(df, [], {c: c for c in cols}, probs, names)
    return long.select(
        F.col("measure").alias("column"), "count", "mean", "std", "min", *names, "max"
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: missing (null, or NaN in floating columns), present and missing %."""
    dtypes = dict(df.dtypes)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(c, dtypes[c])).alias(f"m_{i}") for i, c in enumerate(df.columns)],
    )
    long = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(df.columns)]
            )
        ).alias("_p"),
    )
    return long.select(
        "_p.column",
        "_p.missing",
        (F.col("_rows") - F.col("_p.missing")).alias("present"),
        F.try_divide(F.lit(100.0) * F.col("_p.missing"), F.col("_rows")).alias("pct"),
    )


def value_kind(c: str | F.Column) -> F.Column:
    """'empty', 'integer', 'decimal' or 'text' for a trimmed string; null stays null."""
    s = F.btrim(F.col(c) if isinstance(c, str) else c)
    return (
        F.when(s == "", "empty")
        .when(s.rlike(r"^[+-]?[0-9]+\z"), "integer")
        .when(s.rlike(r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"), "decimal")
        .when(s.isNotNull(), "text")
    )


def mixed_kinds(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per string column and value kind: count, and whether the column mixes kinds."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), value_kind(c).alias("kind")) for c in cols])).alias("_p")
    ).select("_p.column", "_p.kind").where(F.col("kind").isNotNull())
    counts = long.groupBy("column", "kind").agg(F.count(F.lit(1)).alias("values"))
    mixed = counts.groupBy("column").agg(
        (F.count_if(F.col("kind") != "empty") > 1).alias("mixed")
    )
    return counts.join(F.broadcast(mixed), "column")


def glimpse(df: DataFrame, exclude_from_repeats: Sequence[str] = ()) -> DataFrame:
    """Per column: SQL type, missing and distinct counts, numeric range, a sample
    value, and the table's repeated rows (rows minus distinct rows over all
    columns but ``exclude_from_repeats``).

    Distinct values are counted column by column, each from a scan of that column
    alone. Counting them in one aggregate would copy every row once for each column.
    """
    dtypes = dict(df.dtypes)
    cols = df.columns
    present = {c: F.when(~is_missing(c, dtypes[c]), F.col(c)) for c in cols}
    stats = df.agg(
        *[F.count_if(is_missing(c, dtypes[c])).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.min(present[c]).alias(f"lo_{i}") for i, c in enumerate(cols) if dtypes[c] == "double"],
        *[F.max(present[c]).alias(f"hi_{i}") for i, c in enumerate(cols) if dtypes[c] == "double"],
        *[F.any_value(present[c], True).cast("string").alias(f"s_{i}") for i, c in enumerate(cols)],
    )
    values = [df.select(present[c].alias("value")).distinct().agg(F.lit(i).alias("i"), F.count("value").alias("n")) for i, c in enumerate(cols)]
    distinct = reduce(DataFrame.union, values).agg(*[F.sum(F.when(F.col("i") == i, F.col("n"))).alias(f"d_{i}") for i in range(len(cols))])
    payload = [c for c in cols if c not in exclude_from_repeats]
    repeats = df.groupBy(*payload).agg(F.count(F.lit(1)).alias("_c")).agg(
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("repeats")
    )
    items = []
    for i, c in enumerate(cols):
        is_num = dtypes[c] == "double"
        items.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(dtypes[c]).alias("data_type"),
                F.col(f"m_{i}").alias("missing"),
                F.col(f"d_{i}").alias("distinct"),
                (F.round(F.col(f"lo_{i}"), 3) if is_num else F.lit(None).cast("double")).alias("min"),
                (F.round(F.col(f"hi_{i}"), 3) if is_num else F.lit(None).cast("double")).alias("max"),
                F.col(f"s_{i}").alias("sample"),
            )
        )
    long = stats.join(F.broadcast(distinct)).select(F.explode(F.array(*items)).alias("_p")).select("_p.*")
    return (
        long.withColumn("_one", F.lit(1))
        .join(F.broadcast(repeats.withColumn("_one", F.lit(1))), "_one")
        .drop("_one")
    )
