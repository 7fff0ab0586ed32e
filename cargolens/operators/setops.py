"""Set operations: union by column name, multiset equality and row-wise differences of tables.

Tables are compared by fingerprints first: sums of row hashes do not depend on the
order of rows and merge over partitions, so no row is shuffled for them. Two
sums under different seeds, 128 bits, tell apart any tables met in practice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 256


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns absent from a frame become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _fingerprint(df: DataFrame) -> list[Column]:
    """Number of rows and two order-free sums of their hashes."""
    # A hash skips nulls, so each row also says which of its columns are null.
    gaps = F.concat(F.lit(""), *[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in df.columns])
    row = [gaps, *[F.col(f"`{c}`") for c in df.columns]]
    sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return [F.count("*").alias("rows"), *sums]


def tables_equal(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, ``equal``: same column names and types and the same multiset of rows.

    Row order is ignored; repeats count; nulls equal nulls, NaN equals NaN and 0.0
    equals -0.0.
    """
    spark = a.sparkSession
    if [(f.name, f.dataType) for f in a.schema] != [(f.name, f.dataType) for f in b.schema]:
        return spark.range(1).select(F.lit(False).alias("equal"))
    both = a.agg(*_fingerprint(a)).unionByName(b.agg(*_fingerprint(b)))
    return both.distinct().agg((F.count("*") == 1).alias("equal"))


def changed_rows(old: DataFrame, new: DataFrame, key: str, part: str, slices: int = SLICES) -> DataFrame:
    """Rows that differ between two versions of a table, matched by ``key``.

    ``part`` is a column that a key keeps in both versions, such as a month. Rows fall
    into buckets by part and key; only buckets whose fingerprints differ are then
    compared row by row, so what stayed the same is never shuffled. The list of
    differing buckets has at most ``slices`` entries for each part.

    Returns the key, the part, ``change`` (``removed``, ``added`` or ``changed``) and
    ``columns``, the names of differing columns in text order, null unless changed.
    Nulls equal nulls and NaN equals NaN; text compares exactly.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(slices)).alias("_slice")
    sums = [t.groupBy(F.col(part).alias("_part"), bucket).agg(*_fingerprint(t)) for t in (old, new)]
    differ = sums[0].unionByName(sums[1]).groupBy("_part", "_slice", "rows", "sum_1", "sum_2").count()
    differ = differ.where("count = 1").select("_part", "_slice").distinct()

    def rows(table: DataFrame, side: str) -> DataFrame:
        own = table.select(F.col(part).alias("_own"), bucket, F.struct(*[f"`{c}`" for c in table.columns]).alias(side))
        found = own.join(F.broadcast(differ), F.col("_own").eqNullSafe(F.col("_part")) & (own["_slice"] == differ["_slice"]), "left_semi")
        return found.select(F.col(f"{side}.{key}").alias(key), F.col("_own").alias(f"{side}_part"), side)

    pairs = rows(old, "old").join(rows(new, "new"), key, "full")
    unequal = [
        F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in sorted(old.columns)
    ]
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("changed")
    found = pairs.select(
        key, F.coalesce("new_part", "old_part").alias(part), change.alias("change"), F.array_compact(F.array(*unequal)).alias("columns")
    )
    return found.where("change != 'changed' OR size(columns) > 0").withColumn(
        "columns", F.when(F.col("change") == "changed", F.col("columns"))
    )
