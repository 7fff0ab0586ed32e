"""Seeded, partitioning-independent splits, samples and shards.

Row order comes from a seeded 64-bit hash of a row id, so membership depends
only on the seed and the ids, never on how the data is partitioned.

Ranking rows inside a group by that hash is done without a per-group window:
the hash's top bits cut every group into equal slices (the hash is uniform),
a small table of slice sizes gives each slice's offset, and a window ranks rows
inside one slice. A hot stratum is therefore spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.operators.keys import CONST_KEY, join_on_keys, with_group_keys

SLICE_BITS = 12


def seeded_hash(id_col: str | Column, seed: int) -> Column:
    """Seeded 64-bit hash of a row id: the row's random sort key."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.xxhash64(F.lit(int(seed)), c)


def hash_rank(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    seed: int,
    rank_col: str = "_rank",
    size_col: str | None = None,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """1-based rank of each row within its group, in seeded hash order.

    Ties in the hash are broken by ``id_col``. Adds ``size_col`` (group size)
    when given.
    """
    df, gkeys = with_group_keys(df, keys)
    h = df.withColumn("_h", seeded_hash(id_col, seed)).withColumn(
        "_hs", F.shiftright("_h", 64 - slice_bits)
    )
    before = Window.partitionBy(*gkeys).orderBy("_hs").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*gkeys)
    sizes = h.groupBy(*gkeys, "_hs").agg(F.count(F.lit(1)).alias("_hc"))
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_hc").over(before), F.lit(0)))
    if size_col:
        sizes = sizes.withColumn(size_col, F.sum("_hc").over(whole))
    sizes = sizes.drop("_hc")
    inner = Window.partitionBy(*gkeys, "_hs").orderBy("_h", id_col)
    out = (
        join_on_keys(h, sizes, [*gkeys, "_hs"])
        .withColumn(rank_col, F.col("_off") + F.row_number().over(inner))
        .drop("_h", "_hs", "_off")
    )
    if not keys:
        out = out.drop(CONST_KEY)
    return out


def _fraction(x: float) -> Fraction:
    return Fraction(x).limit_denominator(1_000_000)


def exact_quotas(
    sizes: DataFrame, keys: Sequence[str], size_col: str, fraction: float, quota_col: str
) -> DataFrame:
    """Largest-remainder quotas: ``floor(f * N)`` rows spread over the strata.

    Each stratum of n rows gets ``floor(f * n)``; the remaining rows go one each
    to the strata with the largest fractional part of ``f * n``, ties by the
    smaller stratum key. Integer arithmetic keeps ``f * n`` exact.
    ``sizes`` has one row per stratum, so the window over it is small.
    """
    fr = _fraction(fraction)
    num, den = fr.numerator, fr.denominator
    n = F.col(size_col)
    whole = Window.partitionBy()
    base = F.floor(n * num / den).cast("bigint")
    rem = (n * num) % den
    order = [F.desc("_rem")] + [F.asc_nulls_first(k) for k in keys]
    with_base = sizes.withColumns({"_base": base, "_rem": rem})
    total = F.floor(F.sum(n).over(whole) * num / den).cast("bigint")
    extra = total - F.sum("_base").over(whole)
    ranked = with_base.withColumn("_extra", extra).withColumn(
        "_order", F.row_number().over(Window.partitionBy().orderBy(*order))
    )
    return ranked.withColumn(
        quota_col,
        F.col("_base") + F.when(F.col("_order") <= F.col("_extra"), 1).otherwise(0),
    ).drop("_base", "_rem", "_extra", "_order")


def stratified_split(
    df: DataFrame,
    stratum: str,
    id_col: str,
    fraction: float = 0.8,
    seed: int = 42,
    first: str = "train",
    second: str = "test",
    split_col: str = "split",
) -> DataFrame:
    """Exact proportional split by ``stratum``: ``floor(f * N)`` rows get ``first``."""
    ranked = hash_rank(df, [stratum], id_col, seed, "_rank")
    sizes = ranked.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    quotas = exact_quotas(sizes, [stratum], "_n", fraction, "_quota").drop("_n")
    return (
        join_on_keys(ranked, quotas, [stratum])
        .withColumn(split_col, F.when(F.col("_rank") <= F.col("_quota"), first).otherwise(second))
        .drop("_rank", "_quota")
    )


def three_way_split(
    df: DataFrame,
    id_col: str,
    seed: int = 42,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.15,
    split_col: str = "split",
) -> DataFrame:
    """Exact sizes: test gets ``N - floor((1-t) N)``; of the rest M, validation
    gets ``M - floor((1-v) M)`` and train the remainder."""
    keep = _fraction(1 - test_fraction)
    train = _fraction(1 - validation_fraction)
    ranked = hash_rank(df, [], id_col, seed, "_rank", size_col="_n")
    m = F.floor(F.col("_n") * keep.numerator / keep.denominator)
    t = F.floor(m * train.numerator / train.denominator)
    return ranked.withColumn(
        split_col,
        F.when(F.col("_rank") <= t, "train").when(F.col("_rank") <= m, "validation").otherwise("test"),
    ).drop("_rank", "_n")


def uniform_sample(df: DataFrame, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, N)`` distinct rows, uniformly chosen for ``seed``.

    The rows with the ``n`` smallest seeded hashes: a top-k, which Spark runs as
    a per-partition bounded heap merged once, so only ``n`` rows per task move.
    """
    return (
        df.withColumn("_h", seeded_hash(id_col, seed))
        .orderBy("_h", id_col)
        .limit(n)
        .drop("_h")
    )


def assign_shards(
    df: DataFrame,
    id_col: str,
    shards: int = 64,
    batch_size: int = 2048,
    seed: int = 42,
) -> DataFrame:
    """Seeded shard in ``0..shards-1`` and, inside a shard, seeded order cut into
    batches of ``batch_size`` rows (only a shard's last batch may be smaller)."""
    with_shard = df.withColumn(
        "shard", F.pmod(seeded_hash(id_col, seed), F.lit(shards)).cast("int")
    )
    ranked = hash_rank(with_shard, ["shard"], id_col, seed + 1, "_rank")
    return ranked.withColumn(
        "batch_id", F.floor((F.col("_rank") - 1) / batch_size).cast("int")
    ).drop("_rank")
