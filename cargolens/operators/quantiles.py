"""Exact and approximate quantiles per group.

Exact quantiles use linear interpolation at 0-based position ``p * (n - 1)`` of the
sorted values: ``x[lo] + (x[hi] - x[lo]) * frac``.

Spark's built-in ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a hot group (one HS code can hold a tenth of all rows)
would have to fit in one task's memory. Instead this operator

1. cuts each group just below and just above each wanted quantile, at approximate
   quantiles from mergeable sketches,
2. counts the values between cuts, which tells exactly where each wanted rank lies,
   however good the cuts are, and
3. sorts only the values of those slices, a bounded share of each group.

Every step is a distributed aggregate, window or join; nothing is collected. Rows
are shuffled only if they lie in a wanted slice. Groups of all sizes take the same
steps. All three steps read the values, so these are written once to the shared
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.numeric import nan_to_null
from cargolens.operators.keys import CONST_KEY, join_on_keys, with_group_keys
from cargolens.session import cut_lineage

DEFAULT_SLICES = 256
SLICE_ACCURACY = 1000
# Statistics of at most this many groups go to every task.
BROADCAST_GROUPS = 20_000


def _names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is None:
        return [f"q{p}" for p in probs]
    if len(names) != len(probs):
        raise ValueError("one name per probability")
    return list(names)


def _interpolate(pos, lo, hi):
    frac = pos - F.floor(pos)
    return lo + (hi - lo) * frac


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    *,
    slices: int = DEFAULT_SLICES,
    count_name: str = "_n",
) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per group of ``keys``.

    Null and NaN values are left out; a null key is its own group. Returns one
    row per group with at least one value: the keys, ``count_name`` (number of
    values) and one column per probability. The slice around a wanted quantile
    holds about one of ``slices`` equal parts of its group.
    """
    names = _names(probs, names)
    df, gkeys = with_group_keys(df, keys)
    values = cut_lineage(
        df.where(F.col(value).isNotNull())
        .select(*gkeys, nan_to_null(F.col(value).cast("double")).alias("_v"))
        .where(F.col("_v").isNotNull())
    )
    cuts = sorted({min(max(p + side / (2 * slices), 0.0), 1.0) for p in probs for side in (-1, 1)})
    stats = cut_lineage(
        values.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", cuts, SLICE_ACCURACY).alias("_cuts"))
    )
    # One row for each group, which Spark cannot know before it has planned the joins.
    small = F.broadcast if stats.count() <= BROADCAST_GROUPS else lambda few: few
    slice_no = F.size(F.filter("_cuts", lambda cut: cut < F.col("_v")))
    sliced = join_on_keys(values, small(stats), gkeys).select(*gkeys, "_v", "_n", slice_no.alias("_s"))

    positions = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranks = [edge(pos).cast("bigint") + 1 for pos in positions for edge in (F.floor, F.ceil)]

    def held(end, count):
        return [(rank <= F.col(end)) & (rank > F.col(end) - F.col(count)) for rank in ranks]

    upto = Window.partitionBy(*gkeys).orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sliced.groupBy(*gkeys, "_n", "_s").agg(F.count(F.lit(1)).alias("_sc")).withColumn("_send", F.sum("_sc").over(upto))
    wanted = sizes.where(reduce(or_, held("_send", "_sc"))).select(*gkeys, "_s", (F.col("_send") - F.col("_sc")).alias("_off"))

    running = Window.partitionBy(*gkeys, "_s").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = join_on_keys(sliced, small(wanted), [*gkeys, "_s"]).groupBy(*gkeys, "_n", "_s", "_off", "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranked = near.withColumn("_end", F.col("_off") + F.sum("_c").over(running))
    found = held("_end", "_c")
    picked = ranked.where(reduce(or_, found)).groupBy(*gkeys).agg(
        F.first("_n").alias("_n"), *[F.max(F.when(here, F.col("_v"))).alias(f"_r{i}") for i, here in enumerate(found)]
    )
    result = small(picked.select(*gkeys, "_n", *[
        _interpolate(pos, F.col(f"_r{2 * j}"), F.col(f"_r{2 * j + 1}")).alias(name)
        for j, (pos, name) in enumerate(zip(positions, names))
    ]))
    result = result.withColumnRenamed("_n", count_name)
    if not keys:
        result = result.drop(CONST_KEY)
    return result


def group_quantiles_approx(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    *,
    accuracy: int = 10000,
    count_name: str = "_n",
) -> DataFrame:
    """Approximate quantiles per group with mergeable sketches.

    Each result is a value of the group whose rank is within ``n / accuracy`` of
    the exact rank; sketches merge map-side, so hot groups cost no more than
    others.
    """
    names = _names(probs, names)
    df, gkeys = with_group_keys(df, keys)
    v = nan_to_null(F.col(value).cast("double"))
    agg = (
        df.select(*gkeys, v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*gkeys)
        .agg(
            F.count(F.lit(1)).alias(count_name),
            F.percentile_approx("_v", list(probs), accuracy).alias("_q"),
        )
    )
    result = agg.select(
        *gkeys, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    )
    if not keys:
        result = result.drop(CONST_KEY)
    return result
