"""Outlier flags and filters: global z-scores, global quantile cutoffs and
per-group quantile trims, clipping and median replacement.

Group bounds are small aggregate tables joined back to the rows with a
null-safe equi-join; the rows themselves are never gathered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.functions.numeric import nan_to_null
from cargolens.operators.keys import join_on_keys
from cargolens.operators.quantiles import group_quantiles


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row of ``df``.

    The single row is broadcast, so this costs one scan of ``df`` and no shuffle.
    """
    return (
        df.withColumn("_one", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left")
        .drop("_one")
    )


def zscore_flags(
    df: DataFrame, cols: Sequence[str], sigma: float = 3.0, suffix: str = "_out"
) -> DataFrame:
    """Flag ``|x - mean| > sigma * std`` per column (sample std, strict).

    Statistics use each column's non-null, non-NaN values over the whole table.
    Nulls, and columns whose std is null or zero, flag nothing.
    """
    stats = df.agg(
        *[F.avg(nan_to_null(c)).alias(f"_m_{c}") for c in cols],
        *[F.stddev_samp(nan_to_null(c)).alias(f"_s_{c}") for c in cols],
    )
    out = attach_row(df, stats)
    flags = {}
    for c in cols:
        x, m, s = nan_to_null(c), F.col(f"_m_{c}"), F.col(f"_s_{c}")
        flags[f"{c}{suffix}"] = F.coalesce(
            (s > 0) & (F.abs(x - m) > F.lit(float(sigma)) * s), F.lit(False)
        )
    return out.withColumns(flags).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def drop_flagged(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Drop rows with any true flag; null flags do not count."""
    any_flag = F.lit(False)
    for c in flag_cols:
        any_flag = any_flag | F.coalesce(F.col(c), F.lit(False))
    return df.where(~any_flag)


def quantile_bounds(
    df: DataFrame, keys: Sequence[str], value: str, lo: float, hi: float
) -> DataFrame:
    """Per-group exact quantiles ``lo`` and ``hi`` of ``value``: keys, _lo, _hi."""
    return group_quantiles(df, keys, value, [lo, hi], ["_lo", "_hi"]).drop("_n")


def keep_within_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    lo: float,
    hi: float,
    floor: float | None = None,
) -> DataFrame:
    """Keep rows with ``max(q_lo, floor) <= value <= q_hi`` of their group.

    Bounds are computed on ``df`` itself; rows with a missing value are dropped.
    """
    bounds = quantile_bounds(df, keys, value, lo, hi)
    low = F.col("_lo") if floor is None else F.greatest(F.col("_lo"), F.lit(float(floor)))
    x = nan_to_null(F.col(value))
    return (
        join_on_keys(df, bounds, keys)
        .where((x >= low) & (x <= F.col("_hi")))
        .drop("_lo", "_hi")
    )


def winsorize(
    df: DataFrame, keys: Sequence[str], value: str, lo: float = 0.005, hi: float = 0.995
) -> DataFrame:
    """Clip ``value`` to its group's ``lo`` and ``hi`` quantiles; nulls stay null."""
    bounds = quantile_bounds(df, keys, value, lo, hi)
    x = nan_to_null(F.col(value))
    clipped = (
        F.when(x < F.col("_lo"), F.col("_lo"))
        .when(x > F.col("_hi"), F.col("_hi"))
        .otherwise(x)
    )
    return (
        join_on_keys(df, bounds, keys, "left")
        .withColumn(value, clipped)
        .drop("_lo", "_hi")
    )


def replace_tails_with_median(
    df: DataFrame, keys: Sequence[str], value: str, lo: float = 0.005, hi: float = 0.995
) -> DataFrame:
    """Replace the low tail by the group median, then the high tail by the median
    recomputed after that first replacement. Bounds come from the original values.
    """
    stats = group_quantiles(df, keys, value, [lo, hi, 0.5], ["_lo", "_hi", "_m1"]).drop("_n")
    x = nan_to_null(F.col(value))
    step1 = join_on_keys(df, stats, keys, "left").withColumns(
        {
            "_high": x > F.col("_hi"),
            value: F.when(x < F.col("_lo"), F.col("_m1")).otherwise(x),
        }
    )
    m2 = group_quantiles(step1, keys, value, [0.5], ["_m2"]).drop("_n")
    return (
        join_on_keys(step1, m2, keys, "left")
        .withColumn(value, F.when(F.col("_high"), F.col("_m2")).otherwise(F.col(value)))
        .drop("_lo", "_hi", "_m1", "_m2", "_high")
    )


def quantile_cutoff_report(
    df: DataFrame, cols: Sequence[str], p: float = 0.999
) -> DataFrame:
    """Per column: the ``p`` quantile cutoff and how many values exceed it.

    Only columns with at least one value above the cutoff get a row.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("x")) for c in cols])
        ).alias("_p")
    ).select("_p.column", "_p.x")
    cut = group_quantiles(long, ["column"], "x", [p], ["cutoff"], count_name="_n")
    counted = (
        join_on_keys(long.where(F.col("x").isNotNull()), cut, ["column"])
        .groupBy("column", "cutoff", "_n")
        .agg(F.count_if(F.col("x") > F.col("cutoff")).alias("outliers"))
    )
    return counted.where(F.col("outliers") > 0).select(
        "column",
        "cutoff",
        "outliers",
        (F.lit(100.0) * F.col("outliers") / F.col("_n")).alias("pct"),
    )
