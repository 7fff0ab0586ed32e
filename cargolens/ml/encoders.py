"""Numeric encoders: standardization and quantile bin edges.

Fitted state is one small row (moments or an edge array) computed by a single
aggregate and broadcast back; nothing but that row leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.operators.quantiles import group_quantiles

MIN_STD = 1e-7


def moments(df: DataFrame, col: str) -> DataFrame:
    """One row: ``_mean`` and ``_var`` (population variance) of ``col``."""
    return df.agg(F.avg(col).alias("_mean"), F.var_pop(col).alias("_var"))


def standardize(df: DataFrame, col: str, out: str, fitted: DataFrame | None = None) -> DataFrame:
    """``(x - mean) / max(sqrt(var_pop), 1e-7)`` with moments fitted on ``df``
    or given in ``fitted``."""
    m = fitted if fitted is not None else moments(df, col)
    joined = df.withColumn("_one", F.lit(1)).join(F.broadcast(m.withColumn("_one", F.lit(1))), "_one")
    z = (F.col(col) - F.col("_mean")) / F.greatest(F.sqrt("_var"), F.lit(MIN_STD))
    return joined.withColumn(out, z).drop("_one", "_mean", "_var")


def quantile_edges_exact(df: DataFrame, col: str, bins: int) -> DataFrame:
    """One row ``edges``: exact quantiles of ``col`` at k / bins, k = 1..bins-1."""
    probs = [k / bins for k in range(1, bins)]
    names = [f"_e{k}" for k in range(1, bins)]
    q = group_quantiles(df, [], col, probs, names)
    return q.select(F.array(*names).alias("edges"))


def quantile_edges_approx(df: DataFrame, col: str, bins: int, accuracy: int = 10000) -> DataFrame:
    """One row ``edges``: approximate quantiles at k / bins from a mergeable sketch."""
    probs = [k / bins for k in range(1, bins)]
    return df.agg(F.percentile_approx(F.col(col).cast("double"), probs, accuracy).alias("edges"))
