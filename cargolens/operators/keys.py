"""Null-safe joins on grouping keys.

Group statistics treat a null key as its own group, so joining them back must
match null to null. ``<=>`` keeps the join an equi-join, which lets adaptive
execution choose a broadcast or a skew-split sort-merge join at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONST_KEY = "_all"


def with_group_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return ``df`` and its key list; an empty key list becomes one constant key."""
    if keys:
        return df, list(keys)
    return df.withColumn(CONST_KEY, F.lit(0)), [CONST_KEY]


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality; the result keeps the left keys."""
    renamed = {k: f"_rk_{k}" for k in keys}
    r = right.withColumnsRenamed(renamed)
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())
