"""Numeric column expressions: NaN handling, truncation, unit values, bands, currency."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Right-closed weight bands (kg) used to profile and trim shipments:
# (0, 10], (10, 25], ..., (200000, inf].
WEIGHT_BAND_EDGES: tuple[float, ...] = (
    0, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000,
    75000, 100000, 150000, 200000, math.inf,
)

# The error report's coarser bands: the edges above without 75000, 150000 and 200000.
ERROR_BAND_EDGES: tuple[float, ...] = (
    0, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000,
    100000, math.inf,
)

# Left-closed edges for binning weights as a model feature: 13 edges give 14 bins.
GIVEN_WEIGHT_EDGES: tuple[float, ...] = (
    10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000, 100000,
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL; other values, nulls included, pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, dtype: str) -> Column:
    """True for NULL, and for NaN when the column is floating point."""
    c = _col(c)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def truncate_to_long(c: str | Column) -> Column:
    """Truncate toward zero to a whole number; NaN, null and overflow give null."""
    return nan_to_null(c).try_cast("bigint")


def unit_value(value: str | Column, weight: str | Column) -> Column:
    """Value per kilogram; null where either side is missing or the weight is zero."""
    return F.try_divide(nan_to_null(value), nan_to_null(weight))


def _edge_text(x: float) -> str:
    if math.isinf(x):
        return "inf"
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def band_labels(edges: Sequence[float] = WEIGHT_BAND_EDGES) -> list[str]:
    """Labels of right-closed bands, e.g. ``'(0, 10]'`` and ``'(200000, inf]'``."""
    return [f"({_edge_text(lo)}, {_edge_text(hi)}]" for lo, hi in zip(edges[:-1], edges[1:])]


def _band_case(c: str | Column, edges: Sequence[float], outs: Sequence) -> Column:
    x = nan_to_null(c)
    expr = None
    for hi, out in zip(edges[1:], outs):
        cond = x <= F.lit(float(hi))
        expr = F.when(cond, F.lit(out)) if expr is None else expr.when(cond, F.lit(out))
    return F.when(x > F.lit(float(edges[0])), expr)


def band_index(c: str | Column, edges: Sequence[float] = WEIGHT_BAND_EDGES) -> Column:
    """0-based index of the right-closed band ``(edge[i], edge[i+1]]`` holding ``c``.

    Null for missing values, NaN and values not above the first edge.
    """
    return _band_case(c, edges, range(len(edges) - 1))


def weight_band(c: str | Column, edges: Sequence[float] = WEIGHT_BAND_EDGES) -> Column:
    """Label of the right-closed band holding ``c`` (null outside every band)."""
    return _band_case(c, edges, band_labels(edges))


def bin_left_closed(c: str | Column, edges: Sequence[float]) -> Column:
    """Number of edges ``<= c``: left-closed bins with open outer bins; null for missing."""
    x = nan_to_null(c)
    arr = F.array(*[F.lit(float(e)) for e in edges])
    return F.when(x.isNotNull(), F.size(F.filter(arr, lambda e: e <= x)))


def clean_currency(c: str | Column) -> Column:
    """Strip ``$`` and ``,`` and read a whole number; anything else gives null."""
    s = F.regexp_replace(_col(c), r"[$,]", "")
    return F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint"))


def round_usd(c: str | Column) -> Column:
    """Round to whole dollars, half to even; the result stays floating point."""
    return F.bround(_col(c), 0)


def log_target(c: str | Column) -> Column:
    """Natural log of a positive value (the model target); null otherwise."""
    x = nan_to_null(c)
    return F.when(x > 0, F.log(x))


def to_usd(c: str | Column) -> Column:
    """Invert :func:`log_target`: ``exp`` of the model output, no bias correction."""
    return F.exp(_col(c))
