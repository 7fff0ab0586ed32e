"""Fragments shared by the reference SQL statements of the jobs (DuckDB dialect)."""

from __future__ import annotations

from collections.abc import Sequence

from cargolens.functions.numeric import WEIGHT_BAND_EDGES, band_labels
from cargolens.sources.tables import DOUBLE_PROVIDER_COLUMNS, PROVIDER_COLUMNS

PAYLOAD = ", ".join(PROVIDER_COLUMNS)

COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in PROVIDER_COLUMNS]
    + [f"NOT isnan({c})" for c in DOUBLE_PROVIDER_COLUMNS]
)

VALID_WHERE = (
    f"{COMPLETE} AND harmonized_weight > 0 AND harmonized_value > 0 "
    "AND year(date_estimated_arrival) BETWEEN 2016 AND 2020"
)

# Valid, deduplicated bills: record_id plus the twelve provider columns.
VALID_CTE = (
    f"valid AS (SELECT min(record_id) AS record_id, {PAYLOAD} "
    f"FROM bol_shipments WHERE {VALID_WHERE} GROUP BY {PAYLOAD})"
)


def nan_null(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


def band_case(x: str, edges: Sequence[float] = WEIGHT_BAND_EDGES, index: bool = False) -> str:
    labels = band_labels(edges)
    parts = []
    for i, hi in enumerate(edges[1:]):
        out = str(i) if index else f"'{labels[i]}'"
        cond = f"{x} <= {float(hi)}" if hi != float("inf") else f"{x} <= 'inf'::DOUBLE"
        parts.append(f"WHEN {cond} THEN {out}")
    return f"(CASE WHEN {x} > {float(edges[0])} THEN (CASE {' '.join(parts)} END) END)"


MONTH_SQL = "upper(strftime({c}, '%b'))"
