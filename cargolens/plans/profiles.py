"""Profiling jobs over the raw bills: summaries, missing values, type mixes,
quantiles per code, outlier flags and description lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.text import word_count
from cargolens.operators.outliers import quantile_cutoff_report, zscore_flags
from cargolens.operators.profiling import describe, glimpse, missing_report, mixed_kinds, summarize
from cargolens.operators.quantiles import group_quantiles, group_quantiles_approx
from cargolens.plans.sqlparts import nan_null
from cargolens.sources.tables import (
    DOUBLE_PROVIDER_COLUMNS,
    PROVIDER_COLUMNS,
    STRING_PROVIDER_COLUMNS,
    read_shipments,
    read_table,
)

# --- column_summary ---------------------------------------------------------

COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT {nan_null(c)} AS x FROM bol_shipments)"""
    for c in DOUBLE_PROVIDER_COLUMNS
)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric bill column."""
    raw = read_shipments(spark, data_dir, list(DOUBLE_PROVIDER_COLUMNS))
    return describe(raw, DOUBLE_PROVIDER_COLUMNS)


# --- missing_value_report ---------------------------------------------------

BOL_COLUMNS = ("record_id", *PROVIDER_COLUMNS, "loaded_at", "source_file")

MISSING_VALUE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", m AS missing, n - m AS present, 100.0 * m / n AS pct FROM (
  SELECT count(*) FILTER (WHERE {c} IS NULL{f' OR isnan({c})' if c in DOUBLE_PROVIDER_COLUMNS else ''}) AS m,
         count(*) AS n FROM bol_shipments)"""
    for c in BOL_COLUMNS
)


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null, or NaN in doubles) and present counts for every bill column."""
    return missing_report(read_table(spark, data_dir, "bol_shipments"))


# --- shipment_glimpse -------------------------------------------------------

def shipment_glimpse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: type, missing and distinct counts, numeric range, a sample value,
    and the table's repeated rows ignoring record_id."""
    return glimpse(read_table(spark, data_dir, "bol_shipments"), ["record_id"])


# --- mixed_type_columns -----------------------------------------------------

def _kind_sql(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN {t} = '' THEN 'empty' "
        f"WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN 'integer' "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') THEN 'decimal' "
        f"WHEN {c} IS NOT NULL THEN 'text' END"
    )


MIXED_TYPE_COLUMNS_SQL = (
    "WITH k AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", {_kind_sql(c)} AS kind FROM bol_shipments" for c in STRING_PROVIDER_COLUMNS
    )
    + "),\nc AS (SELECT \"column\", kind, count(*) AS \"values\" FROM k WHERE kind IS NOT NULL GROUP BY \"column\", kind)\n"
    "SELECT c.\"column\", c.kind, c.\"values\", m.mixed FROM c JOIN "
    "(SELECT \"column\", count(*) FILTER (WHERE kind <> 'empty') > 1 AS mixed FROM c GROUP BY \"column\") m "
    "ON c.\"column\" = m.\"column\""
)


def mixed_type_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill text columns whose values mix integers, decimals and other text."""
    raw = read_shipments(spark, data_dir, list(STRING_PROVIDER_COLUMNS))
    return mixed_kinds(raw, STRING_PROVIDER_COLUMNS).select("column", "kind", "values", "mixed")


# --- code_weight_quantiles --------------------------------------------------

CODE_PROBS = (0.01, 0.05, 0.5, 0.9, 0.95, 0.99)
CODE_NAMES = ("q01", "q05", "q50", "q90", "q95", "q99")

CODE_WEIGHT_QUANTILES_SQL = f"""
SELECT hscode_04, count(*) AS rows,
       {', '.join(f"quantile_cont(w, {p}) AS {n}" for p, n in zip(CODE_PROBS, CODE_NAMES))}
FROM (SELECT hscode_04, harmonized_weight AS w FROM bol_shipments
      WHERE hscode_04 IS NOT NULL AND harmonized_weight IS NOT NULL AND NOT isnan(harmonized_weight))
GROUP BY hscode_04
"""


def code_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated weight quantiles per four-digit HS code."""
    raw = read_shipments(spark, data_dir, ["hscode_04", "harmonized_weight"]).where(
        F.col("hscode_04").isNotNull()
    )
    q = group_quantiles(raw, ["hscode_04"], "harmonized_weight", CODE_PROBS, CODE_NAMES, count_name="rows")
    return q.select("hscode_04", "rows", *CODE_NAMES)


def approx_code_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate weight median, 1% and 99% quantiles per code, from mergeable
    sketches (rank error at most rows / 10000)."""
    raw = read_shipments(spark, data_dir, ["hscode_04", "harmonized_weight"]).where(
        F.col("hscode_04").isNotNull()
    )
    q = group_quantiles_approx(
        raw, ["hscode_04"], "harmonized_weight", [0.01, 0.5, 0.99], ["q01", "q50", "q99"], count_name="rows"
    )
    return q.select("hscode_04", "rows", "q01", "q50", "q99")


# --- description_length_profile ---------------------------------------------

_WS = "[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"

DESCRIPTION_LENGTH_PROFILE_SQL = f"""
WITH w AS (SELECT len(regexp_extract_all(container_description_text, '{_WS}')) AS n
           FROM bol_shipments WHERE container_description_text IS NOT NULL)
SELECT count(n) AS texts, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
       quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.9) AS q90, quantile_cont(n, 0.95) AS q95,
       quantile_cont(n, 0.99) AS q99, max(n) AS max
FROM w
"""


def description_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count distribution of goods descriptions (to choose a sequence length)."""
    raw = read_shipments(spark, data_dir, ["container_description_text"])
    counts = raw.select(word_count("container_description_text").alias("n")).where(F.col("n").isNotNull())
    s = summarize(counts, [], {"n": "n"}, (0.5, 0.9, 0.95, 0.99), ("q50", "q90", "q95", "q99"))
    return s.select(
        F.col("count").alias("texts"), "mean", "std", F.col("min").cast("bigint").alias("min"),
        "q50", "q90", "q95", "q99", F.col("max").cast("bigint").alias("max"),
    )


# --- zscore_outlier_flags ---------------------------------------------------

ZSCORE_OUTLIER_FLAGS_SQL = f"""
WITH r AS (SELECT record_id, {nan_null('harmonized_weight')} AS w, {nan_null('harmonized_value')} AS v FROM bol_shipments),
s AS (SELECT avg(w) mw, stddev_samp(w) sw, avg(v) mv, stddev_samp(v) sv FROM r),
f AS (SELECT record_id,
             coalesce(sw > 0 AND abs(w - mw) > 3 * sw, false) AS weight_out,
             coalesce(sv > 0 AND abs(v - mv) > 3 * sv, false) AS value_out
      FROM r, s)
SELECT record_id, weight_out, value_out, NOT (weight_out OR value_out) AS keep FROM f
"""


def zscore_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weights and values more than 3 sample deviations from the column mean."""
    raw = read_shipments(spark, data_dir, ["record_id", "harmonized_weight", "harmonized_value"])
    flagged = zscore_flags(
        raw.withColumnsRenamed({"harmonized_weight": "weight", "harmonized_value": "value"}),
        ["weight", "value"],
        3.0,
    )
    return flagged.select(
        "record_id", "weight_out", "value_out", (~(F.col("weight_out") | F.col("value_out"))).alias("keep")
    )


# --- quantile_outlier_report ------------------------------------------------

QUANTILE_OUTLIER_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, cutoff, outliers, 100.0 * outliers / n AS pct FROM (
  SELECT q.cutoff, count(*) FILTER (WHERE x > q.cutoff) AS outliers, count(x) AS n
  FROM (SELECT {nan_null(c)} AS x FROM bol_shipments WHERE {nan_null(c)} IS NOT NULL) r,
       (SELECT quantile_cont({nan_null(c)}, 0.999) AS cutoff FROM bol_shipments) q
  GROUP BY q.cutoff) WHERE outliers > 0"""
    for c in DOUBLE_PROVIDER_COLUMNS
)


def quantile_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric bill column: the 99.9% cutoff and the values above it."""
    raw = read_shipments(spark, data_dir, list(DOUBLE_PROVIDER_COLUMNS))
    return quantile_cutoff_report(raw, DOUBLE_PROVIDER_COLUMNS, 0.999)
