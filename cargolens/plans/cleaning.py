"""Row-level cleaning jobs over the raw bills of lading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.dates import month_abbrev, year_range
from cargolens.functions.numeric import (
    is_missing,
    nan_to_null,
    unit_value,
    weight_band,
)
from cargolens.functions.text import normalize_text
from cargolens.operators.dedup import distinct_payload, duplicate_stats, keep_first
from cargolens.operators.joins import add_hs_section, adjust_inflation
from cargolens.operators.keys import join_on_keys
from cargolens.operators.outliers import keep_within_group_quantiles
from cargolens.plans.sqlparts import MONTH_SQL, VALID_CTE, band_case, nan_null
from cargolens.sources.tables import (
    DOUBLE_PROVIDER_COLUMNS,
    PROVIDER_COLUMNS,
    read_shipments,
    read_table,
)

VALID_YEARS = (2016, 2020)


def complete(df: DataFrame) -> F.Column:
    """No null among the provider columns and no NaN among the numeric ones."""
    cond = F.lit(True)
    for c in PROVIDER_COLUMNS:
        dtype = "double" if c in DOUBLE_PROVIDER_COLUMNS else "other"
        cond = cond & ~is_missing(c, dtype)
    return cond


def valid_rows(raw: DataFrame) -> DataFrame:
    """Complete bills with positive weight and value arriving 2016-2020.

    The year range is written on the timestamp itself so Parquet can skip
    row groups; NaN is excluded explicitly because Spark orders NaN above 0.
    """
    return raw.where(
        year_range("date_estimated_arrival", *VALID_YEARS)
        & complete(raw)
        & (F.col("harmonized_weight") > 0)
        & (F.col("harmonized_value") > 0)
    )


def valid_shipments(raw: DataFrame) -> DataFrame:
    """Valid bills, one per distinct payload, represented by the smallest record_id."""
    return distinct_payload(valid_rows(raw), PROVIDER_COLUMNS)


# --- hs_section_lookup ------------------------------------------------------

HS_SECTION_LOOKUP_SQL = """
SELECT b.record_id, b.hscode_02, p.hssection
FROM bol_shipments b
LEFT JOIN (SELECT DISTINCT hscode_02, hssection FROM hs_sections) p
  ON b.hscode_02 = p.hscode_02
"""


def hs_section_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the HS section of each bill's two-digit chapter (exact text match)."""
    raw = read_shipments(spark, data_dir, ["record_id", "hscode_02"])
    hs = read_table(spark, data_dir, "hs_sections", ["hscode_02", "hssection"])
    return add_hs_section(raw, hs).select("record_id", "hscode_02", "hssection")


# --- inflation_adjusted_value -----------------------------------------------

INFLATION_ADJUSTED_VALUE_SQL = f"""
WITH r AS (
  SELECT year, (SELECT max(index) FROM price_index WHERE year = 2022) / index AS ratio
  FROM price_index)
SELECT b.record_id, CAST(year(b.date_estimated_arrival) AS INTEGER) AS ade_year,
       CAST(trunc({nan_null('b.harmonized_value')} * r.ratio) AS BIGINT) AS value_2022
FROM bol_shipments b LEFT JOIN r ON year(b.date_estimated_arrival) = r.year
"""


def inflation_adjusted_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill's value in 2022 dollars, truncated toward zero."""
    raw = read_shipments(spark, data_dir, ["record_id", "date_estimated_arrival", "harmonized_value"])
    price = read_table(spark, data_dir, "price_index", ["year", "index"])
    with_year = raw.withColumn("ade_year", F.year("date_estimated_arrival"))
    return adjust_inflation(with_year, price, "harmonized_value", "ade_year", "value_2022").select(
        "record_id", "ade_year", "value_2022"
    )


# --- filter_valid_shipments -------------------------------------------------

FILTER_VALID_SHIPMENTS_SQL = f"""
WITH {VALID_CTE}
SELECT record_id, harmonized_weight AS weight, harmonized_value AS value FROM valid
"""


def filter_valid_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, positive bills of 2016-2020, one per distinct payload."""
    raw = read_shipments(spark, data_dir)
    return valid_shipments(raw).select(
        "record_id",
        F.col("harmonized_weight").alias("weight"),
        F.col("harmonized_value").alias("value"),
    )


# --- normalize_shipment_text ------------------------------------------------

# Letters whose full Unicode upper case is longer than one letter; the SQL engine
# maps them one-to-one, so its statement spells them out: sharp s and the Latin
# ligatures ff, fi, fl, ffi, ffl, long-s t and st.
FULL_UPPER_EXPANSIONS = (
    ("ß", "ss"), ("ﬀ", "ff"), ("ﬁ", "fi"), ("ﬂ", "fl"), ("ﬃ", "ffi"),
    ("ﬄ", "ffl"), ("ﬅ", "st"), ("ﬆ", "st"),
)

def norm_sql(c: str) -> str:
    cleaned = f"coalesce(regexp_replace({c}, '[^\\pL\\p{{Nl}}\\p{{No}}]+', ' ', 'g'), '[UNK]')"
    for lig, plain in FULL_UPPER_EXPANSIONS:
        cleaned = f"replace({cleaned}, '{lig}', '{plain}')"
    return f"upper({cleaned})"


NORMALIZE_SHIPMENT_TEXT_SQL = f"""
SELECT record_id,
       {norm_sql('container_description_text')} AS description,
       {norm_sql('port_of_foreign_lading_name')} AS port_of_lading,
       {norm_sql('port_of_unlading_name')} AS port_of_unlading
FROM bol_shipments
"""


def normalize_shipment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions and ports cleaned to letters and numerals, upper-cased, unknown marked."""
    raw = read_shipments(
        spark,
        data_dir,
        ["record_id", "container_description_text", "port_of_foreign_lading_name", "port_of_unlading_name"],
    )
    return raw.select(
        "record_id",
        normalize_text("container_description_text").alias("description"),
        normalize_text("port_of_foreign_lading_name").alias("port_of_lading"),
        normalize_text("port_of_unlading_name").alias("port_of_unlading"),
    )


# --- derive_shipment_features -----------------------------------------------

DERIVE_SHIPMENT_FEATURES_SQL = f"""
SELECT record_id,
       {MONTH_SQL.format(c='date_estimated_arrival')} AS ade_month,
       CAST(year(date_estimated_arrival) AS INTEGER) AS ade_year,
       CASE WHEN w = 0 THEN NULL ELSE v / w END AS value_kg,
       {band_case('w')} AS bin
FROM (SELECT record_id, date_estimated_arrival,
             {nan_null('harmonized_weight')} AS w, {nan_null('harmonized_value')} AS v
      FROM bol_shipments)
"""


def derive_shipment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival month and year, value per kilogram and right-closed weight band."""
    raw = read_shipments(
        spark, data_dir, ["record_id", "date_estimated_arrival", "harmonized_weight", "harmonized_value"]
    )
    return raw.select(
        "record_id",
        month_abbrev("date_estimated_arrival").alias("ade_month"),
        F.year("date_estimated_arrival").alias("ade_year"),
        unit_value("harmonized_value", "harmonized_weight").alias("value_kg"),
        weight_band("harmonized_weight").alias("bin"),
    )


# --- first_bill_per_code_and_text -------------------------------------------

FIRST_BILL_PER_CODE_AND_TEXT_SQL = """
SELECT record_id, hscode_04, container_description_text, date_estimated_arrival, rows
FROM (SELECT record_id, hscode_04, container_description_text, date_estimated_arrival,
             row_number() OVER (PARTITION BY hscode_04, container_description_text
                                ORDER BY date_estimated_arrival NULLS LAST, record_id) AS rn,
             count(*) OVER (PARTITION BY hscode_04, container_description_text) AS rows
      FROM bol_shipments)
WHERE rn = 1
"""


def first_bill_per_code_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest-arriving bill per (code, description), with the group's size."""
    raw = read_shipments(
        spark, data_dir, ["record_id", "hscode_04", "container_description_text", "date_estimated_arrival"]
    )
    first = keep_first(
        raw,
        ["hscode_04", "container_description_text"],
        ["date_estimated_arrival", "record_id"],
        [],
        count_col="rows",
    )
    return first.select(
        "record_id", "hscode_04", "container_description_text", "date_estimated_arrival", "rows"
    )


# --- duplicate_payload_stats ------------------------------------------------

DUPLICATE_PAYLOAD_STATS_SQL = f"""
WITH g AS (SELECT count(*) AS c FROM bol_shipments GROUP BY {", ".join(PROVIDER_COLUMNS)})
SELECT CAST(sum(c) AS BIGINT) AS rows, count(*) AS groups,
       CAST(sum(c) - count(*) AS BIGINT) AS repeats,
       100.0 * (sum(c) - count(*)) / sum(c) AS pct
FROM g
"""


def duplicate_payload_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating an earlier row's twelve provider columns, and their share."""
    raw = read_shipments(spark, data_dir, list(PROVIDER_COLUMNS))
    return duplicate_stats(raw, PROVIDER_COLUMNS)


# --- code_outlier_trim ------------------------------------------------------

CODE_OUTLIER_TRIM_SQL = """
WITH r AS (SELECT record_id, hscode_04, harmonized_weight AS weight FROM bol_shipments
           WHERE harmonized_weight IS NOT NULL AND NOT isnan(harmonized_weight)),
b AS (SELECT hscode_04, quantile_cont(weight, 0.01) AS lo, quantile_cont(weight, 0.99) AS hi
      FROM r GROUP BY hscode_04)
SELECT r.record_id, r.hscode_04, r.weight
FROM r JOIN b ON r.hscode_04 IS NOT DISTINCT FROM b.hscode_04
WHERE r.weight >= greatest(b.lo, 10) AND r.weight <= b.hi
"""


def code_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose weight lies within their code's 1%-99% quantiles, floor 10 kg."""
    raw = read_shipments(spark, data_dir, ["record_id", "hscode_04", "harmonized_weight"]).where(
        F.col("harmonized_weight").isNotNull()
    )
    rows = raw.select(
        "record_id", "hscode_04", nan_to_null("harmonized_weight").alias("weight")
    ).where(F.col("weight").isNotNull())
    return keep_within_group_quantiles(rows, ["hscode_04"], "weight", 0.01, 0.99, 10.0).select(
        "record_id", "hscode_04", "weight"
    )


# --- drop_singleton_chapters ------------------------------------------------

DROP_SINGLETON_CHAPTERS_SQL = """
SELECT record_id, hscode_02, chapter_rows
FROM (SELECT record_id, hscode_02, count(*) OVER (PARTITION BY hscode_02) AS chapter_rows
      FROM bol_shipments)
WHERE chapter_rows >= 2
"""


def drop_small_groups(df: DataFrame, keys: list[str], min_size: int = 2, size_col: str = "_size") -> DataFrame:
    """Keep rows whose group has at least ``min_size`` rows; adds the group size."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(size_col)).where(
        F.col(size_col) >= min_size
    )
    return join_on_keys(df, sizes, keys)


def drop_singleton_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills whose chapter has at least two rows, so a stratified split is possible."""
    raw = read_shipments(spark, data_dir, ["record_id", "hscode_02"])
    return drop_small_groups(raw, ["hscode_02"], 2, "chapter_rows").select(
        "record_id", "hscode_02", "chapter_rows"
    )


# --- shipment_dummies -------------------------------------------------------

MAX_DUMMIES = 1000


def to_dummies(df: DataFrame, col: str, max_values: int = MAX_DUMMIES) -> DataFrame:
    """Replace ``col`` by one boolean column ``<col>_<value>`` per distinct value.

    The distinct values become column names, so they are read on the driver;
    more than ``max_values`` of them is an error rather than a silently wide
    table. A null value is false in every indicator.
    """
    values = [
        r[0]
        for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).limit(max_values + 1).collect()
    ]
    if len(values) > max_values:
        raise ValueError(f"{col} has more than {max_values} distinct values")
    dummies = [F.coalesce(F.col(col) == F.lit(v), F.lit(False)).alias(f"{col}_{v}") for v in values]
    return df.select(*[c for c in df.columns if c != col], *dummies)


def shipment_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills with their arrival month replaced by one indicator column per month."""
    raw = read_shipments(spark, data_dir, ["record_id", "date_estimated_arrival"])
    months = raw.select("record_id", month_abbrev("date_estimated_arrival").alias("ade_month"))
    return to_dummies(months, "ade_month")
