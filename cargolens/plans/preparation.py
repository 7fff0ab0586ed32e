"""Training-set preparation: valid candidates, six sequential outlier passes,
inflation indexing, text cleaning, band profiles and the chapter split.

Order matters: every pass computes its bounds on the survivors of the one
before. The passes run on a narrow projection (id, section, code, weight,
value, value per kg, band) that is checkpointed after each pass, so the plan
does not double with every pass and a lost executor never replays all of them.
The wide columns are joined back once, at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.functions.dates import month_abbrev
from cargolens.functions.numeric import band_index, truncate_to_long, weight_band
from cargolens.functions.text import normalize_text
from cargolens.operators.dedup import distinct_payload
from cargolens.operators.joins import add_hs_section, adjust_inflation
from cargolens.operators.outliers import drop_flagged, keep_within_group_quantiles, zscore_flags
from cargolens.operators.profiling import wide_profile
from cargolens.operators.quantiles import group_quantiles
from cargolens.operators.splits import stratified_split
from cargolens.plans.cleaning import drop_small_groups, valid_rows, valid_shipments
from cargolens.plans.sqlparts import PAYLOAD, VALID_CTE, VALID_WHERE, band_case
from cargolens.session import cut_lineage, fresh_path
from cargolens.sources.tables import PROVIDER_COLUMNS, RENAMES, read_shipments, read_table
from cargolens.sources.writers import split_report, write_csv


@dataclass(frozen=True)
class TrimConfig:
    """Parameters of the preparation trim, defaulting to the production values."""

    sigma: float = 4.5
    code_lo: float = 0.01
    code_hi: float = 0.99
    floor_weight: float = 10.0
    floor_value: float = 100.0
    floor_value_kg: float = 0.05
    band_lo: float = 0.005
    band_hi: float = 0.995
    band_floor: float = 0.01


STAGES = (
    "candidates", "sigma", "code_weight", "code_value", "code_value_kg",
    "band_value_kg", "band_value",
)


def sectioned_rows(raw: DataFrame, hs: DataFrame) -> DataFrame:
    """Valid bills with their section (a bill whose chapter has two sections gives two rows)."""
    return add_hs_section(valid_rows(raw), hs, "inner").where(F.col("hssection").isNotNull())


def trim_candidates(raw: DataFrame, hs: DataFrame) -> DataFrame:
    """Valid bills with their section; rows equal in the thirteen columns collapse
    into the one with the smallest record_id."""
    return distinct_payload(sectioned_rows(raw, hs), [*PROVIDER_COLUMNS, "hssection"])


def narrow(cand: DataFrame) -> DataFrame:
    """The columns the passes need."""
    return cand.select(
        "record_id",
        "hssection",
        "hscode_04",
        F.col("harmonized_weight").alias("weight"),
        F.col("harmonized_value").alias("value"),
        (F.col("harmonized_value") / F.col("harmonized_weight")).alias("value_kg"),
        band_index("harmonized_weight").alias("_band"),
    )


def trim_stages(rows: DataFrame, cfg: TrimConfig = TrimConfig()) -> tuple[DataFrame, list[tuple[str, Observation]]]:
    """Survivors of all stages, and for each stage its name and the observed number of ``rows`` it left.

    Rows are counted while the stage is written. Counting is its last step, where
    Spark counts each task once even if an executor is lost.
    """
    out = []

    def written(name: str, left: DataFrame) -> DataFrame:
        out.append((name, Observation()))
        return cut_lineage(left.observe(out[-1][1], F.count(F.lit(1)).alias("rows")))

    cur = written("candidates", rows)
    flagged = zscore_flags(cur, ["weight", "value"], cfg.sigma)
    cur = written("sigma", drop_flagged(flagged, ["weight_out", "value_out"]).drop("weight_out", "value_out"))
    passes = [
        ("code_weight", ["hscode_04"], "weight", cfg.code_lo, cfg.code_hi, cfg.floor_weight),
        ("code_value", ["hscode_04"], "value", cfg.code_lo, cfg.code_hi, cfg.floor_value),
        ("code_value_kg", ["hscode_04"], "value_kg", cfg.code_lo, cfg.code_hi, cfg.floor_value_kg),
        ("band_value_kg", ["_band"], "value_kg", cfg.band_lo, cfg.band_hi, cfg.band_floor),
        ("band_value", ["_band"], "value", cfg.band_lo, cfg.band_hi, cfg.band_floor),
    ]
    for name, keys, col, lo, hi, floor in passes:
        cur = written(name, keep_within_group_quantiles(cur, keys, col, lo, hi, floor))
    return cur, out


def _trim_sql() -> str:
    ctes = [
        "pairs AS (SELECT DISTINCT hscode_02, hssection FROM hs_sections)",
        f"c0 AS (SELECT b.*, p.hssection FROM (SELECT * FROM bol_shipments WHERE {VALID_WHERE}) b "
        "JOIN pairs p ON b.hscode_02 = p.hscode_02 WHERE p.hssection IS NOT NULL)",
        "candidates AS (SELECT min(record_id) AS record_id, hssection, hscode_04, "
        "harmonized_weight AS weight, harmonized_value AS value, "
        "harmonized_value / harmonized_weight AS value_kg, "
        f"{band_case('harmonized_weight', index=True)} AS band "
        f"FROM c0 GROUP BY {PAYLOAD}, hssection)",
        "s AS (SELECT avg(weight) mw, stddev_samp(weight) sw, avg(value) mv, stddev_samp(value) sv FROM candidates)",
        "sigma AS (SELECT c.* FROM candidates c, s WHERE NOT ("
        "coalesce(sw > 0 AND abs(weight - mw) > 4.5 * sw, false) OR "
        "coalesce(sv > 0 AND abs(value - mv) > 4.5 * sv, false)))",
    ]
    prev = "sigma"
    for name, key, col, lo, hi, floor in [
        ("code_weight", "hscode_04", "weight", 0.01, 0.99, 10),
        ("code_value", "hscode_04", "value", 0.01, 0.99, 100),
        ("code_value_kg", "hscode_04", "value_kg", 0.01, 0.99, 0.05),
        ("band_value_kg", "band", "value_kg", 0.005, 0.995, 0.01),
        ("band_value", "band", "value", 0.005, 0.995, 0.01),
    ]:
        ctes.append(
            f"b_{name} AS (SELECT {key}, quantile_cont({col}, {lo}) lo, quantile_cont({col}, {hi}) hi "
            f"FROM {prev} GROUP BY {key})"
        )
        ctes.append(
            f"{name} AS (SELECT p.* FROM {prev} p JOIN b_{name} b ON p.{key} IS NOT DISTINCT FROM b.{key} "
            f"WHERE p.{col} >= greatest(b.lo, {floor}) AND p.{col} <= b.hi)"
        )
        prev = name
    return "WITH " + ",\n".join(ctes)


TRIM_CTES = _trim_sql()

TRIM_OUTLIERS_SQL = TRIM_CTES + "\nSELECT record_id, hssection FROM band_value"

TRIM_STAGE_COUNTS_SQL = TRIM_CTES + "\n" + "\nUNION ALL ".join(
    f"SELECT '{s}' AS stage, count(*) AS rows_left FROM {s}" for s in STAGES
)


def _trim_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_shipments(spark, data_dir)
    hs = read_table(spark, data_dir, "hs_sections", ["hscode_02", "hssection"])
    return narrow(trim_candidates(raw, hs))


def trim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors of the valid-row filters and the six sequential outlier passes."""
    return trim_stages(_trim_inputs(spark, data_dir))[0].select("record_id", "hssection")


def trim_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each stage of the preparation trim, for audit."""
    _, stages = trim_stages(_trim_inputs(spark, data_dir))
    # A stage whose plan Spark found to be empty observes nothing.
    return spark.createDataFrame([(name, seen.get.get("rows", 0)) for name, seen in stages], "stage string, rows_left long")


# --- weight_band_profile ----------------------------------------------------

PROFILE_MEASURES = {"w": "weight", "v": "value", "k": "value_kg"}


def _profile_sql() -> str:
    cols = []
    for p, c in PROFILE_MEASURES.items():
        cols += [f"avg({c}) AS {p}_mean", f"min({c}) AS {p}_min", f"max({c}) AS {p}_max"]
        for q, n in zip((0.01, 0.05, 0.5, 0.9, 0.95, 0.99), ("q01", "q05", "q50", "q90", "q95", "q99")):
            cols.append(f"quantile_cont({c}, {q}) AS {p}_{n}")
    return (
        f"WITH {VALID_CTE},\n"
        "r AS (SELECT harmonized_weight AS weight, harmonized_value AS value, "
        f"harmonized_value / harmonized_weight AS value_kg, {band_case('harmonized_weight')} AS bin FROM valid)\n"
        f"SELECT bin, count(*) AS rows, {', '.join(cols)} FROM r GROUP BY bin"
    )


WEIGHT_BAND_PROFILE_SQL = _profile_sql()


def weight_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weight band of valid bills: size and statistics of weight, value, value per kg."""
    valid = valid_shipments(read_shipments(spark, data_dir)).select(
        F.col("harmonized_weight").alias("weight"),
        F.col("harmonized_value").alias("value"),
        (F.col("harmonized_value") / F.col("harmonized_weight")).alias("value_kg"),
        weight_band("harmonized_weight").alias("bin"),
    )
    return wide_profile(valid, ["bin"], PROFILE_MEASURES)


# --- the whole preparation --------------------------------------------------

PREPARED_STRING_COLUMNS = (
    "hschapter", "hscode_02", "hscode_02_desc_short", "hscode_04",
    "hscode_04_desc_short", "port_of_lading", "port_of_unlading", "description",
)


def prepare(
    raw: DataFrame, hs: DataFrame, price_index: DataFrame, cfg: TrimConfig = TrimConfig()
) -> DataFrame:
    """Raw bills to prepared shipments (checkpointed).

    Columns: record_id, the twelve provider columns under curated names,
    hssection, ade_month, ade_year, value_kg (before truncation), value_2022 and
    bin (from the truncated weight). Text is cleaned and upper-cased, numbers
    truncated toward zero, and rows equal in everything but record_id collapse.
    """
    sectioned = sectioned_rows(raw, hs)
    cand = distinct_payload(sectioned, [*PROVIDER_COLUMNS, "hssection"])
    survivors = trim_stages(narrow(cand), cfg)[0].select("record_id", "hssection")
    # A survivor is the smallest record_id of its payload and record_id is unique,
    # so its wide columns come straight from the sectioned rows; the wide
    # deduplication does not run a second time.
    kept = sectioned.join(survivors, ["record_id", "hssection"], "left_semi")
    renamed = kept.withColumnsRenamed(RENAMES)
    derived = renamed.withColumns(
        {
            "ade_month": month_abbrev("ade"),
            "ade_year": F.year("ade"),
            "value_kg": F.col("value") / F.col("weight"),
        }
    )
    indexed = adjust_inflation(derived, price_index, "value", "ade_year", "value_2022")
    typed = indexed.withColumns(
        {
            "quantity": truncate_to_long("quantity"),
            "weight": truncate_to_long("weight"),
            "value": truncate_to_long("value"),
        }
    )
    texts = {c: normalize_text(c) if c in ("description", "port_of_lading", "port_of_unlading") else F.upper(F.col(c))
             for c in PREPARED_STRING_COLUMNS}
    cleaned = typed.withColumns(texts).withColumn("hssection", F.upper("hssection"))
    payload = [c for c in cleaned.columns if c != "record_id"]
    deduped = distinct_payload(cleaned, payload)
    with_bin = deduped.withColumn("bin", weight_band("weight"))
    order = [
        "record_id", "ade", "hschapter", "hscode_02", "hscode_02_desc_short", "hscode_04",
        "hscode_04_desc_short", "quantity", "weight", "value", "port_of_lading",
        "port_of_unlading", "description", "hssection", "ade_month", "ade_year",
        "value_kg", "bin", "value_2022",
    ]
    return cut_lineage(with_bin.select(*order))


def read_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_shipments(spark, data_dir)
    hs = read_table(spark, data_dir, "hs_sections", ["hscode_02", "hssection"])
    price = read_table(spark, data_dir, "price_index", ["year", "index"])
    return prepare(raw, hs, price)


def chapter_split(df: DataFrame, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """Drop singleton chapters, then split exactly 80/20 stratified by chapter."""
    kept = drop_small_groups(df, ["hscode_02"], 2, "_chapter_rows").drop("_chapter_rows")
    return stratified_split(kept, "hscode_02", "record_id", fraction, seed)


def band_profile_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weight band of the prepared shipments: size and statistics of weight,
    value and value per kg."""
    prepared = read_prepared(spark, data_dir)
    return wide_profile(prepared, ["bin"], PROFILE_MEASURES)


TREND_PROBS = (0.25, 0.5, 0.75)
TREND_NAMES = ("q25", "median", "q75")


def value_trend(bills: DataFrame) -> DataFrame:
    """Per HS code and arrival year: rows (bills with a value per kg), the 25%, 50% and 75% quantiles of
    ``usd_kg_2022`` and the median's change in percent from the code's previous
    year with rows (null for its first year).

    The quantiles come from the exact group-quantile operator, so a code holding
    a large share of all bills is still spread over many tasks. The window runs
    over the aggregated table, one row per code and year.
    """
    q = group_quantiles(bills, ["hscode_04", "ade_year"], "usd_kg_2022", TREND_PROBS, TREND_NAMES, count_name="rows")
    prev = F.lag("median").over(Window.partitionBy("hscode_04").orderBy("ade_year"))
    return q.select(
        "hscode_04", "ade_year", "rows", *TREND_NAMES,
        F.try_divide(F.lit(100.0) * (F.col("median") - prev), F.abs(prev)).alias("median_change_pct"),
    )


def code_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the value per kg of each kind of goods moved from year to year, in
    2022 dollars, so price changes beyond inflation stand out.

    Uses the prepared shipments (cleaned, trimmed, indexed to 2022 dollars); a
    bill listed under two sections counts once. Value per kg is ``value_2022``
    over the whole-kilogram weight; a weight truncated to 0 gives no value.
    """
    prepared = read_prepared(spark, data_dir)
    bills = prepared.select("record_id", "hscode_04", "ade_year", "value_2022", "weight").distinct()
    return value_trend(
        bills.select(
            "hscode_04", "ade_year",
            F.try_divide(F.col("value_2022"), F.col("weight").cast("double")).alias("usd_kg_2022"),
        )
    )


SECTION_VALUE_SHARE_SQL = TRIM_CTES + """,
once AS (SELECT record_id, min(hssection) AS hssection FROM band_value GROUP BY record_id),
base AS (SELECT index FROM price_index WHERE year = 2022),
priced AS (SELECT CAST(date_trunc('month', b.date_estimated_arrival) AS DATE) AS month, hssection,
                  CAST(trunc(b.harmonized_value * (base.index / p.index)) AS BIGINT) AS value_2022
           FROM once JOIN bol_shipments b USING (record_id)
           JOIN price_index p ON p.year = year(b.date_estimated_arrival), base),
sums AS (SELECT month, hssection, CAST(sum(value_2022) AS BIGINT) AS value_2022 FROM priced GROUP BY ALL)
SELECT *, 100.0::DOUBLE * value_2022 / nullif(sum(value_2022) OVER (PARTITION BY month), 0) AS share_pct FROM sums
"""


def section_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each HS section's share of a month's import value in 2022 dollars, to follow the mix of goods.

    Counts the bills that survive trimming, once each, under the first of their
    sections. The window runs over the sums, one row for each month and section.
    """
    once = trim_outliers(spark, data_dir).groupBy("record_id").agg(F.min("hssection").alias("hssection"))
    bills = read_shipments(spark, data_dir, ["record_id", "date_estimated_arrival", "harmonized_value"]).join(once, "record_id")
    price = read_table(spark, data_dir, "price_index", ["year", "index"])
    dated = bills.withColumn("_arrived", F.year("date_estimated_arrival"))
    priced = adjust_inflation(dated, price, "harmonized_value", "_arrived", "value_2022").where("value_2022 IS NOT NULL")
    month = F.trunc(F.col("date_estimated_arrival").cast("date"), "month").alias("month")
    sums = priced.groupBy(month, "hssection").agg(F.sum("value_2022").alias("value_2022"))
    total = F.sum("value_2022").over(Window.partitionBy("month"))
    return sums.withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("value_2022"), total))


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation job: prepare, split 80/20 by chapter, write the train
    part as gzip CSV and the test part as plain CSV. Returns rows and value total
    per split with the folder each part was written to."""
    prepared = read_prepared(spark, data_dir)
    split = cut_lineage(chapter_split(prepared))
    out = fresh_path(spark, "prepared")
    write_csv(split.where(F.col("split") == "train").drop("split"), f"{out}/train", "gzip")
    write_csv(split.where(F.col("split") == "test").drop("split"), f"{out}/test", None)
    return split_report(split, "value", out)


# --- write_training_split ---------------------------------------------------

def write_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid shipments split 80/20 by chapter with exact quotas; train written as
    gzip CSV, test as plain CSV, and beside them rows and value total per split.
    Returns one row per kept bill with its split."""
    valid = valid_shipments(read_shipments(spark, data_dir))
    split = cut_lineage(chapter_split(valid))
    out = fresh_path(spark, "valid-split")
    conformed = split.withColumnsRenamed(RENAMES)
    write_csv(conformed.where(F.col("split") == "train").drop("split"), f"{out}/train", "gzip")
    write_csv(conformed.where(F.col("split") == "test").drop("split"), f"{out}/test", None)
    split_report(split, "harmonized_value", out).write.parquet(f"{out}/report")
    return split.select("record_id", "hscode_02", "split")
