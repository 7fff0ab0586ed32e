"""Jobs over the monthly import feed: unit-price repair, estimate summaries,
extremes, sampling and a written-copy check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.numeric import nan_to_null
from cargolens.operators.keys import join_on_keys
from cargolens.operators.outliers import replace_tails_with_median, winsorize
from cargolens.operators.profiling import summarize
from cargolens.operators.quantiles import group_quantiles
from cargolens.operators.setops import changed_rows, tables_equal
from cargolens.operators.splits import uniform_sample as sample_rows
from cargolens.plans.sqlparts import nan_null
from cargolens.session import cut_lineage, fresh_path
from cargolens.sources.month_files import MONTH, read_months
from cargolens.sources.tables import read_table

FEED_GROUP = ["ada_month", "hscode_04"]


def read_feed(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_table(spark, data_dir, "import_feed", columns)


# --- winsorize_feed_unit_prices ---------------------------------------------

WINSORIZE_FEED_UNIT_PRICES_SQL = f"""
WITH r AS (SELECT feed_id, ada_month, hscode_04, {nan_null('usd_kg')} AS u FROM import_feed),
b AS (SELECT ada_month, hscode_04, quantile_cont(u, 0.005) lo, quantile_cont(u, 0.995) hi
      FROM r WHERE u IS NOT NULL GROUP BY ada_month, hscode_04)
SELECT feed_id, CASE WHEN u < lo THEN lo WHEN u > hi THEN hi ELSE u END AS usd_kg
FROM r LEFT JOIN b ON r.ada_month = b.ada_month AND r.hscode_04 IS NOT DISTINCT FROM b.hscode_04
"""


def winsorize_feed_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip feed unit prices to the 0.5%/99.5% quantiles of their month and code."""
    feed = read_feed(spark, data_dir, ["feed_id", *FEED_GROUP, "usd_kg"])
    return winsorize(feed, FEED_GROUP, "usd_kg").select("feed_id", "usd_kg")


# --- median_replace_feed_unit_prices ----------------------------------------

MEDIAN_REPLACE_FEED_UNIT_PRICES_SQL = f"""
WITH r AS (SELECT feed_id, ada_month, hscode_04, {nan_null('usd_kg')} AS u FROM import_feed),
b AS (SELECT ada_month, hscode_04, quantile_cont(u, 0.005) lo, quantile_cont(u, 0.995) hi,
             quantile_cont(u, 0.5) m1
      FROM r WHERE u IS NOT NULL GROUP BY ada_month, hscode_04),
s1 AS (SELECT r.feed_id, r.ada_month, r.hscode_04, u > hi AS high,
              CASE WHEN u < lo THEN m1 ELSE u END AS u1
       FROM r LEFT JOIN b ON r.ada_month = b.ada_month AND r.hscode_04 IS NOT DISTINCT FROM b.hscode_04),
m AS (SELECT ada_month, hscode_04, quantile_cont(u1, 0.5) m2 FROM s1 WHERE u1 IS NOT NULL
      GROUP BY ada_month, hscode_04)
SELECT feed_id, CASE WHEN high THEN m2 ELSE u1 END AS usd_kg
FROM s1 LEFT JOIN m ON s1.ada_month = m.ada_month AND s1.hscode_04 IS NOT DISTINCT FROM m.hscode_04
"""


def median_replace_feed_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace unit prices outside the group's 0.5%/99.5% quantiles by group medians."""
    feed = read_feed(spark, data_dir, ["feed_id", *FEED_GROUP, "usd_kg"])
    return replace_tails_with_median(feed, FEED_GROUP, "usd_kg").select("feed_id", "usd_kg")


# --- repair_feed_unit_prices ------------------------------------------------

def repair_unit_prices(
    feed: DataFrame,
    max_total: float = 1e11,
    max_rounds: int = 10,
    lo: float = 0.005,
    hi: float = 0.995,
) -> DataFrame:
    """Winsorize ``u`` per (month, code), then run median rounds on the months
    whose total value still exceeds ``max_total``, at most ``max_rounds`` times.

    Input columns: feed_id, ada_month, hscode_04, u, weight. Each round is a set
    of distributed aggregates; the loop only reads the per-month totals (one
    row per month) to decide whether another round is needed, and every round
    is checkpointed so the plan stays one round deep.
    """
    cur = winsorize(feed, FEED_GROUP, "u", lo, hi).withColumns(
        {"value": F.col("u") * F.col("weight"), "rounds": F.lit(0), "_over": F.lit(False)}
    )
    cur = cut_lineage(cur)
    for _ in range(max_rounds):
        totals = cur.groupBy("ada_month").agg((F.sum("value") > max_total).alias("_over_now"))
        marked = cut_lineage(
            cur.drop("_over").join(totals, "ada_month").withColumnRenamed("_over_now", "_over")
        )
        todo = marked.where("_over")
        if todo.isEmpty():
            cur = marked
            break
        done = marked.where(~F.col("_over"))
        again = replace_tails_with_median(todo, FEED_GROUP, "u", lo, hi).withColumns(
            {"value": F.col("u") * F.col("weight"), "rounds": F.col("rounds") + 1}
        )
        cur = cut_lineage(done.unionByName(again))
    totals = cur.groupBy("ada_month").agg((F.sum("value") > max_total).alias("capped"))
    return cur.drop("_over").join(totals, "ada_month")


def repair_feed_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winsorized, then median-repaired feed unit prices and values per month."""
    feed = read_feed(spark, data_dir, ["feed_id", *FEED_GROUP, "weight_kg_outliers_off", "value_usd_pred"])
    w = nan_to_null("weight_kg_outliers_off")
    rows = feed.where((w > 0) & nan_to_null("value_usd_pred").isNotNull()).select(
        "feed_id", *FEED_GROUP, w.alias("weight"), (nan_to_null("value_usd_pred") / w).alias("u")
    )
    out = repair_unit_prices(rows)
    return out.select(
        "feed_id", "ada_month", F.col("u").alias("usd_kg"), F.col("value").alias("value_usd"),
        F.col("rounds").cast("int").alias("rounds"), "capped",
    )


# --- feed_prediction_summary ------------------------------------------------

SUMMARY_PROBS = (0.001, 0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 0.9995, 0.9999)


def _q_array_sql(x: str, probs) -> str:
    return "[" + ", ".join(f"quantile_cont({x}, {p})" for p in probs) + "]"


FEED_PREDICTION_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT ada_month, '{c}' AS series, count(x) AS count, sum(x) AS total, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
       CASE WHEN count(x) > 0 THEN {_q_array_sql('x', SUMMARY_PROBS)} END AS quantiles
FROM (SELECT ada_month, {nan_null(c)} AS x FROM import_feed) GROUP BY ada_month"""
    for c in ("value_usd_pred", "usd_kg")
)


def summarize_series(df: DataFrame, keys, series, probs) -> DataFrame:
    names = [f"_p{i}" for i in range(len(probs))]
    s = summarize(df, keys, {c: c for c in series}, probs, names, ("count", "total", "mean", "std", "min", "max"))
    return s.select(
        *keys, F.col("measure").alias("series"), "count", "total", "mean", "std", "min", "max",
        F.when(F.col("count") > 0, F.array(*names)).alias("quantiles"),
    )


def feed_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and series: count, total, mean, std, range and 13 quantiles."""
    feed = read_feed(spark, data_dir, ["ada_month", "value_usd_pred", "usd_kg"])
    return summarize_series(feed, ["ada_month"], ["value_usd_pred", "usd_kg"], SUMMARY_PROBS)


# --- feed_prediction_health -------------------------------------------------

HEALTH_PROBS = SUMMARY_PROBS[:12]

FEED_PREDICTION_HEALTH_SQL = f"""
SELECT count(x) AS count, count(*) FILTER (WHERE x = 1) AS ones,
       100.0 * count(*) FILTER (WHERE x = 1) / count(x) AS ones_pct, min(x) AS min, max(x) AS max,
       {_q_array_sql('x', HEALTH_PROBS)} AS quantiles
FROM (SELECT {nan_null('value_usd_pred')} AS x FROM import_feed) WHERE x IS NOT NULL
"""


def prediction_health(df: DataFrame, col: str, probs=HEALTH_PROBS) -> DataFrame:
    """Count, exact ones (zero on the log scale), range and quantiles of ``col``."""
    x = nan_to_null(col)
    vals = df.select(x.alias("x")).where(F.col("x").isNotNull())
    names = [f"_p{i}" for i in range(len(probs))]
    base = vals.agg(
        F.count(F.lit(1)).alias("count"),
        F.count_if(F.col("x") == 1).alias("ones"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
        F.lit(0).alias("_k"),
    )
    qs = group_quantiles(vals.withColumn("_k", F.lit(0)), ["_k"], "x", probs, names).drop("_n")
    return join_on_keys(base, qs, ["_k"], "left").select(
        "count", "ones", F.try_divide(F.lit(100.0) * F.col("ones"), F.col("count")).alias("ones_pct"),
        "min", "max", F.array(*names).alias("quantiles"),
    )


def feed_prediction_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the feed's value estimates."""
    return prediction_health(read_feed(spark, data_dir, ["value_usd_pred"]), "value_usd_pred")


# --- feed_extreme_predictions -----------------------------------------------

FEED_EXTREME_PREDICTIONS_SQL = """
WITH r AS (SELECT feed_id, hscode_04, product_desc, weight_kg_outliers_off, value_usd_pred FROM import_feed
           WHERE value_usd_pred IS NOT NULL AND NOT isnan(value_usd_pred))
(SELECT 'top' AS set, * FROM r ORDER BY value_usd_pred DESC, feed_id LIMIT 10)
UNION ALL
(SELECT 'bottom' AS set, * FROM r ORDER BY value_usd_pred ASC, feed_id LIMIT 10)
"""


def extremes(df: DataFrame, col: str, id_col: str, n: int = 10) -> DataFrame:
    """The ``n`` largest and ``n`` smallest rows by ``col`` (ties to the smaller id).

    Two top-k scans: each task keeps a heap of ``n`` rows, so nothing else moves.
    """
    rows = df.where(nan_to_null(col).isNotNull())
    top = rows.orderBy(F.desc(col), F.asc(id_col)).limit(n).withColumn("set", F.lit("top"))
    bottom = rows.orderBy(F.asc(col), F.asc(id_col)).limit(n).withColumn("set", F.lit("bottom"))
    return top.unionByName(bottom)


def feed_extreme_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest and ten smallest value estimates of the feed, with inputs."""
    feed = read_feed(
        spark, data_dir, ["feed_id", "hscode_04", "product_desc", "weight_kg_outliers_off", "value_usd_pred"]
    )
    return extremes(feed, "value_usd_pred", "feed_id", 10).select(
        "set", "feed_id", "hscode_04", "product_desc", "weight_kg_outliers_off", "value_usd_pred"
    )


# --- uniform_sample ---------------------------------------------------------

def uniform_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of exactly min(n, N) feed rows, all columns kept."""
    feed = read_feed(spark, data_dir)
    return sample_rows(feed, n, "feed_id", seed)


# --- parquet_round_trip_check -----------------------------------------------

def round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, read it back and compare."""
    df.write.mode("errorifexists").parquet(path)
    back = df.sparkSession.read.parquet(path)
    written = df.agg(F.count(F.lit(1)).alias("rows_written"))
    read = back.agg(F.count(F.lit(1)).alias("rows_read"))
    eq = tables_equal(df, back)
    return (
        written.withColumn("_k", F.lit(0))
        .join(read.withColumn("_k", F.lit(0)), "_k")
        .join(eq.withColumn("_k", F.lit(0)), "_k")
        .drop("_k")
    )


def parquet_round_trip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to Parquet, read it back and report whether the copy is equal."""
    feed = read_feed(spark, data_dir)
    return round_trip(feed, fresh_path(spark, "feed-copy"))


# --- deliveries ---------------------------------------------------------------

def compare_deliveries(spark: SparkSession, old: str, new: str) -> DataFrame:
    """Feed rows that differ between two folders of monthly files, so that only these need new estimates."""
    return changed_rows(read_months(spark, old), read_months(spark, new), "feed_id", MONTH)
