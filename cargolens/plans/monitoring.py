"""Jobs that hold the monthly feed against past bills: input drift and price benchmarks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.numeric import nan_to_null, truncate_to_long
from cargolens.functions.text import normalize_text, tokens
from cargolens.ml.encoders import quantile_edges_exact
from cargolens.operators.dedup import distinct_payload
from cargolens.operators.quantiles import group_quantiles
from cargolens.plans.cleaning import complete, norm_sql, valid_shipments
from cargolens.plans.features import tokens_sql
from cargolens.plans.sqlparts import COMPLETE, PAYLOAD, VALID_CTE, nan_null
from cargolens.session import cut_lineage
from cargolens.sources.tables import PROVIDER_COLUMNS, read_shipments, read_table

WEIGHT_BINS = 32
BENCHMARK_MONTHS = 12


def _month(c: str) -> Column:
    return F.trunc(c, "month")


# --- feed_input_drift ---------------------------------------------------------

def _items(rows: DataFrame, edges: DataFrame, *keep: str) -> DataFrame:
    """One row for each code, weight bin and description token of ``rows``."""
    bin_ = F.when(F.col("weight").isNotNull(), F.size(F.filter("edges", lambda e: e <= F.col("weight"))))
    values = {
        "hscode_04": F.array("code"), "weight": F.array(bin_.cast("string")),
        "description": F.when(F.col("text").isNotNull(), tokens(normalize_text("text"))),
    }
    every = F.explode(F.create_map(*[part for name, found in values.items() for part in (F.lit(name), found)])).alias("input", "items")
    return rows.join(F.broadcast(edges)).select(*keep, every).select(*keep, "input", F.explode("items").alias("item")).where("item IS NOT NULL")


def input_drift(past: DataFrame, feed: DataFrame) -> DataFrame:
    """How far the inputs of each month of ``feed`` have moved from those of ``past``.

    Both have ``code``, ``weight`` and ``text``, ``feed`` also ``month``. Returns for
    each month and input the rows without a value (``missing``), the number of
    ``items``, the percentage of items that ``past`` never had (``unseen_pct``) and
    ``shift``, the total variation distance between the shares of items: 0 if they
    are the same, 1 if no item is. Without items in a month both are null; without
    past rows every item is unseen.
    """
    edges = quantile_edges_exact(past, "weight", WEIGHT_BINS)
    # One row also without past weights, which leave a single bin.
    known = past.sparkSession.range(1).join(F.broadcast(edges), F.lit(True), "left")
    known = cut_lineage(known.select(F.coalesce("edges", F.array().cast("array<double>")).alias("edges")))
    before = cut_lineage(_items(past, known).groupBy("input", "item").agg(F.count("*").alias("m")))
    shares = before.join(before.groupBy("input").agg(F.sum("m").alias("all")), "input")
    shares = shares.select("input", "item", (F.col("m") / F.col("all")).alias("share"))

    now = cut_lineage(_items(feed, known, "month").groupBy("month", "input", "item").agg(F.count("*").alias("n")))
    totals = now.groupBy("month", "input").agg(F.sum("n").alias("items"))
    # Shares of a month and of the past both add up to 1, so what some items gained is what others lost.
    gained = F.greatest(F.col("n") - F.coalesce("share", F.lit(0.0)) * F.col("items"), F.lit(0.0))
    moved = now.join(totals, ["month", "input"]).join(shares, ["input", "item"], "left").groupBy("month", "input").agg(
        F.first("items").alias("items"), F.sum(F.when(F.col("share").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
        F.sum(gained).alias("gained"),
    )
    inputs = {"hscode_04": "code", "weight": "weight", "description": "text"}
    missing = feed.groupBy("month").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in inputs.values()])
    by_input = F.create_map(*[part for name, c in inputs.items() for part in (F.lit(name), F.col(c))])
    missing = missing.select("month", F.explode(by_input).alias("input", "missing"))
    return missing.join(moved, ["month", "input"], "left").select(
        "month", "input", "missing", F.coalesce("items", F.lit(0)).alias("items"),
        (100 * F.col("unseen") / F.col("items")).alias("unseen_pct"), (F.col("gained") / F.col("items")).alias("shift"),
    )


def feed_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feed month's inputs have moved from the bills the value model learned from."""
    past = valid_shipments(read_shipments(spark, data_dir)).select(
        F.col("hscode_04").alias("code"), truncate_to_long("harmonized_weight").alias("weight"),
        F.col("container_description_text").alias("text"),
    )
    feed = read_table(spark, data_dir, "import_feed", ["ada_month", "hscode_04", "weight_kg_outliers_off", "product_desc"]).select(
        _month("ada_month").alias("month"), F.col("hscode_04").alias("code"),
        truncate_to_long("weight_kg_outliers_off").alias("weight"), F.col("product_desc").alias("text"),
    )
    return input_drift(cut_lineage(past), feed)


def _items_sql(source: str, month: str, weight: str, text: str) -> str:
    w = f"trunc({nan_null(weight)})"
    return f"""
SELECT {month} AS month, 'hscode_04' AS input, hscode_04 AS item FROM {source}
UNION ALL SELECT {month}, 'weight', CASE WHEN {w} IS NOT NULL THEN CAST(len(list_filter(edges, lambda x: x <= {w})) AS VARCHAR) END FROM {source}, e
UNION ALL SELECT {month}, 'description', unnest(CASE WHEN {text} IS NULL THEN [NULL] ELSE {tokens_sql(norm_sql(text))} END) FROM {source}"""


FEED_INPUT_DRIFT_SQL = f"""
WITH {VALID_CTE},
e AS (SELECT [{', '.join(f'quantile_cont(trunc(harmonized_weight), {k}/{WEIGHT_BINS})' for k in range(1, WEIGHT_BINS))}] AS edges FROM valid),
past AS ({_items_sql('valid', 'NULL', 'harmonized_weight', 'container_description_text')}),
now AS ({_items_sql('import_feed', "CAST(date_trunc('month', ada_month) AS DATE)", 'weight_kg_outliers_off', 'product_desc')}),
p AS (SELECT input, item, count(*) / sum(count(*)) OVER (PARTITION BY input) AS p FROM past WHERE item IS NOT NULL GROUP BY input, item),
q AS (SELECT month, input, item, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY month, input) AS q
      FROM now WHERE item IS NOT NULL GROUP BY month, input, item),
d AS (SELECT month, input, sum(n) AS items, 100 * sum(CASE WHEN p IS NULL THEN n ELSE 0 END) / sum(n) AS unseen_pct,
             (sum(abs(q - coalesce(p, 0))) + 1 - sum(coalesce(p, 0))) / 2 AS shift
      FROM q LEFT JOIN p USING (input, item) GROUP BY month, input),
every AS (SELECT DISTINCT CAST(date_trunc('month', ada_month) AS DATE) AS month, unnest(['hscode_04', 'weight', 'description']) AS input FROM import_feed),
m AS (SELECT month, input, count(*) AS missing FROM now WHERE item IS NULL GROUP BY month, input)
SELECT month, input, coalesce(missing, 0) AS missing, CAST(coalesce(items, 0) AS BIGINT) AS items, unseen_pct, shift
FROM every LEFT JOIN m USING (month, input) LEFT JOIN d USING (month, input)
"""


# --- feed_price_benchmarks ----------------------------------------------------

def price_benchmarks(prices: DataFrame, feed: DataFrame, months: int = BENCHMARK_MONTHS) -> DataFrame:
    """Hold each feed row's unit price against those of earlier bills of its code.

    ``prices`` has ``code``, ``month`` and ``price`` of bills, ``feed`` has ``feed_id``,
    ``code``, ``month`` and ``usd_kg``. A row's peers are the bills of its code in the
    ``months`` calendar months before its own. Returns ``feed_id``, ``peers``, the
    quantiles ``q05``, ``q50`` and ``q95`` of their prices, ``ratio`` to the median and
    ``verdict`` (low, usual or high). Rows without peers or price get no verdict.
    """
    # Bills reach only the months in which the feed has rows of their code.
    wanted = feed.select("code", "month").distinct()
    later = F.explode(F.sequence(F.add_months("month", 1), F.add_months("month", months), F.expr("INTERVAL 1 MONTH")))
    peers = prices.select("code", "price", later.alias("month")).join(wanted, ["code", "month"], "left_semi")
    found = group_quantiles(peers, ["code", "month"], "price", [0.05, 0.5, 0.95], ["q05", "q50", "q95"], count_name="peers")
    price = nan_to_null("usd_kg")
    verdict = F.when(price < F.col("q05"), "low").when(price > F.col("q95"), "high").when(price.isNotNull() & F.col("q50").isNotNull(), "usual")
    return feed.join(found, ["code", "month"], "left").select(
        "feed_id", F.coalesce("peers", F.lit(0)).alias("peers"), "q05", "q50", "q95", (price / F.col("q50")).alias("ratio"), verdict.alias("verdict"),
    )


def feed_price_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's price per kg against the bills of its code in the year before, to find implausible estimates."""
    raw = read_shipments(spark, data_dir)
    bills = distinct_payload(raw.where(complete(raw) & (F.col("harmonized_weight") > 0) & (F.col("harmonized_value") > 0)), PROVIDER_COLUMNS)
    prices = bills.select(
        F.col("hscode_04").alias("code"), _month("date_estimated_arrival").alias("month"),
        (F.col("harmonized_value") / F.col("harmonized_weight")).alias("price"),
    )
    feed = read_table(spark, data_dir, "import_feed", ["feed_id", "ada_month", "hscode_04", "usd_kg"])
    return price_benchmarks(prices, feed.select("feed_id", F.col("hscode_04").alias("code"), _month("ada_month").alias("month"), "usd_kg"))


FEED_PRICE_BENCHMARKS_SQL = f"""
WITH bills AS (SELECT DISTINCT {PAYLOAD} FROM bol_shipments WHERE {COMPLETE} AND harmonized_weight > 0 AND harmonized_value > 0),
f AS (SELECT feed_id, hscode_04 AS code, date_trunc('month', ada_month) AS month, {nan_null('usd_kg')} AS u FROM import_feed),
q AS (SELECT code, month, count(*) AS peers, quantile_cont(harmonized_value / harmonized_weight, [0.05, 0.5, 0.95]) AS q
      FROM (SELECT DISTINCT code, month FROM f) JOIN bills
        ON hscode_04 = code AND date_estimated_arrival < month AND date_estimated_arrival >= month - INTERVAL {BENCHMARK_MONTHS} MONTH
      GROUP BY code, month)
SELECT feed_id, coalesce(peers, 0) AS peers, q[1] AS q05, q[2] AS q50, q[3] AS q95, u / q[2] AS ratio,
       CASE WHEN u IS NULL OR q IS NULL THEN NULL WHEN u < q[1] THEN 'low' WHEN u > q[3] THEN 'high' ELSE 'usual' END AS verdict
FROM f LEFT JOIN q USING (code, month)
"""
