"""Model input from feature specs: the monthly feed encoded as past bills say."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.dates import month_abbrev
from cargolens.functions.numeric import truncate_to_long
from cargolens.functions.text import normalize_text
from cargolens.ml.feature_spec import compile_spec, encoded_name
from cargolens.plans.cleaning import norm_sql, valid_shipments
from cargolens.plans.features import tokens_sql
from cargolens.plans.sqlparts import MONTH_SQL, VALID_CTE
from cargolens.session import cut_lineage, fresh_path
from cargolens.sources.tables import read_shipments, read_table

FEED_SPEC = {
    "weight": {"kind": "numeric_to_normalized"},
    "month": {"kind": "categorical_str_to_encoded"},
    "port": {"kind": "categorical_str_to_encoded"},
    "code": {"kind": "categorical_str_to_encoded", "order": "sorted"},
    "text": {"kind": "text_to_embedded", "max_terms": 20_000, "output": "multi_hot"},
}


def _inputs(rows: DataFrame, key: str, month: str, code: str, text: str, weight: str, port: str) -> DataFrame:
    return rows.select(
        key, month_abbrev(month).alias("month"), F.col(code).alias("code"), normalize_text(text).alias("text"),
        truncate_to_long(weight).alias("weight"), F.col(port).alias("port"),
    )


def encode_feed_from_spec(spark: SparkSession, data_dir: str, spec: dict = FEED_SPEC) -> DataFrame:
    """The monthly feed as model input, one row for each feed row and input of the spec.

    Encoders learn from valid past bills only. They are saved, and the feed is
    encoded by the saved ones, as a scoring job on another day would do it.
    """
    bills = _inputs(
        valid_shipments(read_shipments(spark, data_dir)), "record_id", "date_estimated_arrival", "hscode_04",
        "container_description_text", "harmonized_weight", "port_of_unlading_name",
    )
    path = fresh_path(spark, "feature-encoders")
    compile_spec(spec).fit(cut_lineage(bills)).write().save(path)
    feed = _inputs(
        read_table(spark, data_dir, "import_feed"), "feed_id", "ada_month", "hscode_04", "product_desc",
        "weight_kg_outliers_off", "port_of_unlading",
    )
    encoded = PipelineModel.load(path).transform(feed)
    inputs = F.array(*[F.struct(F.lit(c).alias("input"), F.col(encoded_name(c)).alias("x")) for c in spec])
    return encoded.select("feed_id", F.inline(inputs)).select("feed_id", "input", "x.slots", "x.values")


def _one_hot_sql(name: str, order: str) -> str:
    return f"""
SELECT feed_id, '{name}' AS input, [coalesce(v.id, 0)] AS slots, [1.0] AS values
FROM feed LEFT JOIN (SELECT {name}, row_number() OVER (ORDER BY {order}) AS id FROM bills GROUP BY {name}) v USING ({name})"""


_FREQUENT = "count(*) DESC, {} DESC"
ENCODE_FEED_FROM_SPEC_SQL = f"""
WITH {VALID_CTE}, bills AS (
    SELECT {MONTH_SQL.format(c='date_estimated_arrival')} AS month, hscode_04 AS code, port_of_unlading_name AS port,
        trunc(harmonized_weight) AS weight, {tokens_sql(norm_sql('container_description_text'))} AS terms
    FROM valid
), feed AS (
    SELECT feed_id, {MONTH_SQL.format(c='ada_month')} AS month, hscode_04 AS code, port_of_unlading AS port,
        CASE WHEN NOT isnan(weight_kg_outliers_off) THEN trunc(weight_kg_outliers_off) END AS weight,
        {tokens_sql(norm_sql('product_desc'))} AS terms
    FROM import_feed
), vocabulary AS (
    SELECT term, row_number() OVER (ORDER BY count(*) DESC, term DESC) AS id
    FROM (SELECT unnest(terms) AS term FROM bills) GROUP BY term QUALIFY id < 20000
), found AS (
    SELECT feed_id, list_sort(list(DISTINCT coalesce(id, 0))) AS slots
    FROM (SELECT feed_id, unnest(terms) AS term FROM feed) LEFT JOIN vocabulary USING (term) GROUP BY feed_id
)
{_one_hot_sql('month', _FREQUENT.format('month'))} UNION ALL {_one_hot_sql('port', _FREQUENT.format('port'))}
UNION ALL {_one_hot_sql('code', 'code')}
UNION ALL SELECT feed_id, 'weight', CASE WHEN weight IS NULL THEN [] ELSE [0] END,
    CASE WHEN weight IS NULL THEN [] ELSE [(weight - m) / greatest(d, 1e-7)] END
FROM feed, (SELECT avg(weight) AS m, stddev_pop(weight) AS d FROM bills)
UNION ALL SELECT feed_id, 'text', coalesce(slots, []), list_transform(coalesce(slots, []), lambda s: 1.0)
FROM feed LEFT JOIN found USING (feed_id)
"""
