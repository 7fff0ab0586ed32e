"""Jobs that mend bills: damaged HS codes and missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.numeric import nan_to_null
from cargolens.functions.text import WHITE_SPACE_CLASS
from cargolens.operators.joins import inflation_ratios
from cargolens.plans.modeling import saved_model_only
from cargolens.plans.scoring import model_inputs
from cargolens.session import fresh_path
from cargolens.sources.tables import read_shipments, read_table

_EDGE_SPACE = f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+\\z"

REPAIR_HS_CODES_SQL = f"""
WITH t AS (SELECT record_id, hscode_04 AS raw, coalesce(hscode_02, hschapter) AS chapter,
                  regexp_replace(hscode_04, '{_EDGE_SPACE}', '', 'g') AS trimmed FROM bol_shipments),
p AS (SELECT *, regexp_replace(trimmed, '\\.0+\\z', '') AS plain FROM t),
f AS (SELECT *, CASE WHEN regexp_full_match(plain, '[0-9]{{3}}') THEN '0' || plain ELSE plain END AS padded FROM p),
c AS (SELECT *, CASE WHEN regexp_full_match(padded, '[0-9]{{4}}') AND coalesce(padded[1:2] = chapter, true)
                     THEN padded END AS code FROM f)
SELECT record_id, raw, code, CASE WHEN coalesce(trimmed, '') = '' THEN 'missing' WHEN code IS NULL THEN 'bad'
                                  WHEN code = raw THEN 'ok' ELSE 'repaired' END AS status
FROM c
"""


def repaired_code(raw: Column, chapter: Column) -> Column:
    """The four-digit code behind ``raw``, or null if there is none in ``chapter``.

    Loading turned some codes into numbers: a leading zero got lost, or a point
    and zeros were added. A null ``chapter`` accepts any code.
    """
    plain = F.regexp_replace(F.regexp_replace(raw, _EDGE_SPACE, ""), r"\.0+\z", "")
    padded = F.when(plain.rlike(r"^[0-9]{3}\z"), F.concat(F.lit("0"), plain)).otherwise(plain)
    fits = F.coalesce(F.substring(padded, 1, 2) == chapter, F.lit(True))
    return F.when(padded.rlike(r"^[0-9]{4}\z") & fits, padded)


def repair_hs_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the HS code of each bill; bills whose code is beyond repair also go to a table of their own."""
    bills = read_shipments(spark, data_dir, ["record_id", "hscode_04", "hscode_02", "hschapter"])
    raw = F.col("hscode_04")
    blank = F.coalesce(F.regexp_replace(raw, _EDGE_SPACE, ""), F.lit("")) == ""
    found = bills.withColumn("code", repaired_code(raw, F.coalesce("hscode_02", "hschapter"))).withColumn(
        "status",
        F.when(blank, "missing").when(F.col("code").isNull(), "bad").when(F.col("code") == raw, "ok").otherwise("repaired"),
    )
    found.where("status = 'bad'").drop("code", "status").write.parquet(fresh_path(spark, "bad-hs-codes"))
    return found.select("record_id", raw.alias("raw"), "code", "status")


def complete_bill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared value of each bill beside the value model's estimate, which fills in where none is declared.

    The model speaks in 2022 dollars; estimates are turned into dollars of the
    arrival year, so that both can be compared. The result is also written.
    """
    bills = read_shipments(
        spark, data_dir,
        ["record_id", "date_estimated_arrival", "hscode_04", "container_description_text", "harmonized_weight", "harmonized_value"],
    )
    inputs = model_inputs(bills, "date_estimated_arrival", "hscode_04", "container_description_text", "harmonized_weight")
    scored = saved_model_only(spark, data_dir).model.transform(inputs.withColumn("ade_month", F.coalesce("ade_month", F.lit(""))))
    ratios = inflation_ratios(read_table(spark, data_dir, "price_index", ["year", "index"]))
    dated = scored.join(F.broadcast(ratios), F.year("date_estimated_arrival") == F.col("_year"), "left")
    value = nan_to_null("harmonized_value")
    completed = dated.select(
        "record_id",
        F.when((value > 0) & (value < float("inf")), value).alias("declared"),
        F.when(F.col("weight").isNotNull(), F.col("pred") / F.col("_ratio")).alias("estimate"),
    )
    source = F.when(F.col("declared").isNotNull(), "declared").when(F.col("estimate").isNotNull(), "estimated").otherwise("none")
    path = fresh_path(spark, "completed-bills")
    completed.select("*", F.coalesce("declared", "estimate").alias("value"), source.alias("source")).write.parquet(path)
    return spark.read.parquet(path)
