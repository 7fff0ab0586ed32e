"""Model versions over the years, and linear fits with absolute loss."""

import os

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from cargolens.ml.models import fit_absolute_preset, fit_linear_preset
from cargolens.plans.upkeep import loaded_bills, update_value_model


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return folder, *(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("bol_shipments", "price_index"))


def test_versions_improve_and_cover_all_bills(spark, tables):
    folder, bills, index = tables
    rows = loaded_bills(bills, index).cache()
    found = update_value_model(spark, folder).orderBy("version").collect()
    counts = {r.loaded_year: (r.new, r.test) for r in rows.groupBy("loaded_year").agg(
        F.count_if(~F.col("held_out")).alias("new"), F.count_if("held_out").alias("test")).collect()}
    assert {r.loaded_year: (r.new_rows, r.test_rows) for r in found} == counts
    assert [r.version for r in found] == list(range(1, len(found) + 1)) and found[0].log_mae_before is None
    mean = rows.where("NOT held_out").agg(F.avg("label")).first()[0]
    plain = {r.loaded_year: r.e for r in rows.where("held_out").groupBy("loaded_year").agg(F.avg(F.abs(F.col("label") - mean)).alias("e")).collect()}
    print([(r.loaded_year, r.log_mae_before, r.log_mae, plain[r.loaded_year]) for r in found])
    assert all(r.log_mae < plain[r.loaded_year] for r in found)
    later = [r for r in found if r.log_mae_before and r.test_rows > 50]
    assert later and sum(r.log_mae for r in later) <= sum(r.log_mae_before for r in later)


def test_bills_loaded_again_change_no_earlier_year(tables):
    _, bills, index = tables
    again = bills.where("record_id % 3 = 0").withColumns({"record_id": -F.col("record_id"), "loaded_at": F.expr("loaded_at + INTERVAL 4 YEARS")})
    columns = ["loaded_year", "held_out", "label", "hscode_04"]
    before, after = (loaded_bills(b, index).select(*columns) for b in (bills, bills.unionByName(again)))
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_absolute_loss_falls_and_beats_huber(spark):
    # Made-up rows: a line with one value in four far above it.
    rows = spark.range(400).selectExpr("id % 20 AS x", "id % 20 + 0.1 * (id % 3) + IF(id % 4 = 0, 30 + id % 7, 0) AS label")
    stages = [VectorAssembler(inputCols=["x"], outputCol="f")]
    model, losses = fit_absolute_preset(rows, stages, "f")
    assert len(losses) > 2 and losses[-1] < losses[0]
    assert all(b < a for a, b in zip(losses[:-1], losses[1:-1]))
    error = lambda m: m.transform(rows).agg(F.avg(F.abs(F.col("label") - F.col("log_pred")))).first()[0]
    assert error(model) == pytest.approx(min(losses)) and error(model) < error(fit_linear_preset(rows, stages, "f", huber=True)) + 1e-6
