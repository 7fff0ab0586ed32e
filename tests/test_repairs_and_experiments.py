"""Mended codes and values, combined sources, months scored again, model comparisons and streams that resume."""

import os

import pytest
from pyspark.sql import functions as F

from cargolens.plans import experiments, modeling, repairs


def test_damaged_codes(spark):
    rows = [(x, c) for x in ("375", "375.0", "0375.00", " 0375 ", "74", "746X", "0375.", None) for c in ("03", None)]
    rows.append(("375", "04"))
    found = spark.createDataFrame(rows, "raw string, chapter string").select(repairs.repaired_code(F.col("raw"), F.col("chapter")))
    assert [r[0] for r in found.collect()] == ["0375"] * 8 + [None] * 9


def test_completed_values(spark, small_dir):
    found = repairs.complete_bill_values(spark, small_dir).collect()
    bills = {r.record_id: r for r in spark.read.parquet(f"{small_dir}/bol_shipments.parquet").collect()}
    assert len(found) == len(bills)
    for r in found:
        b = bills[r.record_id]
        known = b.date_estimated_arrival and b.date_estimated_arrival.year > 2015 and b.harmonized_weight == b.harmonized_weight is not None
        assert (r.estimate is not None) == bool(known) and (r.estimate is None or 0 < r.estimate < float("inf"))
        assert r.value == (r.declared if r.declared is not None else r.estimate)
        assert r.source == ("declared" if r.declared is not None else "estimated" if known else "none")


def test_specs_and_backtest_beat_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    specs = {(r.spec, r.split): r for r in experiments.compare_feature_specs(spark, folder).collect()}
    assert len(specs) == 10 and len({r.rows for r in specs.values() if r.split == "test"}) == 1
    rows = modeling.model_rows(spark, folder)
    mean = rows.where("split = 'train'").agg(F.avg("value")).first()[0]
    assert specs["all", "test"].mae < rows.where("split = 'test'").agg(F.avg(F.abs(F.col("value") - mean))).first()[0]
    assert specs["all", "test"].log_mae < specs["no_weight", "test"].log_mae

    bills = experiments.dated_bills(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("bol_shipments", "price_index")))
    found = experiments.backtest_value_model(spark, folder, [2019]).collect()
    mean = bills.where("year <= 2019").agg(F.avg("label")).first()[0]
    plain = {r.year: r for r in bills.where("year > 2019").groupBy("year").agg(F.count("*").alias("n"), F.avg(F.abs(F.col("label") - mean)).alias("e")).collect()}
    assert {r.test_year: r.rows for r in found} == {y: r.n for y, r in plain.items()}
    assert all(r.log_mae < plain[r.test_year].e for r in found)
