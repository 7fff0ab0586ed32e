"""Laws of the jobs whose exact rows are open: splits, samples, shards, the
value model, streams and incremental loads, checked on the small tables."""

import math

import pytest
from pyspark.sql import functions as F

from cargolens.plans import feed, modeling, preparation, sampling


def test_write_training_split_quotas(spark, small_dir):
    out = preparation.write_training_split(spark, small_dir)
    per = out.groupBy("hscode_02").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "train").alias("t"))
    rows = per.collect()
    n = sum(r.n for r in rows)
    assert sum(r.t for r in rows) == math.floor(0.8 * n)
    assert all(math.floor(0.8 * r.n) <= r.t <= math.floor(0.8 * r.n) + 1 for r in rows)
    assert out.select("record_id").distinct().count() == out.count()


def test_three_way_and_month_split(spark, small_dir):
    s = sampling.three_way_split(spark, small_dir)
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    n = sum(counts.values())
    m = math.floor(0.8 * n)
    assert counts["test"] == n - m and counts["train"] == math.floor(0.85 * m)
    ms = sampling.month_validation_split(spark, small_dir)
    assert ms.where("split = 'train'").count() == math.floor(0.8 * ms.count())


def test_shards(spark, small_dir):
    s = sampling.export_training_shards(spark, small_dir, shards=8, batch_size=16)
    assert s.select("record_id").distinct().count() == s.count()
    sizes = s.groupBy("shard", "batch_id").count().collect()
    assert all(r["count"] <= 16 for r in sizes)
    last = {r.shard: r.m for r in s.groupBy("shard").agg(F.max("batch_id").alias("m")).collect()}
    assert all(r["count"] == 16 for r in sizes if r.batch_id < last[r.shard])


def test_round_trip_and_sample(spark, small_dir):
    r = feed.parquet_round_trip_check(spark, small_dir).first()
    assert r.equal and r.rows_read == r.rows_written
    assert feed.uniform_sample(spark, small_dir, n=50, seed=3).count() == 50


def test_value_model_beats_mean_and_reloads(spark, small_dir):
    fitted, rows = modeling.saved_value_model(spark, small_dir)
    scored = fitted.model.transform(rows)
    train_mean = rows.where("split = 'train'").agg(F.avg("value")).first()[0]
    test = scored.where("split = 'test'")
    model_mae = test.agg(F.avg(F.abs(F.col("value") - F.col("pred")))).first()[0]
    base_mae = test.agg(F.avg(F.abs(F.col("value") - F.lit(train_mean)))).first()[0]
    assert model_mae < base_mae
    assert test.where("pred IS NULL OR pred <= 0 OR isnan(pred)").count() == 0
    check = modeling.model_reload_check(spark, small_dir).first()
    assert check.equal and check.rows == rows.where("split = 'test'").count()
    hist = modeling.select_best_model(spark, small_dir).collect()
    assert sum(r.best for r in hist) == 1
    best = [r.round for r in hist if r.best][0]
    assert len(hist) - 1 - best <= 4 or len(hist) == 24
