"""Small hand-built inputs with known answers, including odd rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cargolens.functions.numeric import band_index, clean_currency, round_usd, weight_band
from cargolens.functions.text import bigrams, clean_text, normalize_text, tokens, unigrams_and_bigrams
from cargolens.ml.evaluation import split_metrics
from cargolens.ml.vocab import frequency_vocabulary, term_counts, token_ids, pad_right
from cargolens.operators.dedup import keep_first
from cargolens.operators.joins import adjust_inflation
from cargolens.operators.outliers import (
    keep_within_group_quantiles,
    replace_tails_with_median,
    winsorize,
    zscore_flags,
)
from cargolens.operators.quantiles import group_quantiles, group_quantiles_approx
from cargolens.operators.splits import stratified_split, three_way_split, uniform_sample
from cargolens.sources.requests import parse_requests


def test_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    row = group_quantiles(df, [], "v", [0.01, 0.5, 0.99], ["a", "b", "c"]).first()
    assert row["a"] == pytest.approx(1.03) and row["b"] == 2.5 and row["c"] == pytest.approx(9.79)


@pytest.mark.parametrize("slices", [256, 3])
def test_quantiles_match_numpy_with_hot_group(spark, slices):
    rng = np.random.default_rng(7)
    keys = rng.choice(["hot", "a", "b"], 3000, p=[0.8, 0.1, 0.1]).tolist() + [None] * 30
    vals = np.round(rng.lognormal(3, 2, len(keys)), 1).tolist()
    vals[5] = float("nan")
    df = spark.createDataFrame(list(zip(keys, vals)), "k string, v double")
    probs = [0.005, 0.25, 0.5, 0.995]
    got = {r["k"]: r for r in group_quantiles(df, ["k"], "v", probs, slices=slices).collect()}
    for k in ["hot", "a", "b", None]:
        xs = [v for kk, v in zip(keys, vals) if kk == k and not math.isnan(v)]
        want = np.quantile(xs, probs)
        assert got[k]["_n"] == len(xs)
        for p, w in zip(probs, want):
            assert got[k][f"q{p}"] == pytest.approx(w, rel=1e-12)


def test_quantiles_without_keys_plan_no_cartesian_product(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        found = group_quantiles(spark.range(1001).select(F.col("id").cast("double").alias("v")), [], "v", [0.5], ["m"])
        assert "CartesianProduct" not in found._jdf.queryExecution().toString()
        assert found.first()["m"] == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_bounds_of_few_groups_reach_their_rows_without_a_shuffle(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = spark.range(1001).selectExpr("id", "id % 7 AS k", "CAST(id AS DOUBLE) AS v")
        kept = keep_within_group_quantiles(df, ["k"], "v", 0.01, 0.99)
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()
        assert kept.count() == 1001 - 2 * 7 * 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_approx_quantiles_within_rank_error(spark):
    df = spark.range(10_000).select(F.col("id").cast("double").alias("v"))
    row = group_quantiles_approx(df, [], "v", [0.5], ["m"]).first()
    assert abs(row["m"] - 5000) <= 10_000 * 0.001 + 1


def test_code_trim_floor_and_tiny_groups(spark):
    df = spark.createDataFrame(
        [(1, "g1", 20.0), (2, "g1", 30.0), (3, "g2", 20.0), (4, "g3", 5.0)], "id long, k string, w double"
    )
    kept = {r.id for r in keep_within_group_quantiles(df, ["k"], "w", 0.01, 0.99, 10.0).collect()}
    assert kept == {3}


def test_zscore_flags_nothing_on_constant_single_and_null(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, 5.0, None), (3, 5.0, float("nan"))], "id long, a double, b double")
    rows = zscore_flags(df, ["a", "b"], 3.0).collect()
    assert not any(r.a_out or r.b_out for r in rows)


def test_winsorize_and_median_replace(spark):
    df = spark.createDataFrame([(i, "g", v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "id long, k string, u double")
    w = [r.u for r in winsorize(df, ["k"], "u").orderBy("id").collect()]
    assert w[0] == pytest.approx(1.015) and w[1:3] == [2.0, 3.0] and w[3] == pytest.approx(9.895) and w[4] is None
    m = [r.u for r in replace_tails_with_median(df.where("u is not null"), ["k"], "u").orderBy("id").collect()]
    assert m == [2.5, 2.0, 3.0, pytest.approx(2.75)]


def test_weight_bands(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (10.5,), (200001.0,), (None,), (float("nan"),), (-3.0,)], "w double")
    got = [r.b for r in df.select(weight_band("w").alias("b")).collect()]
    assert got == [None, "(0, 10]", "(10, 25]", "(200000, inf]", None, None, None]
    assert [r.i for r in df.select(band_index("w").alias("i")).collect()][:4] == [None, 0, 1, 16]


def test_text_cleaning_and_tokens(spark):
    # made-up descriptions for the test
    df = spark.createDataFrame([("café 12_x² ½ 中文",), ("123",), ("box 9",), ("straße",), (None,)], "t string")
    assert [r.c for r in df.select(clean_text("t").alias("c")).collect()][:3] == ["café x² ½ 中文", " ", "box "]
    assert [r.c for r in df.select(normalize_text("t").alias("c")).collect()][3:] == ["STRASSE", "[UNK]"]
    t = spark.createDataFrame([("Men's T-shirt 2",), ("",), ("a b c",), (None,)], "t string").select(tokens("t").alias("k"))
    rows = [r.k for r in t.collect()]
    assert rows[0] == ["mens", "tshirt", "2"] and rows[1] == [] and rows[3] is None
    grams = t.select(unigrams_and_bigrams("k").alias("g")).collect()
    assert grams[2].g == ["a", "b", "c", "a b", "b c"] and grams[0].g[-1] == "tshirt 2"
    assert t.select(bigrams("k").alias("b")).collect()[1].b == []


def test_currency_and_rounding(spark):
    df = spark.createDataFrame([("$1,200",), (None,), ("12.50",)], "s string")
    assert [r.v for r in df.select(clean_currency("s").alias("v")).collect()] == [1200, None, None]
    r = spark.createDataFrame([(0.5,), (1.5,), (2.5,)], "x double").select(round_usd("x").alias("r")).collect()
    assert [x.r for x in r] == [0.0, 2.0, 2.0]


def test_inflation_adjustment(spark):
    price = spark.createDataFrame([(y, i) for y, i in zip(range(2016, 2023), [120.0, 123.0, 126.0, 126.0, 123.0, 135.0, 145.0])], "year int, index double")
    df = spark.createDataFrame([(1000.0, 2016), (1000.0, 2015), (-50.0, 2016)], "v double, y int")
    got = [r.out for r in adjust_inflation(df, price, "v", "y", "out").orderBy("y", "v").collect()]
    assert got == [None, -60, 1208]


def test_frequency_vocabulary_order(spark):
    df = spark.createDataFrame([("c",), ("c",), ("a",), ("b",)], "term string")
    v = {r.term: r.id for r in frequency_vocabulary(term_counts(df)).collect()}
    assert v == {"c": 1, "b": 2, "a": 3}


def test_token_ids_padding(spark):
    vocab = spark.createDataFrame([("red", 2), ("bolt", 3)], "term string, id int")
    df = spark.createDataFrame([(1, ["red", "nut"]), (2, []), (3, None)], "record_id long, t array<string>")
    out = token_ids(df, "record_id", "t", vocab, 1, "ids").select("record_id", pad_right("ids", 4).alias("p"))
    got = {r.record_id: r.p for r in out.collect()}
    assert got[1] == [2, 1, 0, 0] and got[2] == [0, 0, 0, 0] and got[3] is None


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_stratified_split_exact_and_partition_independent(spark, parts):
    rows = [(i, "A") for i in range(10)] + [(100 + i, "B") for i in range(5)]
    df = spark.createDataFrame(rows, "id long, s string").repartition(parts)
    out = stratified_split(df, "s", "id", 0.8, 42)
    counts = {(r.s, r.split): r["count"] for r in out.groupBy("s", "split").count().collect()}
    assert counts[("A", "train")] == 8 and counts[("B", "train")] == 4
    if parts == 7:
        again = stratified_split(df.repartition(2), "s", "id", 0.8, 42)
        assert sorted(out.collect()) == sorted(again.collect())


def test_three_way_split_sizes(spark):
    df = spark.range(1003).withColumnRenamed("id", "rid")
    counts = {r.split: r["count"] for r in three_way_split(df, "rid").groupBy("split").count().collect()}
    m = math.floor(0.8 * 1003)
    assert counts["test"] == 1003 - m and counts["train"] == math.floor(0.85 * m)
    assert sum(counts.values()) == 1003


def test_uniform_sample_exact_and_repeatable(spark):
    df = spark.range(500).withColumnRenamed("id", "rid")
    a = uniform_sample(df, 100, "rid", 1).collect()
    b = uniform_sample(df.repartition(5), 100, "rid", 1).collect()
    assert len(a) == 100 and sorted(a) == sorted(b)
    assert uniform_sample(df, 1000, "rid", 1).count() == 500


def test_keep_first_nulls_last(spark):
    df = spark.createDataFrame([(3, "k", None), (2, "k", 5), (1, "k", 5), (4, None, None)], "id long, k string, t int")
    got = {r.k: (r.id, r.n) for r in keep_first(df, ["k"], ["t", "id"], [], count_col="n").collect()}
    assert got == {"k": (1, 3), None: (4, 1)}


def test_metrics(spark):
    df = spark.createDataFrame([("s", 100.0, 110.0), ("s", 200.0, 180.0)], "split string, y double, p double")
    r = split_metrics(df, "y", "p").first()
    assert r.mae == 15 and r.mape == pytest.approx(10) and r.total_diff_pct == pytest.approx(100 / 30)


def test_request_validation(spark):
    # made-up request bodies for the test
    bodies = [
        (1, '[{"ade_month": "JUL", "hscode_04": "8714", "description": "BICYCLE BELLS", "weight": 350}]'),
        (2, '[{"ade_month": "NOV", "hscode_04": "4407", "description": "OAK PLANKS"}]'),
        (3, '[{"ade_month": "MAY", "hscode_04": 7013, "description": "JARS", "weight": 88}]'),
        (4, '[{"ade_month": "SEP", "hscode_04": "0902", "description": "TEA", "weight": "41", "extra": 1},'
            ' {"weight": 12.0, "description": "Y", "hscode_04": "0101", "ade_month": "jan"}]'),
        (5, '[{"ade_month": "MAR"'),
        (6, "[]"),
        (7, None),
        (8, '{"ade_month": "MAR"}'),
        (9, '[{"ade_month": "SEP", "hscode_04": "0902", "description": "TEA", "weight": 12.5}]'),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    got = {(r.request_id, r.pos): (r.valid, r.weight, r.error) for r in parse_requests(df).collect()}
    assert got[(1, 0)][:2] == (True, 350)
    assert not got[(2, 0)][0] and not got[(3, 0)][0] and not got[(9, 0)][0]
    assert got[(4, 0)][:2] == (True, 41) and got[(4, 1)][:2] == (True, 12)
    assert not got[(5, None)][0] and not got[(7, None)][0] and not got[(8, None)][0]
    assert not any(k[0] == 6 for k in got)
    assert all(v[2] for v in got.values() if not v[0])
