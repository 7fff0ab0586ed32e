"""Results of jobs without reference SQL, held against pandas over the same tables."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from cargolens.functions.numeric import ERROR_BAND_EDGES, band_labels
from cargolens.plans import cleaning, feed, features, modeling, preparation, profiles
from cargolens.session import is_complete


@pytest.fixture(scope="module")
def bills(small_dir):
    return pd.read_parquet(f"{small_dir}/bol_shipments.parquet")


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return modeling.model_rows(spark, small_dir).toPandas().set_index("record_id")


@pytest.fixture(scope="module")
def predicted(spark, small_dir, rows):
    found = modeling.predict_shipment_values(spark, small_dir).toPandas().set_index("record_id")
    test = rows[rows.split == "test"]
    assert sorted(found.index) == sorted(test.index) and (found.pred > 0).all()
    assert (found.value == test.value.reindex(found.index)).all()
    return found.join(test[["weight", "hscode_04"]])


def check_errors(found, predicted, key):
    found = found.toPandas().set_index(key.name)
    groups = predicted.groupby(key, observed=True)
    assert sorted(found.index) == sorted(groups.groups)
    for name, own in groups:
        miss = own.value - own.pred
        wanted = [len(own), 100 * (miss.abs() / own.value).mean(), 100 * (miss / own.value).mean(), own.value.mean(), own.pred.mean(), own.value.sum(), own.pred.sum()]
        assert found.loc[name].tolist() == pytest.approx(wanted)


def test_errors_per_band_and_code(spark, small_dir, predicted):
    bands = pd.cut(predicted.weight.astype(float), ERROR_BAND_EDGES, labels=band_labels(ERROR_BAND_EDGES)).astype(str).rename("bin")
    check_errors(modeling.errors_by_band(spark, small_dir), predicted, bands)
    check_errors(modeling.errors_by_code(spark, small_dir), predicted, predicted.hscode_04)


def test_samples_of_test_rows(spark, small_dir, predicted):
    found = modeling.residual_sample(spark, small_dir, n=30).toPandas().set_index("record_id")
    assert len(found) == 30 and found.index.is_unique
    assert found.predicted.to_dict() == predicted.pred.reindex(found.index).to_dict()
    assert np.allclose(found.residual, found.actual - found.predicted)
    again = modeling.residual_sample(spark, small_dir, n=30).toPandas().set_index("record_id")
    assert set(again.index) == set(found.index)
    found = modeling.spot_check_predictions(spark, small_dir, n=10_000).toPandas().set_index("record_id")
    assert sorted(found.index) == sorted(predicted.index)
    miss = found.value - found.pred
    assert np.allclose(found.abs_error, miss.abs()) and np.allclose(found.pct_error, 100 * miss / found.value)


def test_code_vectors_and_model_features(spark, small_dir, rows):
    train = rows[rows.split == "train"]
    found = modeling.hs_code_embeddings(spark, small_dir).orderBy("id").collect()
    assert [r.code for r in found] == [None, *sorted(train.hscode_04.unique())]
    assert {len(r.vector) for r in found} == {math.isqrt(len(found))}
    vectors = {r.record_id: r.fm_features for r in modeling.assemble_model_features(spark, small_dir).collect()}
    assert sorted(vectors) == sorted(train.index) and len({v.size for v in vectors.values()}) == 1
    months = train.ade_month.nunique()
    for record, vector in vectors.items():
        code = months + [r.code for r in found].index(train.hscode_04[record])
        assert sum(i < months for i in vector.indices) == 1 and vector[code] == 1


def test_each_training_adds_one_run(spark, small_dir):
    metrics = f"{modeling.runs_root(spark)}/metrics"
    before = {r.run_id for r in spark.read.parquet(metrics).collect()} if is_complete(spark, metrics) else set()
    log = modeling.training_run_log(spark, small_dir).toPandas()
    new = log[~log.run_id.isin(before)]
    assert before <= set(log.run_id) and new.run_id.nunique() == 1
    assert sorted(new.split) == ["test", "train", "validation"]


def test_prepared_parts_are_written(spark, small_dir):
    found = preparation.prepare_training_set(spark, small_dir).collect()
    assert sorted(r.split for r in found) == ["test", "train"]
    assert all(spark.read.option("header", True).csv(r.path).count() == r.rows > 0 for r in found)


def test_month_indicators(spark, small_dir, bills):
    found = cleaning.shipment_dummies(spark, small_dir).toPandas().set_index("record_id")
    months = bills.set_index("record_id").date_estimated_arrival.dt.strftime("%b").str.upper()
    wanted = pd.get_dummies(months, prefix="ade_month").reindex(found.index)
    assert found.equals(wanted[found.columns]) and len(found) == len(bills)


def test_glimpse_of_all_columns(spark, small_dir, bills):
    found = {r.column: r for r in profiles.shipment_glimpse(spark, small_dir).collect()}
    assert sorted(found) == sorted(bills.columns)
    repeats = int(bills.drop(columns="record_id").duplicated().sum())
    for name, row in found.items():
        column = bills[name]
        assert (row.missing, row.distinct, row.repeats) == (column.isna().sum(), column.nunique(), repeats)
        if row.data_type == "double":
            assert (row.min, row.max) == (round(column.min(), 3), round(column.max(), 3))


def test_approximate_bins_are_even(spark, small_dir, bills):
    found = features.approx_weight_bins(spark, small_dir).toPandas().sort_values("weight")
    assert len(found) == (bills.harmonized_weight > 0).sum() and found.bin.is_monotonic_increasing
    for k in range(1, 32):
        below = (found.bin < k).mean()
        ties = found.weight.value_counts(normalize=True).max()
        assert abs(below - k / 32) <= 0.002 + ties + 1 / len(found)


def test_repaired_unit_prices(spark, small_dir):
    table = pd.read_parquet(f"{small_dir}/import_feed.parquet")
    table = table[(table.weight_kg_outliers_off > 0) & table.value_usd_pred.notna()].copy()
    table["u"] = table.value_usd_pred / table.weight_kg_outliers_off
    groups = table.groupby(["ada_month", "hscode_04"], dropna=False).u
    price = table.u.clip(groups.transform("quantile", 0.005), groups.transform("quantile", 0.995))
    value = price * table.weight_kg_outliers_off
    calm = value.groupby(table.ada_month).transform("sum") <= 1e11
    found = feed.repair_feed_unit_prices(spark, small_dir).toPandas().set_index("feed_id")
    assert sorted(found.index) == sorted(table.feed_id) and calm.any()
    own = found.reindex(table.feed_id[calm])
    assert np.allclose(own.usd_kg, price[calm]) and np.allclose(own.value_usd, value[calm]) and not own.rounds.any()
