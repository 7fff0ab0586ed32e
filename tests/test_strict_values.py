"""Values with a trailing line break, repeated JSON keys, and models after new bills; all input is made up."""

import pytest

from cargolens.functions.dates import parse_date
from cargolens.functions.numeric import clean_currency
from cargolens.operators.profiling import value_kind
from cargolens.plans import modeling
from cargolens.sources.requests import parse_requests


def test_line_breaks_are_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("12\n",), ("12",), ("1.5\n",), ("2020-01-02\n",)], "x string")
    found = rows.select(value_kind("x"), clean_currency("x"), parse_date("x")).collect()
    assert [r[0] for r in found] == ["text", "integer", "text", "text"]
    assert [r[1] for r in found] == [None, 12, None, None]
    assert found[3][2] is None


def test_weights_and_repeated_keys_in_requests(spark):
    record = '{"ade_month": "JAN", "hscode_04": "0101", "description": "made up", "weight": %s}'
    bodies = [record % r'"41\n"', record % '"41"', record % '41, "note": 1, "note": 2', record % '1, "weight": 7']
    rows = spark.createDataFrame([(i, f"[{b}]") for i, b in enumerate(bodies)], "request_id long, body string")
    found = {r.request_id: (r.valid, r.weight) for r in parse_requests(rows).collect()}
    assert found == {0: (False, None), 1: (True, 41), 2: (True, 41), 3: (True, 7)}


@pytest.fixture
def folder(spark, small_dir, tmp_path):
    for name in ("bol_shipments", "hs_sections", "price_index"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_model_is_not_reused_once_bills_change(spark, small_dir, folder):
    before = modeling.model_path(spark, folder)
    assert modeling.model_path(spark, folder) == before
    spark.read.parquet(f"{small_dir}/bol_shipments.parquet").limit(9).write.mode("append").parquet(f"{folder}/bol_shipments.parquet")
    assert modeling.model_path(spark, folder) != before
