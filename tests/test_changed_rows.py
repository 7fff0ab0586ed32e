"""Comparing tables by fingerprints, and month-named files; rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cargolens.operators.setops import changed_rows, tables_equal
from cargolens.sources.month_files import month_paths, read_months, write_months

SCHEMA = "id long, month string, x double, t string"
OLD = [(1, "a", 1.0, "x"), (2, "a", None, "x"), (3, "b", float("nan"), None), (4, "b", 0.0, "y"), (5, None, 1.0, "z"), (6, "c", 1.0, "s")]


@pytest.mark.parametrize("slices", [1, 256])
def test_changes_are_named(spark, slices):
    new = [(1, "a", 1.0, "x"), (2, "a", 0.0, "x "), (3, "b", float("nan"), None), (4, "b", -0.0, "y"), (5, None, 2.0, "z"), (7, "c", 1.0, "s")]
    old, new = (spark.createDataFrame(r, SCHEMA) for r in (OLD, new))
    found = {r.id: (r.month, r.change, r.columns) for r in changed_rows(old, new, "id", "month", slices).collect()}
    assert found == {
        2: ("a", "changed", ["t", "x"]), 5: (None, "changed", ["x"]), 6: ("c", "removed", None), 7: ("c", "added", None),
    }
    assert changed_rows(old, old, "id", "month", slices).isEmpty()
    assert {r.change for r in changed_rows(old, new.where("false"), "id", "month", slices).collect()} == {"removed"}


@pytest.mark.parametrize("other,equal", [
    (OLD[::-1], True), (OLD[:5], False), ([*OLD, OLD[0]], False), ([*OLD[:5], (6, "c", None, "s")], False),
    ([(1, "a", 1.0, "x"), (2, "a", None, "x"), (3, "b", None, None), *OLD[3:]], False), ([*OLD[:5], (6, None, 1.0, "c")], False),
])
def test_equality_of_row_multisets(spark, other, equal):
    a, b = (spark.createDataFrame(r, SCHEMA) for r in (OLD, other))
    assert tables_equal(a, b).first().equal is equal
    assert tables_equal(a, b.withColumn("x", F.col("x").cast("float"))).first().equal is False


def test_months_are_read_by_name(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2020, 1, 5)), (2, dt.date(2020, 2, 1)), (3, dt.date(2020, 2, 9))], "id int, day date")
    folder = str(tmp_path / "feed")
    write_months(rows, F.col("day"), folder, "feed")
    rows.write.parquet(f"{folder}/feed_202001_val.parquet")
    assert set(month_paths(spark, folder)) == {"202001", "202002"}
    assert {(r.id, r.month) for r in read_months(spark, folder).collect()} == {(1, "202001"), (2, "202002"), (3, "202002")}
    assert read_months(spark, folder, ["202002"]).count() == 2
    with pytest.raises(FileNotFoundError):
        read_months(spark, folder, ["202003"])
