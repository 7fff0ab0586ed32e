"""CSV folders with made-up files, and plain types for their columns."""

import datetime as dt

import pytest

from cargolens.operators.plain_types import infer_types, to_types, typed_column_report
from cargolens.sources.csv_folders import read_csv_folder


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "NJ one.csv").write_text('﻿code,text,n\n01,"x, ""y""",1\n02,,2\n')
    (tmp_path / "NY.csv").write_text("n,code,n\n3,03,9\n")
    (tmp_path / "PA.csv").write_text("n,code,n\n4,04,9\n")
    (tmp_path / "only header.csv").write_text("day,code\n")
    return str(tmp_path)


def test_fields_bind_by_the_header_of_their_file(spark, folder):
    rows = read_csv_folder(spark, folder).select("file_name", "code", "text", "n", "day").collect()
    assert sorted((r.file_name[:2], r.code, r.text, r.n, r.day) for r in rows) == [
        ("NJ", "01", 'x, "y"', "1", None), ("NJ", "02", None, "2", None), ("NY", "03", None, "3", None), ("PA", "04", None, "4", None),
    ]


def test_empty_folder_is_refused(spark, tmp_path):
    with pytest.raises(ValueError):
        read_csv_folder(spark, str(tmp_path))


VALUES = {
    "day": (["2020-01-31", "02/28/2021", "NA"], "date"),
    "not_a_day": (["2020-01-31", "2020-02-31", None], "string"),
    "whole": (["$1,200", "-3", "+4"], "bigint"),
    "gaps": (["1", "", "2"], "double"),
    "number": (["1", "2.5e3", ".5"], "double"),
    "large": (["1", "99999999999999999999", "2"], "double"),
    "text": (["1", "2", "3 kg"], "string"),
    "line_break": (["1", "2\n", "3"], "string"),
    "empty": ([None, "", "NA"], "string"),
    "code": (["0101", "0202", "0303"], "string"),
}


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(list(zip(*[v for v, _ in VALUES.values()])), ", ".join(f"{c} string" for c in VALUES))


def test_narrowest_type_that_fits_all_values(spark, table):
    types = infer_types(table.repartition(3), ["code"])
    assert types == {c: kind for c, (_, kind) in VALUES.items()}
    typed = to_types(table, types)
    assert dict(typed.dtypes) == types
    first = typed.first()
    assert (first.day, first.whole, first.number, first.code) == (dt.date(2020, 1, 31), 1200, 1.0, "0101")
    assert set(infer_types(table.where("false")).values()) == {"string"}


def test_report_counts_values(spark, table):
    found = {r.column: tuple(r)[1:] for r in typed_column_report(to_types(table, infer_types(table, ["code"]))).collect()}
    assert found["day"] == ("date", 2, 1, 2, dt.date(2020, 1, 31), dt.date(2021, 2, 28), None, None)
    assert found["gaps"] == ("double", 2, 1, 2, None, None, 1.0, 2.0)
    assert found["empty"] == ("string", 0, 3, 0, None, None, None, None)
