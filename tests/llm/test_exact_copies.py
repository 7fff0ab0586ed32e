import hashlib
import uuid

import duckdb
import pytest

from cargolens.llm.exact_copies import DigestIndex, EXACT_COPY_REPORT_SQL, exact_copy_report, mark_copies
from tests.oracle import assert_same


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / f"index '{uuid.uuid4().hex}"), buckets=4)


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string")


@pytest.mark.parametrize("loads", [1, 2, 5])
def test_largest_id_of_equal_texts_stays(spark, index, loads):
    texts = ["a", "b", "a", None, "", "A", "a ", "b", "a", "x" * 100_000, "x" * 100_000]
    found = {r.doc_id: r for r in mark_copies(table(spark, enumerate(texts)), index, loads).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        sha = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(found[i]) == (i, same[-1], len(same), i == same[-1], sha)


def test_later_loads_lose_what_the_index_holds(spark, index):
    mark_copies(table(spark, [(1, "old"), (2, "kept")]), index)
    again = DigestIndex(spark, index.entries().inputFiles()[0].removeprefix("file://").rsplit("/", 1)[0].replace("%20", " "), 4)
    assert again.table == index.table
    for _ in range(2):
        found = {r.doc_id: r for r in mark_copies(table(spark, [(5, "old"), (6, "new"), (7, "old")]), again).collect()}
        assert [(found[i].keep_id, found[i].kept, found[i].group_size) for i in (5, 6, 7)] == [(1, False, 2), (6, True, 1), (1, False, 2)]
        assert again.entries().count() == 3


def test_rows_without_id_and_repeated_rows(spark, index):
    rows = [(None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")]
    found = sorted((r.text_sha256[:2], r.doc_id or 0, r.kept) for r in mark_copies(table(spark, rows), index).collect())
    assert found == [("3e", 0, True), ("3e", 0, True), ("ca", 0, False), ("ca", 3, True), ("ca", 3, True)]
    assert mark_copies(table(spark, rows).where("false"), index).count() == 0


def test_report_equals_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
    assert_same(exact_copy_report(spark, small_dir), con, EXACT_COPY_REPORT_SQL)
