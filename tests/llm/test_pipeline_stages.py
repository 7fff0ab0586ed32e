"""Each stage of the corpus pipeline on made-up documents with nulls, repeated ids and a clashing column."""

import random

import pytest

import corpus_pipeline as pipeline

SYLLABLES = ["ba", "ko", "ri", "tun", "mel", "os", "da", "vi", "ser", "an", "lo", "pe"]


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 3))) for _ in range(words))


def documents(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else "xx", "s", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    items = [(i, prose(900 + i, 40)) for i in range(5)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(stage, spark, rows, folder):
    found = stage(spark, rows, folder)
    assert found.columns == rows.columns and stage(spark, rows.where("false"), folder).isEmpty()
    return {r.doc_id: r for r in found.collect()}


def test_poor_documents_go(spark, folder):
    rows = documents(spark, [*(prose(i, 80) for i in range(30)), "too short", None, "same words again and again " * 40])
    assert set(kept(pipeline.keep_good_documents, spark, rows, folder)) == set(range(30))
    assert pipeline.keep_good_documents(spark, rows.drop("lang", "source"), folder).count() == 30


def test_shared_lines_go_from_all_but_one(spark, folder):
    line = "This made up line stands in many of the documents"
    found = kept(pipeline.drop_shared_lines, spark, documents(spark, [*(f"{line}\ntext {i}" for i in range(6)), None]), folder)
    assert [found[i].text for i in range(6)] == [*(f"text {i}" for i in range(5)), f"{line}\ntext 5"]
    assert found[0].n_chars == 6 and found[6].text == "" and found[1].kept == "clash"


def test_one_document_of_each_group_stays(spark, folder):
    base = prose(1, 200)
    found = kept(pipeline.keep_one_of_each_group, spark, documents(spark, [base, f"{base} end", prose(2, 200), None, None, base]), folder)
    assert set(found) == {0, 2, 3, 4}


def test_leaking_documents_go(spark, folder):
    texts = [f"{prose(3, 60)} {prose(902, 40)} {prose(4, 60)}", prose(5, 150), None, ""]
    assert set(kept(pipeline.drop_benchmark_leaks, spark, documents(spark, texts), folder)) == {1, 2, 3}


def test_all_that_is_left_is_encoded(spark, folder):
    found = {r.doc_id: r for r in pipeline.encode_documents(spark, documents(spark, [prose(1, 9), None]), folder).collect()}
    assert found[0].n_ids == len(found[0].ids) > 0 and found[1].n_ids == 0
