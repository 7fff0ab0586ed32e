import hashlib
import re

from cargolens.llm.fill_in_middle import draws, fill_in_middle, fill_in_middle_report, output_digests, output_pieces

TEXTS = [
    "Several plain words, some 12 numbers.", "été 漢字 𝒳 mixed\nletters\u0000", "", None, "has a <P> mark", "x", "<", "P> S> M>",
    "word " * 9000, "y" * 20_000, "é" * 3000 + "z" * 9000, *(f"text number {i} of many <" for i in range(60)),
]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    one, two, whether, which = draws(doc_id)
    a, b = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or whether % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    if which % 100 < 20:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, form string")


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_draws_are_the_first_groups_of_the_digest():
    assert draws(7)[0] == int(hashlib.sha256(b"1:7").hexdigest()[:8], 16)


def test_outputs_and_restored_texts(spark):
    rows = documents(spark, enumerate(TEXTS)).repartition(5)
    wanted = [expected(*x) for x in enumerate(TEXTS)]
    assert {x[2] for x in wanted} == {"plain", "psm", "spm"}
    assert sorted(tuple(r) for r in fill_in_middle(rows).collect()) == wanted
    digests = sorted(tuple(r) for r in output_digests(output_pieces(rows)).collect())
    assert digests == [(*x[:5], sha(x[5]), sha(t)) for x, t in zip(wanted, TEXTS)]


def test_repeated_and_missing_ids_stay_apart(spark):
    rows = [(3, "first text"), (3, "second one"), (3, "first text"), (None, "no id"), (None, None)]
    found = output_digests(output_pieces(documents(spark, rows))).collect()
    assert sorted(r.restored_sha256 for r in found) == sorted(sha(t) for _, t in rows)
    assert sorted(str(r.doc_id) for r in found) == ["3", "3", "3", "None", "None"]
    assert output_digests(output_pieces(documents(spark, rows).where("false"))).count() == 0


def test_report_restores_every_document(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    found = fill_in_middle_report(spark, small_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.restored_sha256 == sha(texts[r.doc_id])
        assert r.output_sha256 == sha(expected(r.doc_id, texts[r.doc_id])[5])
