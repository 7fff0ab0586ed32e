"""Each operator against a brute-force version or an exact round trip, on made-up texts.

The texts include null, empty and repeated ones, missing and repeated ids, and
columns whose names clash with those of the results.
"""

import random
import re
import zlib

import numpy as np
import pytest

from cargolens.llm import (
    decontamination, language_id, near_duplicates, quality_rules, repeated_lines, repeated_passages, sentence_pieces,
    token_files, toxicity,
)

SYLLABLES = ["ba", "ko", "ri", "tun", "mel", "os", "da", "vi", "ser", "an", "lo", "pe"]


def prose(seed, words, syllables=SYLLABLES):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 3))) for _ in range(words))


def table(spark, texts, **more):
    """Documents with ids from 1, a clashing column and any more columns."""
    rows = [(i + 1, t, "clash", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    kinds = "".join(f", {k} string" for k in more)
    return spark.createDataFrame(rows, f"doc_id long, text string, kept string{kinds}")


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 60) for i in range(12)]
    changed = [" ".join(w if i % 30 else "other" for i, w in enumerate(b.split())) for b in base[:4]]
    return [*base, *changed, base[0], base[0].upper(), None, "", " \n\t", "one", "One", "été 漢字 ▁ a\u0000b"]


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, ["x"]).where("false")


def test_near_duplicates_equal_brute_force(spark, texts, empty):
    def shingles(text, size=2):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        size = min(size, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), shingle_words=2).collect()}
    assert [found[i + 1].component_id - 1 for i in range(len(texts))] == group
    assert [found[i + 1].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_large_family_is_linked_over_blocks(spark):
    base = prose(1, 300).split()
    copies = [" ".join([*base[:i], f"changed{i}", *base[i + 1 :]]) for i in range(300)]
    copies += [" ".join([*base[:i], *(f"new{i}x{j}" for j in range(80))]) for i in range(180, 300, 40)]
    found = near_duplicates.near_duplicates(table(spark, copies), shingle_words=2).collect()
    assert {r.component_id for r in found if r.doc_id <= 300} == {1}


def test_bucket_members_are_tied_past_a_dissimilar_first_one(spark):
    # All four share one bucket only. The first is like none of the others, which form a chain of similar texts.
    values = np.random.default_rng(3).integers(0, 2**32, (2, near_duplicates.MINIMA), dtype=np.uint32)
    chain = [values[1].copy() for _ in range(3)]
    chain[1][:40], chain[2][:80] = values[0][:40], values[0][:80]
    rows = [(i, near_duplicates.packed_bits(v).tolist(), [7, 100 + i]) for i, v in enumerate([~values[1], *chain], 1)]
    distinct = spark.createDataFrame(rows, "doc_id long, bits array<long>, bands array<long>")
    found = {r.node: r.component for r in near_duplicates._families(distinct, 0.6).collect()}
    assert found == {2: 2, 3: 2, 4: 2}


@pytest.mark.parametrize("block", [1, 2, 4096])
def test_blocks_of_a_bucket_are_all_compared(spark, monkeypatch, block):
    # One bucket of made-up signatures: pairs of similar ones among many that are unlike each other.
    monkeypatch.setattr(near_duplicates, "COMPARED_DOCUMENTS", block)
    values = np.random.default_rng(8).integers(0, 2**32, (12, near_duplicates.MINIMA), dtype=np.uint32)
    values[6:, :130] = values[:6, :130]
    rows = [(i, near_duplicates.packed_bits(v).tolist(), [7]) for i, v in enumerate(values, 1)]
    distinct = spark.createDataFrame(rows, "doc_id long, bits array<long>, bands array<long>")
    found = {r.node: r.component for r in near_duplicates._families(distinct, 0.6).collect()}
    assert found == {i: (i - 1) % 6 + 1 for i in range(1, 13)}


def test_rows_without_id_are_kept(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id long, text string")
    found = sorted(near_duplicates.near_duplicates(rows).collect(), key=str)
    assert len(found) == 4 and all(r.kept for r in found)


def test_estimate_is_close_to_similarity(spark):
    a = np.unique(np.random.default_rng(1).integers(0, 2**63, 3000, dtype=np.uint64))
    b = np.concatenate([a[:2400], a[:600] + np.uint64(1)])
    bits = [near_duplicates.packed_bits(near_duplicates.minima(near_duplicates.mix(x))).tolist() for x in (a, b)]
    row = spark.createDataFrame([bits], "a array<long>, b array<long>").select(near_duplicates.estimated_similarity("a", "b").alias("s"))
    assert abs(row.first().s - 2400 / 3600) < 0.15


def test_repeated_lines_equal_brute_force(spark, empty):
    shared, short = "This line of made up words is in many of the texts", "short line"
    texts = [f"{prose(i, 12)}\n  {shared}\t\n{short}\n{shared.upper()}" for i in range(6)] + [None, "", "\n\n"]
    found = {r.doc_id: r for r in repeated_lines.drop_repeated_lines(table(spark, texts), filter_bits=21).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if i == 5 or x.strip().lower() != shared.lower()]
        row = found[i + 1]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    tiny = repeated_lines.drop_repeated_lines(table(spark, texts), filter_bits=3)
    assert {r.doc_id: r.text for r in tiny.collect()} == {k: r.text for k, r in found.items()}
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_repeated_passages_equal_brute_force(spark, empty):
    passage, length = prose(5, 90), 250
    texts = [f"{prose(i, 40)} {passage[i:]} {prose(-i, 20)}" for i in range(5)]
    texts += [texts[0], "ab" * 300, "é" * 130, None, "", "short", prose(77, 300)]
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for r in raw:
        for i in range(len(r) - length + 1):
            seen[r[i : i + length]] = seen.get(r[i : i + length], 0) + 1
    found = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(table(spark, texts), length).collect()}
    for k, r in enumerate(raw):
        gone = np.zeros(len(r) + 1, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        row = found[k + 1]
        assert bytes(row.kept) == bytes(b for b, g in zip(r, gone) if not g), k
        assert row.n_spans == (np.diff(np.concatenate([[0], gone])) == 1).sum()
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def test_quality_counts_and_verdicts(spark, empty):
    good = [prose(i, 80) for i in range(40)]
    bad = [" ".join(w + "###" for w in good[0].split()), " ".join(["same words over and over again for ever"] * 9), "too short", None]
    rows = table(spark, good + bad, lang=["xx"] * 43 + [None], source=["s"] * 43 + [None])
    found = {r.doc_id: r for r in quality_rules.judge_quality(rows).collect()}
    assert all(found[i + 1].kept for i in range(40)) and not any(found[i + 1].kept for i in range(40, 44))
    assert found[41].n_symbols == 240 and found[42].n_repeat_words == 72 and found[44].n_words == 0
    assert quality_rules.judge_quality(empty).count() == 0


def test_language_network_on_held_out_texts(spark, empty):
    other = ["zu", "gra", "ek", "schi", "not", "welf", "um", "ju"]
    known = [(prose(i, 60, s), lang) for i in range(60) for lang, s in (("aa", SYLLABLES), ("bb", other))]
    labelled = spark.createDataFrame([*known, (None, "aa"), ("text", None)], "text string, lang string")
    new = [prose(1000 + i, 30, s) for i in range(20) for s in (SYLLABLES, other)] + [None, "12 34", "", "½ ² Ⅷ"]
    found = {r.doc_id: r for r in language_id.identify_languages(table(spark, new), labelled).collect()}
    right = sum(found[i + 1].lang_pred == ("aa", "bb")[i % 2] for i in range(40))
    assert right >= 38 and [found[i].lang_pred for i in (41, 42, 43, 44)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.identify_languages(table(spark, new), labelled.where("false")).collect()} == {"und"}
    assert language_id.identify_languages(empty, labelled).count() == 0


def test_network_gradients_match_differences():
    network = language_id.ByteNetwork(3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    windows = np.random.default_rng(2).integers(0, 5, (6, 4)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1])

    def loss():
        chances, _ = network.probabilities(windows)
        return -np.log(chances[:, np.arange(4), labels]).mean()

    found = network.gradients(windows, labels)
    for name, at in (("state", (0, 2, 5)), ("state", (1, 3, 20)), ("bytes", (1, 2, 7)), ("out", (0, 1, 2)), ("bias", (1,))):
        start = network.weights[name][at]
        network.weights[name][at] = start + 1e-3
        above = loss()
        network.weights[name][at] = start - 1e-3
        assert abs((above - loss()) / 2e-3 - found[name][at]) < 1e-4
        network.weights[name][at] = start


def test_toxicity_sees_disguised_words(spark, empty):
    # Made-up insults, plain and disguised.
    clean = [prose(i, 50) for i in range(150)]
    toxic = [f"{prose(1000 + i, 25)} {('dolkin', 'brimot')[i % 2]} {prose(2000 + i, 25)}" for i in range(60)]
    labelled = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic], "text string, toxic int")
    new = ["you d0lk1n there", "a b r i m o t here", "such a brrriiimooot", "Dolkin!", prose(9, 50), None, "", "room 101"]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, new), labelled).collect()}
    assert [found[i + 1] >= 0.7 for i in range(8)] == [True] * 4 + [False] * 4
    assert toxicity.score_toxicity(empty, labelled).count() == 0
    assert {r.score < 0.1 for r in toxicity.score_toxicity(table(spark, new), labelled.where("toxic = 0")).collect()} == {True}


def test_toxicity_reads_signs_at_the_end_and_doubled_letters(spark):
    # Made-up insults, disguised in ways that the labelled texts do not show.
    clean = [prose(i, 50) for i in range(150)]
    toxic = [f"{prose(1000 + i, 25)} {('dolkin', 'brimot')[i % 2]} {prose(2000 + i, 25)}" for i in range(60)]
    labelled = spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic], "text string, toxic int")
    new = ["a brimo7 here", "8r1m07", "ddoollkkiinn", "d0lk1n!!", "brrimmot", "total!", "aall wwell", "mp3 x2", "a1" * 3000]
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, new), labelled).collect()}
    assert [found[i + 1] >= 0.7 for i in range(9)] == [True] * 5 + [False] * 4


def test_labels_are_drawn_at_even_rates(spark):
    documents = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 4 = 0 AS INT) AS toxic")
    drawn = dict(toxicity.labelled_sample(documents, labels, toxic=1000, clean=40_000).groupBy("toxic").count().collect())
    assert 850 < drawn[1] < 1150 and drawn[0] == 15_000
    assert toxicity.labelled_sample(documents, labels.where("false")).count() == 0


def test_all_labels_are_learned_from_unless_fewer_are_wanted(spark):
    documents = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text")
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 4 = 0 AS INT) AS toxic")
    assert dict(toxicity.labelled_sample(documents, labels).groupBy("toxic").count().collect()) == {0: 15_000, 1: 5_000}


def test_pieces_equal_search_without_sharing_and_decode(spark, texts, empty):
    vocabulary = sentence_pieces.Vocabulary.load(sentence_pieces.default_model())
    texts = [*texts, "  two  spaces ", " ", "a\nb\r\n"]
    encoded = sentence_pieces.encode_pieces(table(spark, texts), vocabulary)
    found = {r.doc_id: r for r in sentence_pieces.decode_pieces(encoded, vocabulary).collect()}
    for i, text in enumerate(texts):
        assert found[i + 1].decoded == (text or "")
        marked = re.findall(r" +(?= [^ ])| [^ ]+| +", f" {text}") if text else []
        assert found[i + 1].ids == [i for word in marked for i in next(vocabulary.search([word]))]
    assert sentence_pieces.encode_pieces(empty, vocabulary).count() == 0


def test_leaks_are_found_also_when_reworded(spark, empty):
    items = [prose(500 + i, 30 + i) for i in range(20)]
    reworded = " ".join(w if i % 6 else "changed" for i, w in enumerate(items[3].split()))
    texts = [f"{prose(i, 100)} {items[i]} {prose(-i, 50)}" for i in range(3)]
    texts += [f"{prose(8, 90)} {reworded}", prose(9, 200), " ".join(items[5].split()[:6]) + prose(10, 90), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (None, "x"), (77, None), (78, "")], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2), (4, 3)}
    assert decontamination.find_leaks(empty, benchmark).count() == 0
    assert decontamination.find_leaks(table(spark, texts), benchmark.where("false")).count() == 0


def test_leaks_of_repeated_and_common_items(spark):
    # A third of the items are copies of one text, and two are short and made of words that all items hold.
    common = "the of and to in is"
    items = [prose(700, 40)] * 20 + [f"{common} {prose(700 + i, 40)}" for i in range(1, 39)] + ["to the and of is in", "in of to"]
    texts = [f"{prose(i, 90)} {item} {prose(-i, 60)}" for i, item in enumerate((items[0], items[-2], items[-1], items[30]), 1)]
    texts.append(" ".join(f"{a} {b}" for a, b in zip(prose(20, 60).split(), prose(21, 60).split())))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert {(1, i) for i in range(20)} | {(2, 58), (3, 59), (4, 30)} <= found
    assert not any(doc == 5 for doc, _ in found)


def test_answers_count_only_where_given(spark):
    items = [prose(800 + i, 59) for i in range(6)]
    texts = [f"{prose(i, 90)} {' '.join(items[i].split()[:51])} {' '.join(['unrelated'] * 150)}" for i in range(2)]
    rows = [(i, t, "forty two" if i == 1 else None) for i, t in enumerate(items)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string, answer string")
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.answer_common) for r in found] == [(1, 0, None)]
    found = decontamination.find_leaks(table(spark, texts), benchmark.drop("answer")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1)}


def test_common_words_equal_table():
    pick = random.Random(4)
    for _ in range(50):
        a, b = ([pick.randint(0, 5) for _ in range(pick.randint(1, 20))] for _ in range(2))
        rows = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1, j + 1] = rows[i, j] + 1 if x == y else max(rows[i, j + 1], rows[i + 1, j])
        assert decontamination.common_words(np.array(a), np.array(b)) == rows[-1, -1]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files_over_blocks(spark, tmp_path, block):
    lengths = [3, 0, 7, 1, 0, 12]
    ids = [x for n in lengths for x in [*range(5, 5 + n), 2]] + [9, 9]
    (tmp_path / "a.bin").write_bytes(np.array(ids, "<u2").tobytes() + b"\x02")
    (tmp_path / "b.bin").write_bytes(b"")
    (tmp_path / "c.bin").write_bytes(np.array([2], "<u2").tobytes())
    found = token_files.token_file_documents(spark, str(tmp_path), 2, block_tokens=block).orderBy("path", "document").collect()
    assert [(r.path[-5], r.document, r.n_tokens) for r in found] == [*(("a", i, n) for i, n in enumerate([*lengths, 2])), ("c", 0, 0)]


def test_held_out_fold_follows_the_checksum(spark):
    rows = spark.range(50).withColumnRenamed("id", "doc_id")
    found = rows.select("doc_id", language_id.held_out(7, 2).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.doc_id).encode()) % 7 == 2) for r in found)
