import random
import re
from collections import Counter

import pytest

from cargolens.llm.spelling_variants import document_words, group_spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences):
    counts = {w: n for w, n in Counter(occurrences).items() if w and n >= 2 and re.fullmatch("[a-zÀ-ÿ]{7,}", w)}
    rows = {}
    for word, n in counts.items():
        around = [w for w in counts if near(word, w)]
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 10 * n else None
        rows[word] = [form, word, n, len(around), counts.get(form)]
    for row in rows.values():
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {w: tuple(r) for w, r in rows.items()}


@pytest.fixture(scope="module")
def occurrences():
    # Made-up misspellings: chains of rarer and rarer forms, doubled letters, ties and accented letters.
    pick = random.Random(3)
    words = ["shipment", "weights", "aaaaaaa", "aaaaaaaa", "élévation", "ÉLévation", "elevation", "x" * 90, "x" * 91]
    found = [w for w in words for _ in range(pick.choice([1, 3, 2000]))] + ["shipment"] * 3000
    found += ["shipmant"] * 200 + ["shapmant"] * 20 + ["shapmamt"] * 2 + ["shipmeat"] * 200 + ["shipments"] * 40
    for _ in range(600):
        word = list(pick.choice(words))
        at = pick.randrange(len(word))
        word[at : at + 1] = pick.choice(["", "e", "é", word[at] * 2])
        found += ["".join(word)] * pick.randint(1, 4)
    return [*found, None, None, "", "short", "short", "漢字漢字漢字漢字", "漢字漢字漢字漢字", "withdigit1", "withdigit1", "newline\n", "newline\n"]


@pytest.mark.parametrize("blocks", [1 << 23, 40])
def test_variants_equal_brute_force(spark, occurrences, blocks):
    words = spark.createDataFrame([(w, "clash") for w in occurrences], "word string, n string")
    rows = group_spelling_variants(words, most_blocks=blocks).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    wanted = expected(occurrences)
    assert found == wanted and len(rows) == len(found)
    assert wanted["shapmamt"][1] == "shipment"
    assert group_spelling_variants(words.where("false")).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Shipment of SHIPMENTS, élÉvation×x 12 longword9longest", None, "", "short ones", "a" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.word) for r in document_words(rows).collect())
    assert found == [(0, "longest"), (0, "longword"), (0, "shipment"), (0, "shipments"), (0, "élÉvation×x"), (4, "a" * 50_000)]
