"""Suggested HS codes against a plain naive Bayes, and on held-out bills."""

import math
import random
from collections import Counter

import pytest

from cargolens.plans import suggestions


def plain_bayes(known, chapter, terms):
    bills, pairs = Counter(c for c, _ in known), Counter((c, t) for c, ts in known for t in ts)
    usual = Counter(t for _, ts in known for t in ts)
    inside = [c for c in bills if chapter and c.startswith(chapter)] or list(bills)
    top = max(inside, key=lambda c: (bills[c], c))
    scores = {}
    for c in inside:
        gains = [math.log1p(pairs[c, t] * len(known) / (2 * usual[t])) for t in terms if pairs[c, t]]
        if gains or c == top:
            scores[c] = math.log(bills[c]) + sum(gains) + len(terms) * math.log(2 / (bills[c] + 2))
    best = min(scores, key=lambda c: (-scores[c], c))
    return best, 1 / sum(math.exp(s - scores[best]) for s in scores.values())


def test_suggestions_equal_plain_bayes(spark):
    # Made-up bills: four codes with words of their own and some that all share.
    pick = random.Random(3)
    words = {"0101": "horse live", "0102": "cattle live", "8501": "motor electric", "8502": "generator electric"}
    known = [(c, sorted({*pick.sample(words[c].split(), pick.randint(0, 2)), pick.choice("abc")})) for c in pick.choices([*words], [4, 2, 3, 1], k=80)]
    asked = [(1, "01", ["cattle"]), (2, "85", ["cattle", "generator"]), (3, None, ["motor", "a"]), (4, "99", ["horse"]),
             (5, "01", ["never"]), (6, "85", []), (7, "01", ["cattle"])]
    rows = suggestions.suggest_codes(
        spark.createDataFrame(known, "code string, terms array<string>"), spark.createDataFrame(asked, "id long, chapter string, terms array<string>")
    ).collect()
    assert sorted(r.id for r in rows) == [a[0] for a in asked]
    found = {r.id: r for r in rows}
    for id_, chapter, terms in asked:
        code, confidence = plain_bayes(known, chapter, terms)
        assert (found[id_].suggested, found[id_].confidence) == (code, pytest.approx(confidence))


def test_held_out_bills_get_their_code_back(spark, small_dir):
    found = suggestions.suggest_hs_codes(spark, small_dir).toPandas()
    held = found[found.held_out].sort_values("confidence", ascending=False)
    right = held.code == held.suggested
    assert found.record_id.is_unique and found.suggested.notna().all() and found.code[~found.held_out].isna().all()
    assert right.mean() > 0.7 and right[: len(held) // 2].mean() >= right[len(held) // 2 :].mean()
