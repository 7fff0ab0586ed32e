"""Year-over-year value per kg by HS code, checked against a brute-force pandas
computation and on odd rows."""

import math

import numpy as np

from cargolens.plans import preparation


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_code_value_trend_brute_force(spark, small_dir):
    got = {(r.hscode_04, r.ade_year): r for r in preparation.code_value_trend(spark, small_dir).collect()}
    bills = (
        preparation.read_prepared(spark, small_dir)
        .select("record_id", "hscode_04", "ade_year", "value_2022", "weight")
        .distinct()
        .toPandas()
    )
    bills = bills[bills["weight"] != 0]
    bills["x"] = bills["value_2022"] / bills["weight"].astype(float)
    want = {}
    for (code, year), part in bills.groupby(["hscode_04", "ade_year"]):
        xs = np.sort(part["x"].to_numpy())
        want[(code, int(year))] = (len(xs), *[float(np.quantile(xs, p)) for p in (0.25, 0.5, 0.75)])
    assert set(got) == set(want)
    for key, (n, q25, med, q75) in want.items():
        r = got[key]
        assert r.rows == n and _close(r.q25, q25) and _close(r.median, med) and _close(r.q75, q75)
    for (code, year), r in got.items():
        earlier = [y for (c, y) in got if c == code and y < year]
        if not earlier:
            assert r.median_change_pct is None
        else:
            prev = got[(code, max(earlier))].median
            expect = None if prev == 0 else 100.0 * (r.median - prev) / abs(prev)
            assert _close(r.median_change_pct, expect)


def test_value_trend_on_odd_rows(spark):
    # Made-up bills: one code with a single bill, a year whose median is 0,
    # a bill without a value per kg and repeated values.
    rows = [
        ("0101", 2017, 2.0), ("0101", 2017, 2.0), ("0101", 2017, 4.0), ("0101", 2017, None),
        ("0101", 2018, 3.0),
        ("0202", 2016, 0.0), ("0202", 2016, 0.0), ("0202", 2019, 5.0),
        ("0303", 2020, 7.5),
    ]
    df = spark.createDataFrame(rows, "hscode_04 string, ade_year int, usd_kg_2022 double")
    got = {(r.hscode_04, r.ade_year): r for r in preparation.value_trend(df).collect()}
    a = got[("0101", 2017)]
    assert (a.rows, a.q25, a.median, a.q75, a.median_change_pct) == (3, 2.0, 2.0, 3.0, None)
    assert _close(got[("0101", 2018)].median_change_pct, 50.0)
    assert got[("0202", 2016)].median == 0.0
    assert got[("0202", 2019)].median_change_pct is None
    c = got[("0303", 2020)]
    assert (c.rows, c.q25, c.median, c.q75) == (1, 7.5, 7.5, 7.5)
