"""Profiling a wide table must not multiply its rows."""

from cargolens.operators.profiling import glimpse


def test_glimpse_counts_distinct_values_without_copying_rows(spark):
    nan = float("nan")
    rows = [(1, "a", 0.0), (2, "a", -0.0), (3, "A", nan), (4, None, 2.5), (4, None, None)]
    found = glimpse(spark.createDataFrame(rows, "id long, word string, size double"), ["id"])
    assert {r.column: (r.missing, r.distinct) for r in found.collect()} == {"id": (0, 4), "word": (2, 2), "size": (2, 2)}
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()
