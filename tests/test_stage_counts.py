"""Row counts of the trim stages when nothing comes in."""

from cargolens.plans import preparation


def test_stages_without_rows(spark):
    rows = spark.createDataFrame(
        [], "record_id long, hssection string, hscode_04 string, weight double, value double, value_kg double, _band int"
    )
    left, stages = preparation.trim_stages(rows)
    assert left.count() == 0
    assert [(name, seen.get.get("rows", 0)) for name, seen in stages] == [(name, 0) for name in preparation.STAGES]
