"""Per-section model errors and feed estimate drift, checked against brute-force
pandas computations over the same rows."""

import datetime as dt
import math

import pytest

from cargolens.plans import modeling
from cargolens.sources.tables import read_table


def _close(a, b, rel=1e-9):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return a is None and (b is None or (isinstance(b, float) and math.isnan(b)))
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


def test_errors_by_section_brute_force(spark, small_dir):
    got = {r.hssection: r for r in modeling.errors_by_section(spark, small_dir).collect()}
    test = modeling.scored_rows(spark, small_dir).where("split = 'test'").select(
        "hscode_02", "value", "pred"
    ).toPandas()
    hs = read_table(spark, small_dir, "hs_sections", ["hscode_02", "hssection"]).toPandas().dropna(subset=["hssection"])
    hs["hscode_02"] = hs["hscode_02"].str.upper()
    hs["hssection"] = hs["hssection"].str.upper()
    smallest = hs.groupby("hscode_02")["hssection"].min()
    test["hssection"] = test["hscode_02"].map(smallest)
    assert sum(r.rows for r in got.values()) == len(test)
    for section, part in test.groupby("hssection", dropna=False):
        key = None if isinstance(section, float) and math.isnan(section) else section
        r = got[key]
        y, p = part["value"].astype(float), part["pred"]
        assert r.rows == len(part)
        assert _close(r.value_total, float(y.sum()))
        assert _close(r.pred_total, float(p.sum()))
        assert _close(r.mape, float(100.0 * ((y - p).abs() / y).mean()))


def test_first_rounds_equal_a_shorter_fit(spark):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    from cargolens.ml.models import first_rounds

    # Small made-up rows with repeated feature values and a repeated row.
    rows = [(float(i % 7), float((i * 3) % 5), float(i % 7) * 2.0 + (i % 3)) for i in range(60)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "a double, b double, y double")
    df = VectorAssembler(inputCols=["a", "b"], outputCol="gbt_features").transform(df)

    def gbt(n):
        return GBTRegressor(featuresCol="gbt_features", labelCol="y", predictionCol="_gbt_out",
                            lossType="absolute", maxIter=n, maxDepth=3, stepSize=0.1, seed=7,
                            subsamplingRate=1.0, featureSubsetStrategy="all").fit(df)

    cut = PipelineModel(first_rounds(gbt(6), 3)).transform(df).select("a", "b", "_gbt_out").collect()
    direct = gbt(3).transform(df).select("a", "b", "_gbt_out").collect()
    assert len(cut) == len(direct)
    for c, d in zip(sorted(cut), sorted(direct)):
        assert (c.a, c.b) == (d.a, d.b)
        assert math.isclose(c._gbt_out, d._gbt_out, rel_tol=1e-12, abs_tol=1e-12)
