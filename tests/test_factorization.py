import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import FMRegressor

from cargolens.ml.factorization import fit_factorization_machine


def _rows(spark, n, width, seed=3):
    """Rows made up for the test; feature 0 is in all of them, and some vectors are dense."""
    rng, rows = np.random.default_rng(seed), []
    for i in range(n):
        ids = sorted({0, *rng.integers(1, width, rng.integers(0, 9)).tolist()})
        x = rng.uniform(0.5, 1.5, len(ids))
        v = Vectors.sparse(width, ids, x)
        rows.append((i, Vectors.dense(v.toArray()) if i % 7 == 0 else v, float(x.sum() + (3 in ids) * (5 in ids))))
    return spark.createDataFrame(rows, ["id", "features", "label"]).repartition(3).persist()


def test_fit_equals_that_of_mllib(spark):
    df = _rows(spark, 600, 20)
    ours = fit_factorization_machine(df, "features", "label", "pred", 20, 4, 15, 0.05, 0.001, 42)
    mllib = FMRegressor(factorSize=4, maxIter=15, stepSize=0.05, regParam=0.001, solver="adamW", seed=42, predictionCol="pred").fit(df)
    assert np.allclose(ours.factors.toArray(), mllib.factors.toArray(), atol=1e-3)
    assert np.allclose(ours.linear.toArray(), mllib.linear.toArray(), atol=1e-3)
    assert abs(ours.intercept - mllib.intercept) < 1e-3
    a, b = ([r.pred for r in m.transform(df).orderBy("id").collect()] for m in (ours, mllib))
    assert np.allclose(a, b, atol=1e-2)


def test_fit_with_rare_features_equals_that_of_mllib(spark):
    df = _rows(spark, 600, 900)
    ours = fit_factorization_machine(df, "features", "label", "pred", 900, 4, 5, 0.05, 0.001, 42)
    mllib = FMRegressor(factorSize=4, maxIter=5, stepSize=0.05, regParam=0.001, solver="adamW", seed=42, predictionCol="pred").fit(df)
    a, b = ([r.pred for r in m.transform(df).orderBy("id").collect()] for m in (ours, mllib))
    assert np.allclose(a, b, atol=1e-2)
