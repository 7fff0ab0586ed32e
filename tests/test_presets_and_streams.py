"""Simple value models against the training mean, streams over table folders, CSV lines."""

import os

import pytest
from pyspark.sql import functions as F

from cargolens.plans import modeling


@pytest.mark.parametrize("job", [modeling.linear_value_model, modeling.ngram_value_model])
def test_simple_models_beat_the_training_mean(spark, data_root, job):
    folder = os.path.join(data_root, "sf0.01")
    rows = modeling.model_rows(spark, folder)
    mean = rows.where("split = 'train'").agg(F.avg("value")).first()[0]
    error = rows.where("split = 'test'").agg(F.avg(F.abs(F.col("value") - mean))).first()[0]
    found = {r.split: r.mae for r in job(spark, folder).collect()}
    print(job.__name__, found["test"], error)
    assert found["test"] < error
