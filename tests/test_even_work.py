from pyspark.sql import functions as F

from cargolens.plans import modeling


def test_training_rows_are_dealt_evenly_over_tasks(spark, small_dir):
    rows = modeling.model_rows(spark, small_dir).where("split = 'train'")
    sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) >= min(spark.sparkContext.defaultParallelism, sum(sizes) // 50)
    assert max(sizes) <= 3 * sum(sizes) / len(sizes)
