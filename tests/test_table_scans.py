"""A table scan reads the wanted columns and plans no shuffle, however many files the table has."""

import pytest
from pyspark.sql import functions as F

from cargolens.sources.tables import read_table


@pytest.mark.parametrize("files", [1, 20])
def test_scan_has_no_shuffle(spark, tmp_path, files):
    rows = spark.range(2000).select(F.col("id").alias("feed_id"), (F.col("id") % 7).alias("teu"), F.lit("x").alias("other"))
    rows.repartition(files).write.parquet(f"{tmp_path}/import_feed.parquet")
    table = read_table(spark, str(tmp_path), "import_feed", ["feed_id", "teu"])
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "other" not in plan
    assert table.count() == 2000 and table.select("feed_id").distinct().count() == 2000


def test_missing_columns_are_named(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/import_feed.parquet")
    with pytest.raises(ValueError, match="teu"):
        read_table(spark, str(tmp_path), "import_feed", ["id", "teu"])
