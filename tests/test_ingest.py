"""Loads into the curated table: same result in any order, and only touched buckets are rewritten."""

import pytest
from pyspark.sql import functions as F

from cargolens.sources.ingest import bucket_of, curate, current_state, load_files, read_curated


@pytest.fixture
def raw(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/bol_shipments.parquet").cache()


@pytest.mark.parametrize("slices", [1, 3])
def test_loads_rewrite_only_buckets_they_touch(spark, raw, tmp_path, slices):
    table, files = str(tmp_path / "curated"), sorted(r[0] for r in raw.select("source_file").distinct().collect())
    load_files(spark, raw, table, files[::2], slices)
    _, _, before = current_state(spark, table)
    late = files[1::2]
    load_files(spark, raw, table, late[:1], slices)
    _, _, after = current_state(spark, table)
    own = {r[0] for r in curate(raw.where(F.col("source_file") == late[0])).select(bucket_of(slices)).distinct().collect()}
    assert {b for b in after if after[b] != before.get(b)} == own
    assert set(before) - own
    load_files(spark, raw, table, late, slices)
    assert load_files(spark, raw, table, files, slices) == 3
    found = read_curated(spark, table)
    assert found.exceptAll(curate(raw)).isEmpty() and curate(raw).exceptAll(found).isEmpty()


def test_load_that_was_not_announced_is_redone(spark, raw, tmp_path):
    table, files = str(tmp_path / "curated"), [r[0] for r in raw.select("source_file").distinct().limit(2).collect()]
    with pytest.raises(ValueError):
        read_curated(spark, table)
    load_files(spark, raw, table, files[:1])
    curate(raw).withColumn("bucket", bucket_of(1)).write.partitionBy("bucket").parquet(f"{table}/rows/version=2")
    wanted = curate(raw.where(F.col("source_file").isin(files)))
    assert read_curated(spark, table).count() < wanted.count()
    assert load_files(spark, raw, table, files) == 2
    assert read_curated(spark, table).exceptAll(wanted).isEmpty() and read_curated(spark, table).count() == wanted.count()
