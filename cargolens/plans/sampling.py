"""Split, stratification and shard jobs over the valid shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.dates import month_abbrev
from cargolens.functions.numeric import log_target
from cargolens.operators.splits import assign_shards, stratified_split
from cargolens.operators.splits import three_way_split as split_three
from cargolens.plans.cleaning import valid_shipments
from cargolens.session import fresh_path
from cargolens.sources.tables import read_shipments

SEED = 42


def three_way_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Valid shipments split into train, validation and test parts of exact sizes:
    80/20, then 85/15 of the first part."""
    valid = valid_shipments(read_shipments(spark, data_dir))
    return split_three(valid.select("record_id"), "record_id", seed).select("record_id", "split")


def month_validation_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Valid shipments split 80/20 by arrival month with exact per-month quotas."""
    valid = valid_shipments(read_shipments(spark, data_dir)).select(
        "record_id", month_abbrev("date_estimated_arrival").alias("ade_month")
    )
    return stratified_split(valid, "ade_month", "record_id", 0.8, seed, "train", "validation").select(
        "record_id", "ade_month", "split"
    )


def export_training_shards(
    spark: SparkSession, data_dir: str, shards: int = 64, batch_size: int = 2048, seed: int = SEED
) -> DataFrame:
    """Valid shipment rows assigned to seeded shards and fixed-size batches with
    their log-value labels; the shards are written as Parquet, one folder per shard."""
    valid = valid_shipments(read_shipments(spark, data_dir)).select(
        "record_id", log_target("harmonized_value").alias("label")
    )
    sharded = assign_shards(valid, "record_id", shards, batch_size, seed).select(
        "record_id", "shard", "batch_id", "label"
    )
    path = fresh_path(spark, "shards")
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return spark.read.parquet(path).select(
        "record_id", F.col("shard").cast("int").alias("shard"), "batch_id", "label"
    )
