"""Sinks: CSV exports, partitioned Parquet and written-copy checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """CSV with a header, UTF-8, spaces kept as written, nulls as empty fields."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("compression", compression or "none")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def split_report(split: DataFrame, value_col: str, path: str | None = None) -> DataFrame:
    """Rows and value total per split, with the folder the parts went to."""
    rep = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value_col).cast("double").alias("value_total")
    )
    if path is not None:
        rep = rep.withColumn("path", F.concat(F.lit(path + "/"), F.col("split")))
    return rep


def write_partitioned_parquet(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Snappy Parquet partitioned by ``partition_cols``; only the partitions present
    in ``df`` are replaced (dynamic partition overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
