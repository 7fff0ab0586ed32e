"""Folders of CSV files whose headers differ, read into one table by column name."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.sources.exports import BOM, parse_fields

FILE_NAME = "file_name"


def headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct header (byte-order mark removed) with the files that begin with it."""
    lines = spark.read.option("recursiveFileLookup", True).text(folder).where("_metadata.file_block_start = 0")
    lines = lines.select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("path").agg(F.min_by("value", "place").alias("header"))
    names = parse_fields(F.regexp_replace("header", f"^{BOM}", ""))
    return first.groupBy(names.alias("names")).agg(F.collect_list("path").alias("paths"))


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All data lines of a folder's CSV files as text columns, plus ``file_name``.

    Fields bind by the header of their own file: files that share a header are read in
    one scan, and a column that a file lacks is null there. Of a name that a header
    repeats, the first column counts. Only headers and file names reach the driver.
    A folder without lines is refused.
    """
    found = headers(spark, folder).orderBy("names").collect()
    if not found:
        raise ValueError(f"no CSV lines in {folder}")
    tables = []
    for names, paths in found:
        columns = [n if n not in names[:i] else f"{n}#{i}" for i, n in enumerate(names)]
        schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in columns)
        files = spark.read.schema(schema).option("header", True).option("escape", '"').csv([unquote(p) for p in paths])
        kept = [F.col(f"`{c.replace('`', '``')}`") for c in dict.fromkeys(names)]
        tables.append(files.select(F.col("_metadata.file_name").alias(FILE_NAME), *kept))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
