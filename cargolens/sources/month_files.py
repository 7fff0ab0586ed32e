"""Folders with one Parquet file set for each month, named ``<name>_YYYYMM.parquet``."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.operators.setops import union_by_name

MONTH = "month"
_NAMED = re.compile(r"_([0-9]{6})(\.parquet)?$")


def _store(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_months(df: DataFrame, month: Column, folder: str, name: str) -> None:
    """Write ``df`` in one pass as ``<folder>/<name>_YYYYMM.parquet``, split by ``month`` (a date or time).

    The rows are first written together, then each month's part gets its name, so a job
    that fails leaves no month half-written. A month that is already there is an error.
    """
    parts = f"{folder}/_{name}_parts"
    df.withColumn("_month", F.date_format(month, "yyyyMM")).write.partitionBy("_month").parquet(parts)
    path, store = _store(df.sparkSession, folder)
    for part in store.globStatus(path(f"{parts}/_month=*")):
        target = path(f"{folder}/{name}_{part.getPath().getName().removeprefix('_month=')}.parquet")
        if store.exists(target):
            raise FileExistsError(target.toString())
        store.rename(part.getPath(), target)


def month_paths(spark: SparkSession, folder: str, months: Collection[str] | None = None) -> dict[str, str]:
    """The folder's months and their paths, or only those of ``months``.

    Names that do not end in a month are left out, such as scored files (``_YYYYMM_val``).
    A wanted month that is missing is an error.
    """
    path, store = _store(spark, folder)
    names = {s.getPath().getName(): s.getPath().toString() for s in store.listStatus(path(folder))}
    found = {m[1]: p for n, p in names.items() if (m := _NAMED.search(n))}
    if months is None:
        return found
    if missing := sorted(set(months) - set(found)):
        raise FileNotFoundError(f"{folder} lacks months {missing}")
    return {m: found[m] for m in months}


def read_months(spark: SparkSession, folder: str, months: Collection[str] | None = None) -> DataFrame:
    """The rows of all or some months, with ``month`` (YYYYMM) taken from the name."""
    found = month_paths(spark, folder, months)
    if not found:
        raise FileNotFoundError(f"{folder} holds no months")
    return union_by_name([spark.read.parquet(p).withColumn(MONTH, F.lit(m)) for m, p in sorted(found.items())])
