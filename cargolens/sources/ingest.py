"""Incremental loading of raw bill files into a curated shipment table.

Each load merges newly arrived source files into the curated table as an
upsert on the payload (the twelve provider columns, NaN read as null): per
payload the row with the earliest ``loaded_at`` (then smallest ``record_id``)
wins. That choice is a total order, so the result is the same for any file
order, for files loaded twice and for a load repeated after a crash.

Bills lie in buckets by arrival month and, for large tables, by slices of the
payload's hash. Equal bills share both, so a load reads and rewrites only the
buckets that its own rows fall into; all others keep their files.

State lives in two places under the table folder:

* ``rows/version=<n>/bucket=<b>``: the buckets that load ``n`` rewrote;
* ``manifest``: the source files and buckets of each version, appended as one
  file. A version counts only once it is there, so a load stopped half-way is
  simply redone from the last announced version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.numeric import nan_to_null
from cargolens.operators.dedup import keep_first
from cargolens.session import cut_lineage
from cargolens.sources.tables import DOUBLE_PROVIDER_COLUMNS, PROVIDER_COLUMNS, RENAMES

CURATED_ORDER = (
    "record_id", "loaded_at", "source_file", "ade", "hschapter", "hscode_02",
    "hscode_02_desc_short", "hscode_04", "hscode_04_desc_short", "quantity",
    "weight", "value", "port_of_lading", "port_of_unlading", "description",
)


def curate(raw: DataFrame) -> DataFrame:
    """One row per payload of ``raw`` (earliest load wins), renamed to curated names."""
    clean = raw.withColumns({c: nan_to_null(c) for c in DOUBLE_PROVIDER_COLUMNS})
    first = keep_first(
        clean, list(PROVIDER_COLUMNS), ["loaded_at", "record_id"], ["source_file"], nulls_last=True
    )
    return first.withColumnsRenamed(RENAMES).select(*CURATED_ORDER)


def bucket_of(slices: int) -> Column:
    """The bucket of a curated row: arrival month and slice, ``none-<slice>`` without a date."""
    payload = F.xxhash64(*[RENAMES.get(c, c) for c in PROVIDER_COLUMNS])
    return F.concat_ws("-", F.coalesce(F.date_format("ade", "yyyyMM"), F.lit("none")), F.pmod(payload, F.lit(slices)))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def current_state(spark: SparkSession, table: str) -> tuple[int, set[str], dict[str, str]]:
    """Last announced version, the source files loaded and the folder of each bucket.

    The manifest is read on the driver: it lists files and buckets, not data rows.
    """
    if not _exists(spark, f"{table}/manifest"):
        return 0, set(), {}
    manifest = spark.read.parquet(f"{table}/manifest")
    entries = manifest.groupBy("source_file", "bucket").agg(F.max("version").alias("version")).collect()
    files = {r.source_file for r in entries if r.source_file is not None}
    folders = {r.bucket: f"{table}/rows/version={r.version}/bucket={r.bucket}" for r in entries if r.bucket is not None}
    return max((r.version for r in entries), default=0), files, folders


def read_curated(spark: SparkSession, table: str) -> DataFrame:
    """The curated table as of its last announced version."""
    _, _, folders = current_state(spark, table)
    if not folders:
        raise ValueError(f"nothing was loaded into {table}")
    return spark.read.parquet(*folders.values()).select(*CURATED_ORDER)


def load_files(spark: SparkSession, raw: DataFrame, table: str, files: Sequence[str], slices: int = 1) -> int:
    """Merge the rows of ``files`` (those not yet loaded) into the curated table.

    Returns the new version number (the old one if nothing was new). ``slices`` cuts
    each month's bills further and must stay the same for a table: the more slices,
    the less a few late bills make a load rewrite.
    """
    version, loaded, folders = current_state(spark, table)
    new = sorted(set(files) - loaded)
    if not new:
        return version
    rows = cut_lineage(curate(raw.where(F.col("source_file").isin(new))).withColumn("bucket", bucket_of(slices)))
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    before = [folders[b] for b in touched if b in folders]
    if before:
        back = {v: k for k, v in RENAMES.items()}
        merged = spark.read.parquet(*before).select(*CURATED_ORDER).unionByName(rows.drop("bucket"))
        rows = curate(merged.withColumnsRenamed(back)).withColumn("bucket", bucket_of(slices))
    version += 1
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/rows/version={version}")
    entries = [(version, f, None) for f in new] + [(version, None, b) for b in touched]
    announced = spark.createDataFrame(entries, "version int, source_file string, bucket string")
    announced.coalesce(1).write.mode("append").parquet(f"{table}/manifest")
    return version
