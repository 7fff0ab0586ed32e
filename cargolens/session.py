"""Session helpers: shared folders for checkpoints and job outputs.

Jobs that cut lineage or write intermediate tables need a folder every executor
can reach. That folder is the one the cluster names in ``spark.checkpoint.dir``.
Only a single-machine (``local``) session without that setting gets a private
temporary folder, because there every task runs on the same machine.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_DROP_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the
    session is local, a fresh temporary folder is created and recorded in the
    session; on a cluster an unset value is an error.
    """
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        value = tempfile.mkdtemp(prefix="cargolens-")
        spark.conf.set(_CHECKPOINT_KEY, value)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's output."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(os.path.dirname(path.replace("file:", "")), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used between iterative passes whose plans would otherwise grow with every
    pass, and for intermediate tables that several branches of a plan read.
    The checkpoint is reliable, so a lost executor does not lose it, and it
    keeps the plan's output partitioning: a later grouping on the same keys
    needs no new shuffle. Nothing reads the shuffle files of ``df`` after that, so
    they are removed at once; jobs of many passes would otherwise fill the disks.
    """
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(_DROP_SHUFFLES_KEY, None)
    spark.conf.set(_DROP_SHUFFLES_KEY, "true")
    try:
        # The setting counts for DataFrames made while it holds.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES_KEY)
        else:
            spark.conf.set(_DROP_SHUFFLES_KEY, before)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job finished (``_SUCCESS``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
