"""Removal of exact copies by a persistent index of text digests.

The index is a table of digests, bucketed and sorted by digest. What a load brings
is reduced to one row for each distinct text, held against the index in a
sort-merge anti-join that leaves the index where it lies, and appended. Later
loads of any age are judged by the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.session import cut_lineage, fresh_path

BUCKETS = 256
# Texts with at least one in so many of all rows are joined by broadcast: there are no more of them than this.
HOT_SHARE = 1000


class DigestIndex:
    """Digests of all texts seen so far and the document that holds each.

    ``path`` names the index's own folder in a store that all executors reach. A
    folder made by an earlier session is opened as it is; ``buckets`` must then be
    the number it was made with. One load may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, doc_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{place}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, digests: DataFrame) -> None:
        """Append the digests that the index lacks, each with its largest ``doc_id``.

        A load that is repeated after a failure finds its own entries and adds nothing twice.
        """
        texts = digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id"))
        unseen = texts.join(self.entries().select("digest").hint("merge"), "digest", "left_anti")
        unseen.repartition(self.buckets, "digest").write.insertInto(self.table)


def mark_copies(documents: DataFrame, index: DigestIndex, loads: int = 2) -> DataFrame:
    """Add documents to an index and say which of them stay.

    Returns for each row of ``documents``: ``doc_id``, ``keep_id`` (the document that
    stays for this text), ``group_size`` (rows of ``documents`` with this text),
    ``kept`` and ``text_sha256``. A text that an earlier call added stays with the
    document it had then; of new equal texts the largest ``doc_id`` stays. For that,
    the table goes through the index in ``loads`` parts, largest ids first.

    A null text counts as empty. Rows that share both text and ``doc_id`` stay or go
    together; a row without ``doc_id`` stays only where no row of its text has one.
    An empty table gives an empty result, and other columns are ignored.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    digests = cut_lineage(documents.select(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest")))
    shares = [i / loads for i in range(loads)]
    total, cuts = digests.agg(F.count("*"), F.percentile_approx("doc_id", shares)).first()
    cuts = (cuts or [])[1:]
    part = sum((F.coalesce(F.col("doc_id") <= c, F.lit(True)).cast("int") for c in cuts), F.lit(0))
    for i in range(len(cuts) + 1):
        index.add(digests.where(part == i))

    sizes = digests.groupBy("digest").agg(F.count("*").alias("group_size"))
    holders = index.entries().withColumnRenamed("doc_id", "keep_id").hint("merge")
    groups = cut_lineage(sizes.join(holders, "digest"))
    hot = F.col("group_size") * HOT_SHARE >= total
    rows = digests.join(F.broadcast(groups.where(hot)), "digest", "left")
    others = rows.where("group_size IS NULL").select("doc_id", "digest").join(groups.where(~hot), "digest")
    return rows.where("group_size IS NOT NULL").unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all documents are exact copies, and which one stays for each text."""
    index = DigestIndex(spark, fresh_path(spark, "digest-index"))
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), index)


EXACT_COPY_REPORT_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
