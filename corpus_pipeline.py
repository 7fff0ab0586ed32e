"""From raw documents to token ids: the stages that clean a training corpus, in order.

Each stage takes the session, the documents that its predecessor kept and the data
folder. All but the last return documents with the columns they got. Their result
is written before the next stage reads it, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.decontamination import find_leaks
from cargolens.llm.near_duplicates import near_duplicates
from cargolens.llm.quality_rules import judge_quality
from cargolens.llm.repeated_lines import drop_repeated_lines
from cargolens.llm.sentence_pieces import Vocabulary, default_model, encode_pieces
from cargolens.session import fresh_path


def _row_key(documents: DataFrame):
    """Hash of a whole row, for decisions on rows whose ``doc_id`` may be missing or repeated."""
    return F.xxhash64(*[F.col(c) for c in documents.columns])


def keep_good_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their language and source, where the table tells them."""
    groups = [c for c in ("lang", "source") if c in documents.columns]
    judged = judge_quality(documents.select(_row_key(documents).alias("doc_id"), "text", *groups))
    kept = judged.where("kept").select(F.col("doc_id").alias("kept_row")).distinct()
    return documents.join(kept, _row_key(documents) == F.col("kept_row"), "left_semi")


def drop_shared_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop long lines found in many documents; a document left without text stays, empty."""
    others = [c for c in documents.columns if c not in ("doc_id", "text", "n_chars")]
    cleaned = drop_repeated_lines(documents, carry=others)
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(*[columns.get(c, F.col("others").getField(c)).alias(c) for c in documents.columns])


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates; rows that share a ``doc_id`` stay together."""
    copies = near_duplicates(documents).where("NOT kept").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = find_leaks(documents.select(_row_key(documents).alias("doc_id"), "text"), benchmark)
    leaks = leaks.select(F.col("doc_id").alias("leaking_row")).distinct()
    return documents.join(leaks, _row_key(documents) == F.col("leaking_row"), "left_anti")


def encode_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of what is left: ``doc_id``, ``ids`` and their number."""
    encoded = encode_pieces(documents, Vocabulary.load(default_model()))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("repeated lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the encoded corpus."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
