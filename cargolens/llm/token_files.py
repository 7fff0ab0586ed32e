"""Document lengths in flat files of token ids that have no index.

Such a file is a plain run of integers in which an end-of-document id follows each
document. Files are cut into blocks that are searched for that id side by side;
documents that reach over blocks are put together by running sums over the blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.session import cut_lineage

BLOCK_TOKENS = 4 << 20


def _search(end_id: int, width: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                uri = row["path"].removeprefix("file:") if row["path"].startswith("file:") else row["path"]
                store, path = fs.FileSystem.from_uri(uri.replace("///", "/", 1) if uri.startswith("///") else uri)
                with store.open_input_file(path) as file:
                    raw = file.read_at(row["size"], row["start"])
                ids = np.frombuffer(raw, f"<u{width}", len(raw) // width)
                ends = np.flatnonzero(ids == end_id)
                parts = np.diff(np.concatenate([[-1], ends, [len(ids)]])) - 1
                yield pa.RecordBatch.from_pydict({
                    "path": [row["path"]], "start": [row["start"]], "ends": [len(ends)], "tokens": [int(parts.sum())],
                    "tail": [int(parts[-1])], "parts": pa.array([parts], pa.list_(pa.int64())),
                })

    return search


def token_file_documents(
    spark: SparkSession, path: str, end_id: int, width: int = 2, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Count the tokens of every document in the token files under ``path``.

    Ids are unsigned little-endian integers of ``width`` bytes. Returns ``path``,
    ``document`` (its number in the file, from 0) and ``n_tokens`` without the end
    id. Two end ids in a row enclose an empty document. Tokens after a file's last
    end id form one more document. Bytes at the end too few for an id are ignored,
    and an empty file has no documents.
    """
    size = block_tokens * width
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long")))
    blocks = files.where("length > 0").select("path", starts.alias("start"), F.lit(size).alias("size"))
    schema = "path string, start long, ends long, tokens long, tail long, parts array<long>"
    found = cut_lineage(blocks.repartition("path", "start").mapInArrow(_search(end_id, width), schema))

    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("path", "start", "ends", "tokens", "tail").withColumn("read", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    closed = F.when(F.col("ends") > 0, F.col("read") + F.col("tokens") - F.col("tail"))
    stitched = sums.withColumn("closed", closed).select(
        "path", "start",
        F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("first"),
        (F.col("read") - F.coalesce(F.max("closed").over(before), F.lit(0))).alias("open"),
        F.lead("start").over(Window.partitionBy("path").orderBy("start")).isNull().alias("last"),
    )
    parts = found.join(stitched, ["path", "start"]).select("path", "first", "open", "last", "ends", F.posexplode("parts").alias("at", "part"))
    tokens = F.col("part") + F.when(F.col("at") == 0, F.col("open")).otherwise(0)
    whole = parts.withColumn("n_tokens", tokens).where("at < ends OR (last AND n_tokens > 0)")
    return whole.select("path", (F.col("first") + F.col("at")).alias("document"), "n_tokens")
