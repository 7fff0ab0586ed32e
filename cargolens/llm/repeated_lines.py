"""Removal of long lines that many documents share, by two Bloom filters.

One pass sets bits for line keys seen once and for keys seen again. The filter of
keys seen again has a fixed size, so it can go to every task. In a second pass
only lines it suspects are shuffled, to count their documents exactly and to
choose the document that keeps them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import SPACE, LOWER, mix, prefix_hashes, slices, span_hashes, text_bytes
from cargolens.session import cut_lineage

FILTER_BITS = 26
SEGMENT_BITS = 20
# Bytes of text that a task looks at together; its arrays take about 60 times as much memory.
PART_BYTES = 1 << 19


class Lines:
    """The lines of a batch of texts: trimmed spans, length in characters and key hash."""

    def __init__(self, column: pa.Array):
        raw, offsets = text_bytes(column)
        self.data = LOWER[raw]
        breaks = np.flatnonzero(raw == 10)
        self.first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
        begins = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
        solid = np.flatnonzero(~SPACE[raw])
        low, high = np.searchsorted(solid, begins), np.searchsorted(solid, ends)
        full = low < high
        self.starts, self.ends = np.zeros(len(begins), np.int64), np.zeros(len(begins), np.int64)
        self.starts[full], self.ends[full] = solid[low[full]], solid[high[full] - 1] + 1
        letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        self.chars = letters[self.ends] - letters[self.starts]
        self.hashes = span_hashes(prefix_hashes(self.data), self.starts, self.ends)
        self.document = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def distinct_long(self, least: int) -> np.ndarray:
        """One line index for each distinct long key of each document."""
        long = np.flatnonzero(self.chars >= least)
        order = long[np.lexsort((self.hashes[long], self.document[long]))]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(self.document[order]) != 0) | (self.hashes[order][1:] != self.hashes[order][:-1])
        return order[new]


def _bits(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    mask = np.uint64((1 << bits) - 1)
    return (hashes & mask).astype(np.int64), (mix(hashes) & mask).astype(np.int64)


def _mark(least: int, bits: int):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(1 << bits, bool), np.zeros(1 << bits, bool)
        for batch in slices(batches, most=PART_BYTES):
            lines = Lines(batch.column("text"))
            hashes, counts = np.unique(lines.hashes[lines.distinct_long(least)], return_counts=True)
            one, two = _bits(hashes, bits)
            again = (counts > 1) | (once[one] & once[two])
            twice[one[again]] = twice[two[again]] = True
            once[one] = once[two] = True
        size = min(1 << SEGMENT_BITS, 1 << bits)
        for segment in range((1 << bits) // size):
            part = slice(segment * size, (segment + 1) * size)
            if once[part].any():
                packed = [zlib.compress(np.packbits(x[part]).tobytes(), 1) for x in (once, twice)]
                yield pa.RecordBatch.from_pydict({"segment": [segment], "once": [packed[0]], "twice": [packed[1]]})

    return mark


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the filters of all tasks; a bit set once by two tasks was seen again."""
    merged: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, twice = (np.frombuffer(zlib.decompress(row[k]), np.uint8) for k in ("once", "twice"))
            if row["segment"] not in merged:
                merged[row["segment"]] = [once.copy(), twice.copy()]
                continue
            seen = merged[row["segment"]]
            seen[1] |= twice | (seen[0] & once)
            seen[0] |= once
    for segment, (_, twice) in merged.items():
        yield pa.RecordBatch.from_pydict({"segment": [segment], "twice": [zlib.compress(twice.tobytes(), 1)]})


def _suspects(seen_again, least: int, bits: int):
    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = seen_again.value
        has = lambda at: (packed[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        for batch in slices(batches, most=PART_BYTES):
            lines = Lines(batch.column("text"))
            at = lines.distinct_long(least)
            one, two = _bits(lines.hashes[at], bits)
            at = at[has(one) & has(two)]
            text = lines.data.tobytes()
            keys = [text[s:e] for s, e in zip(lines.starts[at], lines.ends[at])]
            ids = batch.column("doc_id").take(pa.array(lines.document[at]))
            hashes = pa.array(lines.hashes[at].view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, hashes, pa.array(keys, pa.binary())], ["doc_id", "hash", "key"])

    return suspects


def _rewrite(least: int):
    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=PART_BYTES):
            lines = Lines(batch.column("text"))
            texts, dropped = batch.column("text").to_pylist(), []
            for i, unwanted in enumerate(batch.column("unwanted").to_pylist()):
                texts[i] = texts[i] or ""
                if not unwanted:
                    dropped.append(0)
                    continue
                own = slice(lines.first[i], lines.first[i + 1])
                drop = np.isin(lines.hashes[own].view(np.int64), unwanted) & (lines.chars[own] >= least)
                texts[i] = "\n".join(line for line, gone in zip(texts[i].split("\n"), drop) if not gone)
                dropped.append(int(drop.sum()))
            counts = [pa.array(x, pa.int64()) for x in (np.diff(lines.first), dropped)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("others"), pa.array(texts, pa.string()), *counts],
                ["doc_id", "others", "text", "n_lines", "n_dropped"],
            )

    return rewrite


def drop_repeated_lines(
    documents: DataFrame,
    least_chars: int = 40,
    least_documents: int = 5,
    filter_bits: int = FILTER_BITS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Drop lines of at least ``least_chars`` characters found in ``least_documents`` or more.

    Lines are compared without white space at both ends and with A-Z in lower
    case. Only the document with the largest ``doc_id`` keeps its lines of a
    repeated key. Returns, for each row of ``documents``, ``doc_id``, ``text``
    (the remaining lines), ``n_lines`` (before), ``n_dropped`` and ``others``, a
    struct of the columns named by ``carry``, unchanged.

    A null or empty text is one empty line. Each row counts as a document, also
    where rows share a ``doc_id``; rows of the same ``doc_id`` keep or lose a line
    together. A row without ``doc_id`` counts, but keeps a repeated line only if
    no row holding it has a ``doc_id``.

    ``filter_bits`` sets the size of the filters, two to that power of bits,
    whatever the input's size. A filter too small for the input suspects more
    lines, so more are shuffled, and the result stays the same.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marks = texts.mapInArrow(_mark(least_chars, filter_bits), "segment long, once binary, twice binary")
    merged = marks.repartition("segment").mapInArrow(_merge, "segment long, twice binary").collect()
    size = min(1 << SEGMENT_BITS, 1 << filter_bits) // 8
    seen_again = np.zeros((1 << filter_bits) // 8, np.uint8)
    for segment, twice in merged:
        seen_again[segment * size : (segment + 1) * size] = np.frombuffer(zlib.decompress(twice), np.uint8)
    shared = spark.sparkContext.broadcast(seen_again)

    suspects = texts.mapInArrow(_suspects(shared, least_chars, filter_bits), "doc_id long, hash long, key binary")
    suspects = cut_lineage(suspects)
    repeated = suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    repeated = repeated.where(F.col("n") >= least_documents).select("key", "keeper")
    losing = suspects.join(repeated, "key").where("keeper IS NOT NULL AND NOT (doc_id <=> keeper)")
    unwanted = losing.groupBy("doc_id").agg(F.collect_set("hash").alias("unwanted")).withColumnRenamed("doc_id", "id")
    others = F.struct(*([F.col(c) for c in carry] or [F.lit(None).cast("string").alias("none")])).alias("others")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", others)
    rows = rows.join(unwanted, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    counts = [F.lit(0).cast("long").alias(c) for c in ("n_lines", "n_dropped")]
    return rows.mapInArrow(_rewrite(least_chars), rows.select("doc_id", "others", "text", *counts).schema)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many lines it loses as repeated and the hash of what stays."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    kept_hash = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", kept_hash)


REPEATED_LINE_REPORT_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(generate_series(1, len(parts))) AS position, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE doc_id < keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key)
GROUP BY doc_id
"""
