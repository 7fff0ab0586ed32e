"""Removal of long byte strings that occur more than once in a corpus.

Strings that repeat share anchors: positions chosen by content alone, so that any
string of the given length holds one. Occurrences of an anchor with equal
surroundings are one entry. Where surroundings differ, they are dealt out by
anchor and each share is indexed by its Burrows-Wheeler transform. That transform
has long runs in repetitive text. The length of a match is only measured at the
ends of runs and streamed from there through the text, one byte less for each step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import mix, prefix_hashes, slices, span_hashes, text_bytes
from cargolens.session import cut_lineage

ANCHOR_BYTES = 100
# An index takes about 150 bytes of memory for each byte of its share, a slice of texts about 100.
SHARE_BYTES = PART_BYTES = 1 << 19


def sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Smallest or largest of every ``size`` neighbours, by running picks from both ends of blocks."""
    count = len(values) - size + 1
    if count <= 0:
        return values[:0]
    rows = np.pad(values, (0, -len(values) % size), mode="edge").reshape(-1, size)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:count], ahead[size - 1 : size - 1 + count])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that hold the smallest hash of some window of ``length`` bytes.

    Returns the positions, the hash of the bytes at each and the running hash of
    ``data``. Equal windows choose the same positions.
    """
    sums, width = prefix_hashes(data), length - ANCHOR_BYTES + 1
    if len(data) < length:
        return np.zeros(0, np.int64), sums[:0], sums
    at = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(sums, at, at + ANCHOR_BYTES)
    for edge in offsets[1:-1]:
        hashes[max(0, edge - ANCHOR_BYTES + 1) : edge] = 2**64 - 1
    lowest = sliding(hashes, width, np.minimum)
    reached = sliding(np.pad(lowest, width - 1), width, np.maximum)
    chosen = np.flatnonzero((reached == hashes) & (hashes != 2**64 - 1))
    return chosen, hashes[chosen], sums


def _occurrences(length: int):
    def occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=PART_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            at, hashes, sums = anchors(data, offsets, length)
            text = np.searchsorted(offsets, at, "right") - 1
            begin = np.maximum(offsets[text], at - length + ANCHOR_BYTES)
            end = np.minimum(offsets[text + 1], at + length)
            around = mix(span_hashes(sums, begin, end) + (at - begin).astype(np.uint64)) if len(at) else hashes
            use = end - begin >= length
            columns = (hashes.view(np.int64), around.view(np.int64), begin - offsets[text], end - offsets[text])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text[use])), *(pa.array(c[use]) for c in columns)],
                ["row", "anchor", "around", "begin", "end"],
            )

    return occurrences


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The surroundings of anchors as pieces of text, each byte once for each share."""
    for batch in slices(batches, most=PART_BYTES):
        rows = []
        for row, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "wanted"))):
            raw, shares = text.encode(), {}
            for w in wanted:
                shares.setdefault(w["share"], []).append((w["begin"], w["end"]))
            rows += [(share, row, b, raw[b:e]) for share, spans in shares.items() for b, e in _merged(spans)]
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["share", "row", "begin", "piece"])


class RunIndex:
    """Run-compressed Burrows-Wheeler transform of several pieces of text.

    Only the suffixes at the ends of its runs are kept, with the length of their
    match in the neighbouring run.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        """``offsets`` holds where each piece begins and where the last one ends; none is empty."""
        size, count = len(data), len(offsets) - 1
        piece = np.repeat(np.arange(count), np.diff(offsets))
        self.size, self.ends = size, offsets[1:][piece]
        rank, ranks, step, sorted_ = data.astype(np.int32), [], 1, False
        while not sorted_:
            ranks.append(rank)
            # Each piece is followed by a sign of its own that sorts before all letters.
            after = piece.copy()
            on = np.flatnonzero(np.arange(step, size + step) < self.ends)
            after[on] = rank[on + step].astype(np.int64) + count
            key = rank * np.int64(count + max(size, 256)) + after
            order = np.argsort(key)
            new = np.concatenate([[True], np.diff(key[order]) != 0])
            rank = np.empty(size, np.int32)
            rank[order] = np.cumsum(new) - 1
            step, sorted_ = 2 * step, bool(new.all())
        before = np.concatenate([[0], data[:-1]]).astype(np.int64)
        before[offsets[:-1]] = -1 - np.arange(count)
        breaks = np.flatnonzero(np.diff(before[order]))
        self.heads, self.tails = order[breaks + 1], order[breaks]
        self.lengths = self._match(self.heads, self.tails, ranks)

    def _match(self, left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
        """Length of the common start of pairs of suffixes, from the ranks of doubled prefixes."""
        total, a, b = np.zeros(len(left), np.int64), left.copy(), right.copy()
        for level in reversed(range(len(ranks))):
            inside = (a + (1 << level) <= self.ends[left]) & (b + (1 << level) <= self.ends[right])
            equal = np.flatnonzero(inside)
            equal = equal[ranks[level][a[equal]] == ranks[level][b[equal]]]
            for x in (total, a, b):
                x[equal] += 1 << level
        return total

    def matches(self) -> np.ndarray:
        """For each byte, the length of the longest string from there that also starts elsewhere."""
        reach = np.zeros(self.size, np.int64)
        for at in (self.heads, self.tails):
            reach[at] = np.maximum(reach[at], at + self.lengths)
        reached = np.maximum.accumulate(reach)
        return np.maximum(np.minimum(reached, self.ends) - np.arange(self.size), 0)


def _repeats(length: int):
    def repeats(pieces: pa.Table) -> pa.Table:
        # Repeated rows of the input bring the same pieces again.
        names = np.rec.fromarrays([pieces["row"].to_numpy(), pieces["begin"].to_numpy()])
        pieces = pieces.take(pa.array(np.unique(names, return_index=True)[1]))
        data, offsets = text_bytes(pieces["piece"].combine_chunks())
        found = RunIndex(data, offsets).matches() >= length
        edge = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
        first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
        piece = np.searchsorted(offsets, first, "right") - 1
        begin = pieces["begin"].to_numpy()[piece] - offsets[piece]
        return pa.table({"row": pieces["row"].to_numpy()[piece], "begin": first + begin, "end": last + begin + length})

    return repeats


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, most=PART_BYTES):
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw = (text or "").encode()
            spans = _merged([(s["begin"], s["end"]) for s in spans or ()])
            edges = [0, *(x for span in spans for x in span), len(raw)]
            kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(raw), len(raw) - len(kept), len(spans), kept))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(documents: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts anywhere else.

    Returns, for each row of ``documents``, ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken removed stretches) and ``kept``, the remaining bytes.
    Strings are compared as UTF-8 and judged on the whole input, overlapping
    occurrences and those in the same text included.

    Null texts count as empty and keep nothing. Repeated rows are copies of each
    other, so their long texts go. Rows may lack a ``doc_id``; other columns are
    ignored. ``length`` must be over 200.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    schema = "row long, anchor long, around long, begin long, end long"
    every = texts.select("row", "text").mapInArrow(_occurrences(length), schema)
    repeated = every.groupBy("anchor").count().where("count > 1")
    found = cut_lineage(every.join(repeated, "anchor", "left_semi"))

    kinds = found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "begin", "end")).alias("one"))
    kinds = cut_lineage(kinds)
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    copied = found.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"]).select("row", "begin", "end")

    entries = kinds.join(varied, "anchor").select("anchor", "one.*")
    shares = entries.count() * 2 * length // SHARE_BYTES + 1
    wanted = entries.groupBy("row").agg(
        F.collect_list(F.struct(F.pmod("anchor", F.lit(shares)).alias("share"), "begin", "end")).alias("wanted")
    )
    # Both joins below read the same shuffled texts.
    texts = texts.repartition("row")
    pieces = texts.join(wanted, "row").select("doc_id", "row", "text", "wanted")
    pieces = pieces.mapInArrow(_cut, "share long, row long, begin long, piece binary")
    indexed = pieces.groupBy("share").applyInArrow(_repeats(length), "row long, begin long, end long")

    spans = copied.union(indexed).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = texts.join(spans, "row", "left").select("doc_id", "row", "text", "spans")
    return rows.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, what repeated strings of 400 bytes take from it and the hash of the rest."""
    found = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
