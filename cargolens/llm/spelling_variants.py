"""Spelling variants of a corpus vocabulary, found by Bloom-guided neighbourhoods.

Every word is turned into all spellings one letter away. Blocked Bloom filters of
the vocabulary, one shard for each word length, rule out nearly all of these in
the task that made them. Only the rest is shuffled, to an exact join with the
vocabulary that removes what the filters let through by mistake.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import mix, slices
from cargolens.session import cut_lineage

# Lower-case a-z and all of U+00C0 to U+00FF, one byte each in Latin-1.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
BITS_PER_WORD = 16
# A filter of 64 MB at most goes to the tasks; a larger vocabulary takes several, one after another.
MOST_BLOCKS = 1 << 23
SHARDS = 64
CELLS = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 2**64))
_CODES = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.uint64)


class Filter:
    """A blocked Bloom filter: each word sets four bits of one 64-bit block of its length's shard.

    It holds the words whose hash falls to ``part`` of ``parts``.
    """

    def __init__(self, words_by_length: dict[int, int], part: int = 0, parts: int = 1, most_blocks: int = MOST_BLOCKS):
        counts = np.zeros(SHARDS, np.int64)
        for length, n in words_by_length.items():
            counts[min(length, SHARDS - 1)] += n
        blocks = np.minimum(counts * BITS_PER_WORD // 64 // parts, counts * most_blocks // max(1, counts.sum())) + 1
        self.sizes, self.starts = blocks.astype(np.uint64), (np.cumsum(blocks) - blocks).astype(np.uint64)
        self.blocks = np.zeros(int(blocks.sum()), np.uint64)
        self.part, self.parts = np.uint64(part), np.uint64(parts)

    def places(self, raw: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each hash belongs to this part, its block and its bits."""
        one = mix(raw)
        two, bits = mix(one + np.uint64(1)), np.zeros(raw.shape, np.uint64)
        for i in range(4):
            bits |= np.uint64(1) << ((two >> np.uint64(6 * i)) & np.uint64(63))
        shard = min(length, SHARDS - 1)
        return (two >> np.uint64(32)) % self.parts == self.part, self.starts[shard] + one % self.sizes[shard], bits

    def may_hold(self, raw: np.ndarray, length: int) -> np.ndarray:
        own, block, bits = self.places(raw, length)
        return own & (self.blocks[block.astype(np.int64)] & bits == bits)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and letters (words by positions) of the words of each length."""
    words = batch.column("word").to_pylist()
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer("".join(words[i] for i in at).encode("latin-1"), np.uint8).reshape(len(at), length)


def _terms(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to its word's hash, and the power of its position."""
    powers = np.full(letters.shape[1], _BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return _CODES[letters] * powers, powers


def _mark(empty: Filter):
    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            for _, letters in _by_length(batch):
                own, block, bits = empty.places(_terms(letters)[0].sum(axis=1, dtype=np.uint64), letters.shape[1])
                columns = [pa.array(x[own].view(np.int64)) for x in (block, bits)]
                yield pa.RecordBatch.from_arrays(columns, ["block", "bits"])

    return mark


def near_spellings(letters: np.ndarray, known: Filter, shortest: int) -> Iterator[tuple[int, str]]:
    """Row and spelling of every edit of these words of equal length that the filter may hold.

    Edits either delete a letter or replace one by a later letter. The opposite
    edits lead from the other word of a pair to this one, so each pair comes once.
    """
    length = letters.shape[1]
    terms, powers = _terms(letters)
    sums = np.cumsum(terms, axis=1, dtype=np.uint64)
    total = sums[:, -1:]
    if length > shortest:
        shorter = sums - terms + (total - sums) * _INVERSE
        found = known.may_hold(shorter, length - 1)
        found[:, 1:] &= letters[:, 1:] != letters[:, :-1]
        for row, at in np.argwhere(found).tolist():
            word = letters[row].tobytes()
            yield row, (word[:at] + word[at + 1 :]).decode("latin-1")
    width = max(1, CELLS // (len(letters) * len(LETTERS)))
    for start in range(0, length, width):
        part = slice(start, start + width)
        others = (total - terms[:, part])[:, :, None] + powers[part, None] * _CODES[LETTERS]
        found = known.may_hold(others, length) & (LETTERS > letters[:, part, None])
        for row, at, letter in np.argwhere(found).tolist():
            word = bytearray(letters[row].tobytes())
            word[start + at] = LETTERS[letter]
            yield row, word.decode("latin-1")


def _probe(shared, shortest: int):
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            for at, letters in _by_length(batch):
                step = max(1, CELLS // (len(LETTERS) * letters.shape[1]))
                for start in range(0, len(at), step):
                    found = list(near_spellings(letters[start : start + step], shared.value, shortest))
                    if found:
                        rows, spellings = zip(*found)
                        own = batch.take(pa.array(at[start : start + step][list(rows)]))
                        yield pa.RecordBatch.from_arrays([*own.columns, pa.array(spellings)], ["word", "n", "near"])

    return probe


def _near_pairs(vocabulary: DataFrame, shortest: int, most_blocks: int) -> DataFrame:
    """All pairs of words one letter apart, each once, with both counts."""
    lengths = {r[0]: r[1] for r in vocabulary.groupBy(F.least(F.length("word"), F.lit(SHARDS)).alias("l")).count().collect()}
    parts = max(1, math.ceil(sum(lengths.values()) * BITS_PER_WORD / 64 / most_blocks))
    pairs = None
    for part in range(parts):
        known = Filter(lengths, part, parts, most_blocks)
        marks = vocabulary.select("word").mapInArrow(_mark(known), "block long, bits long")
        marks = marks.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        known.blocks[marks["block"].to_numpy()] = marks["bits"].to_numpy().view(np.uint64)
        shared = vocabulary.sparkSession.sparkContext.broadcast(known)
        suspected = vocabulary.mapInArrow(_probe(shared, shortest), "word string, n long, near string")
        exact = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
        found = cut_lineage(suspected.join(exact, "near"))
        pairs = found if pairs is None else pairs.unionByName(found)
        shared.unpersist()
    return pairs


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """The end of each word's chain of forms.

    Counts grow tenfold with every step, so a chain has at most as many steps as
    the largest count has digits; each round doubles the steps taken.
    """
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    for _ in range(math.ceil(math.log2(len(str(most))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_spelling_variants(
    words: DataFrame, shortest: int = 7, least_count: int = 2, most_blocks: int = MOST_BLOCKS
) -> DataFrame:
    """Tie rare spellings to the frequent words that they are one letter away from.

    ``words`` has a row for each occurrence of a word in column ``word``. Counted are
    words of at least ``shortest`` letters found ``least_count`` times or more, made of
    a-z and the letters U+00C0 to U+00FF only; nulls and all other words are left out.

    Returns for each word: ``form`` (of the words that differ by one inserted,
    deleted or replaced letter, the most frequent one if it is at least ten times as
    frequent; ties go to the first in code-point order), ``root`` (where following
    forms ends, or the word itself), ``n`` (occurrences), ``n_near`` (words one letter
    away) and ``form_n``. An empty table gives an empty result.
    """
    usual = F.col("word").rlike(f"^[a-zÀ-ÿ]{{{shortest},}}\\z")
    counts = words.where(usual).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = cut_lineage(counts.where(F.col("n") >= least_count))
    most = vocabulary.agg(F.max("n")).first()[0] or 1

    pairs = _near_pairs(vocabulary, shortest, most_blocks)
    columns = ("word", "n", "near", "near_n")
    ways = [F.struct(*[F.col(c).alias(a) for c, a in zip(order, columns)]) for order in (columns, columns[2:] + columns[:2])]
    around = pairs.select(F.inline(F.array(*ways)))
    best = around.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    near = vocabulary.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    near = near.withColumn("form_n", F.when(F.col("form_n") >= 10 * F.col("n"), F.col("form_n")))
    near = cut_lineage(near.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near"))))
    roots = _roots(near.where("form IS NOT NULL"), most)
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n",
    )


def document_words(documents: DataFrame, shortest: int = 7) -> DataFrame:
    """Every word of at least ``shortest`` Latin letters with its ``doc_id``, A-Z in lower case."""
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return documents.select("doc_id", F.explode(found).alias("word")).select(
        "doc_id", F.translate("word", upper, upper.lower()).alias("word")
    )
