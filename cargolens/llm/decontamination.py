"""Documents that contain benchmark items, found in a latent semantic space.

Benchmark items are cut into passages, weighted by TF-IDF and reduced to a few
dimensions by a randomised singular value decomposition. Every stretch of every
document is placed in the same space and compared with all passages by cosine.
Candidates are then checked word by word: the longest common subsequence with the
whole item, and with its answer if one is given, tolerate changed words but not
other texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import LOWER, prefix_hashes, slices, span_hashes, text_bytes, word_spans
from cargolens.session import cut_lineage

# Documents are read in steps of so many words; two steps in a row hold any passage whole.
PASSAGE_WORDS = 32
DIMENSIONS = 256
# A stretch of a document is checked word by word if it covers this share of a passage's weight.
LEAST_COVERED = 0.4
BLOCK_ITEMS = 5000
# The passages of one block of items are bounded, and so are the tasks that share them.
PASSAGE_PARTS = 8
STRETCH = 1 << 18
# Word vectors of so many runs are in memory together.
RUNS_AT_ONCE = 256


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower case and the index of each text's first word."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(prefix_hashes(data), starts, ends), first


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``item``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in text.tolist():
        if word in places:
            match = row & places[word]
            row = ((row + match) | (row - match)) & full
    return len(item) - row.bit_count()


def closest_share(item: np.ndarray, around: np.ndarray, least: float) -> float:
    """Largest share of ``item`` found in order in a stretch of twice its length, 0 if below ``least``.

    In a longer stretch, the few common words of a short item are in order by chance.
    """
    size, own = len(item), set(item.tolist())
    # Counting shared words in any order is faster and never gives less.
    if sum(map(own.__contains__, around.tolist())) < least * size or common_words(item, around) < least * size:
        return 0.0
    begins = range(0, max(len(around) - size, 1), -(-size // 2))
    share = max(common_words(item, around[i : i + 2 * size]) for i in begins) / size
    return share if share >= least else 0.0


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words, first = word_hashes(batch.column("text"))
        rows = [
            (item, words[max(a, min(i, b - PASSAGE_WORDS)) : i + PASSAGE_WORDS if i + PASSAGE_WORDS < b else b].view(np.int64))
            for item, a, b in zip(batch.column("item").to_pylist(), first, first[1:])
            for i in range(a, b, PASSAGE_WORDS)
        ]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["item", "words"]
        )


class LatentSpace:
    """TF-IDF weights and latent directions of the words of benchmark passages."""

    def __init__(self, words: np.ndarray, weights: np.ndarray):
        self.words, self.vectors = words, weights[:, None]

    def place(self, hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """One vector for each run of words; runs start at ``begins`` and have 1 to ``PASSAGE_WORDS`` words."""
        places = np.zeros((len(begins), self.vectors.shape[1]), np.float32)
        if not len(self.words) or not len(hashes):
            return places
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known, ends = self.words[at] == hashes, np.append(begins[1:], len(hashes))
        for i in range(0, len(begins), RUNS_AT_ONCE):
            words = begins[i : i + RUNS_AT_ONCE, None] + np.arange(PASSAGE_WORDS)
            inside = words < ends[i : i + RUNS_AT_ONCE, None]
            words = np.minimum(words, len(hashes) - 1)
            counted = (inside & known[words]).astype(np.float32)
            places[i : i + RUNS_AT_ONCE] = (counted[:, None] @ self.vectors[at[words]])[:, 0]
        return places

    def rows(self, lists: pa.Array) -> np.ndarray:
        """Passages as rows of term weights, one column for each word of the space."""
        sizes = np.diff(np.asarray(lists.offsets))
        words = np.asarray(lists.flatten()).view(np.uint64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        hit = self.words[at] == words
        matrix = np.zeros((len(lists), len(self.words)), np.float32)
        np.add.at(matrix, (np.repeat(np.arange(len(lists)), sizes)[hit], at[hit]), self.vectors[at[hit], 0])
        return matrix


def _summed(passages: DataFrame, of) -> np.ndarray:
    """Sum of a matrix that each partition computes from its passages.

    Spark adds up equal stretches of the matrices, so one sum reaches the driver
    and not one matrix for each partition.
    """

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for i in range(0, len(batch), 256):
                found = of(pa.ListArray.from_arrays(*_list_parts(batch.column("words").slice(i, 256))))
                total = found if total is None else total + found
        if total is not None:
            flat = total.astype(np.float64).ravel()
            for i in range(0, len(flat), STRETCH):
                yield pa.RecordBatch.from_pydict({"at": [i], "part": [flat[i : i + STRETCH].tobytes()]})

    def add(stretches: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, np.float64) for part in stretches["part"].to_pylist())
        return pa.table({"at": stretches["at"][:1], "part": [total.tobytes()]})

    schema = "at long, part binary"
    found = passages.mapInArrow(parts, schema).groupBy("at").applyInArrow(add, schema).toArrow().sort_by("at")
    return np.frombuffer(b"".join(found["part"].to_pylist()), np.float64)


def _list_parts(lists: pa.Array) -> tuple[pa.Array, pa.Array]:
    sizes = [len(x) for x in lists]
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)), lists.flatten()


def fit_space(passages: DataFrame) -> LatentSpace:
    """Randomised singular value decomposition of the TF-IDF matrix of ``passages``.

    A random projection of the rows spans nearly the same space as the leading
    singular vectors. Partitions add up its products, and only matrices with one
    side of ``DIMENSIONS`` reach the driver. Repeated passages count once, and a word
    found in all of them still has some weight, so that each passage has a place.
    """
    passages = cut_lineage(passages.select("words").distinct().coalesce(PASSAGE_PARTS))
    total = passages.count()
    counts = passages.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().toArrow()
    words = counts["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    weights = np.log1p(total / counts["count"].to_numpy()[order])
    space = LatentSpace(words[order], weights.astype(np.float32))
    size = min(DIMENSIONS, len(words))
    if size == 0:
        return space
    spread = np.random.default_rng(17).normal(size=(len(words), size)).astype(np.float32)
    for _ in range(2):
        spread = _summed(passages, lambda rows: (m := space.rows(rows)).T @ (m @ spread)).reshape(len(words), size)
        spread = np.linalg.qr(spread)[0].astype(np.float32)
    inner = _summed(passages, lambda rows: (p := space.rows(rows) @ spread).T @ p).reshape(size, size)
    values, turn = np.linalg.eigh(inner)
    directions = spread @ turn[:, values > 1e-6 * values.max()]
    space.vectors = (directions * weights[:, None]).astype(np.float32)
    return space


def _find(shared, least_common: float):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, vectors, owner, items, answers = shared.value
        lengths = np.linalg.norm(vectors, axis=1)
        for batch in slices(batches):
            words, first = word_hashes(batch.column("text"))
            steps = -(-np.diff(first) // PASSAGE_WORDS)
            text = np.repeat(np.arange(len(batch)), steps)
            begins = first[text] + PASSAGE_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
            places = space.place(words, begins)
            follows = np.append(text[1:] == text[:-1], False)[: len(text)]
            places[follows] += places[1:][follows[:-1]]
            found = {}
            sizes = np.linalg.norm(places, axis=1)
            filled = np.flatnonzero(sizes > 0)
            for i in range(0, len(filled), 4096):
                some = filled[i : i + 4096]
                near = places[some] @ vectors.T
                close = (near >= LEAST_COVERED * lengths**2) & (lengths > 0)
                for at, passage in zip(*np.nonzero(close)):
                    step, item = some[at], owner[passage]
                    doc = text[step]
                    if found.get((doc, item), (0,))[0] == 1:
                        continue
                    own, reach = items[item], len(items[item])
                    around = words[max(first[doc], begins[step] - reach) : min(first[doc + 1], begins[step] + 2 * PASSAGE_WORDS + reach)]
                    share = closest_share(own, around, least_common)
                    asked = answers[item]
                    answer = common_words(asked, around) / len(asked) if len(asked) else None
                    if share >= least_common and (answer is None or answer >= least_common):
                        found[doc, item] = max(found.get((doc, item), (0, 0)), (share, answer))
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[doc], item, *shares) for (doc, item), shares in sorted(found.items())]
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "common", "answer_common"])

    return find


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_common: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``. Returns
    ``doc_id``, ``item_id`` and the shares of the item's and of the answer's words
    found in order near one place of the document, both at least ``least_common``.
    An item without an answer is judged by its text alone; its ``answer_common`` is
    null.

    Null and empty texts match nothing, and neither do items without words or
    without ``item_id``. Repeated documents each get their pairs; of repeated item
    ids the text first in order counts. Other columns are ignored. Items are taken
    in blocks of bounded size, each compared with all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), "text", answer.alias("answer"))
    items = items.where("item IS NOT NULL AND text IS NOT NULL").groupBy("item").agg(F.min(F.struct("text", "answer")).alias("own")).select("item", "own.*")
    blocks, results = -(-items.count() // BLOCK_ITEMS), []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        part = cut_lineage(part.coalesce(PASSAGE_PARTS))
        passages = cut_lineage(part.select("item", "text").mapInArrow(_passages, "item long, words array<long>"))
        space = fit_space(passages)
        rows, own = passages.toArrow(), part.toArrow().combine_chunks()
        lists = [np.array(x, np.int64).view(np.uint64) for x in rows["words"].to_pylist()]
        begins = np.cumsum([0, *map(len, lists)])[:-1]
        vectors = space.place(np.concatenate([*lists, np.zeros(0, np.uint64)]), begins)
        split = lambda column: [w[0][a:b] for w in [word_hashes(column.combine_chunks())] for a, b in zip(w[1], w[1][1:])]
        whole = dict(zip(own["item"].to_pylist(), split(own["text"])))
        answers = dict(zip(whole, split(own["answer"])))
        shared = spark.sparkContext.broadcast((space, vectors, rows["item"].to_pylist(), whole, answers))
        results.append(texts.mapInArrow(_find(shared, least_common), "doc_id long, item_id long, common double, answer_common double"))
    if not results:
        return texts.where("false").select("doc_id", *[F.lit(0).cast(k).alias(c) for c, k in (("item_id", "long"), ("common", "double"), ("answer_common", "double"))])
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark table."""
    return find_leaks(*(spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark")))
