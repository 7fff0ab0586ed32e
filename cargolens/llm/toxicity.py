"""Toxicity scores that see through disguised spelling.

Insults are often written with digits for letters, with spaces between letters or
with letters repeated. Such a spelling is a noisy channel: the likeliest word
behind it is the best path through a lattice of letters under a character
language model. Restored words are scored together with the text's other words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.language_id import held_out
from cargolens.llm.text_arrays import LOWER, prefix_hashes, slices, span_hashes, text_bytes, word_spans
from cargolens.session import cut_lineage

# Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
_SIGN, _LETTER = "[0-9@$!|+]", "[^\\W\\d_]"
# Words of letters and signs, words with a letter three times in a row or two letters doubled, and spaced letters.
_DISGUISED = re.compile(
    f"(?<![\\w@$!|+])(?={_SIGN}*{_LETTER})(?={_LETTER}*{_SIGN})(?:{_SIGN}|{_LETTER})+"
    f"|(?<!\\w)(?={_LETTER}*?({_LETTER})\\1(?:\\1|{_LETTER}*?({_LETTER})\\2)){_LETTER}+"
    f"|(?<!\\w)[\\w@$!|+](?:[ ._*-][\\w@$!|+]){{3,}}(?!\\w)"
)
_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(97, 123), *range(128, 256)]] = True
STEMS = (4, 5, 6)
# Cost of reading a repeated letter twice, of a sign standing for a letter and of a gap that ends a word.
DOUBLED, REPLACED, BROKEN = 1.0, 0.5, 0.0
PRIOR = 0.02


def letter_code(letter: str) -> int:
    """1 to 26 for a-z, 27 for any other letter; 0 marks the ends of a word."""
    return ord(letter) - 96 if "a" <= letter <= "z" else 27


def restore(spelling: str, model: np.ndarray) -> str:
    """The likeliest word behind a disguised spelling.

    ``model`` holds the log probability of each letter after each other letter.
    Every run of equal signs is one step of the lattice: it may be read once or
    twice, as itself or as a letter it stands for. A gap between letters may be
    read as nothing or as the end of a word. The search keeps the best path to each
    last letter.
    """
    runs = [m[0] for m in re.finditer(r"(.)\1*", re.sub(r"[ ._*-]", " ", spelling.lower()))]
    paths = {0: (0.0, "")}
    for run in runs:
        reached: dict[int, tuple[float, str]] = {}
        if run[0] == " ":
            ended = max((score + model[last, 0] - BROKEN, word + " ") for last, (score, word) in paths.items())
            paths = paths | {0: ended}
            continue
        for letter in STANDS_FOR.get(run[0], run[0]):
            code, cost = letter_code(letter), REPLACED * (letter != run[0])
            for last, (score, word) in paths.items():
                once = score + model[last, code] - cost
                for total, read in ((once, letter), (once + model[code, code] - DOUBLED, letter * 2))[: min(len(run), 2)]:
                    if code not in reached or total > reached[code][0]:
                        reached[code] = (total, word + read)
        paths = reached
    return max((score + model[last, 0], word) for last, (score, word) in paths.items())[1]


def readings(spelling: str, model: np.ndarray) -> str:
    """All readings of a disguised spelling: signs at its end as letters and as mere signs, gaps as ends of words and as nothing."""
    bare = spelling.rstrip("".join(STANDS_FOR))
    found = [restore(s, model) for s in {spelling: 0, bare: 0} if s == spelling or _DISGUISED.fullmatch(s)]
    return " ".join(found + [words.replace(" ", "") for words in found if " " in words])


def _letter_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, codes = np.zeros((28, 28), np.int64), np.zeros(256, np.int64)
    codes[97:123], codes[128:] = np.arange(1, 27), 27
    for batch in slices(batches):
        text = codes[LOWER[np.concatenate([text_bytes(batch.column("text"))[0], [np.uint8(32)]])]]
        counts += np.bincount(text[:-1] * 28 + text[1:], minlength=784).reshape(28, 28)
    yield pa.RecordBatch.from_pydict({"pair": np.arange(784), "n": counts.ravel()})


def _with_restored(column: pa.Array, model: np.ndarray, cache) -> pa.Array:
    """Texts in lower case, each followed by the words restored from its disguised ones."""
    texts = [(text or "").lower() for text in column.to_pylist()]
    return pa.array([" ".join([t, *(cache(m[0]) for m in _DISGUISED.finditer(t))]) for t in texts], pa.large_string())


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the stems of longer words, and the text of each."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_spans(data, offsets, _LETTERS)
    sums, text = prefix_hashes(data), np.repeat(np.arange(len(column)), np.diff(first))
    hashes, owners = [span_hashes(sums, starts, ends)], [text]
    for size in STEMS:
        longer = ends - starts > size
        hashes.append(span_hashes(sums, starts[longer], starts[longer] + size) + np.uint64(size))
        owners.append(text[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _evidence(model: np.ndarray):
    def evidence(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = lru_cache(100_000)(lambda spelling: readings(spelling, model))
        for batch in slices(batches, most=8 << 20):
            hashes, text = _features(_with_restored(batch.column("text"), model, cache))
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            hashes, toxic = hashes[new], np.asarray(batch.column("toxic"))[text[new]]
            found, at = np.unique(hashes, return_index=True)
            if len(found):
                yield pa.RecordBatch.from_pydict({
                    "feature": found.view(np.int64), "toxic": np.add.reduceat(toxic, at).astype(np.int64),
                    "n": np.diff(np.append(at, len(hashes))),
                })

    return evidence


def train_toxicity(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Learn the letter model and the words and stems that mark toxic texts.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A word or stem is taken if
    its texts are toxic far more often than others, beyond what chance gives among
    so many words, and at least nine times in ten. Returns the letter model, the
    features' hashes in order and the log odds against each.
    """
    labelled = cut_lineage(labelled.select("text", F.col("toxic").cast("long").alias("toxic")))
    pairs = np.ones((28, 28))
    for pair, n in labelled.mapInArrow(_letter_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[divmod(pair, 28)] += n
    model = np.log(pairs / pairs.sum(axis=1, keepdims=True))
    share = labelled.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return model, np.zeros(0, np.uint64), np.zeros(0)
    counted = labelled.mapInArrow(_evidence(model), "feature long, toxic long, n long").groupBy("feature")
    counted = cut_lineage(counted.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    surprise = (
        F.col("toxic") * F.log((F.col("toxic") + 0.01) / F.col("n") / share)
        + (F.col("n") - F.col("toxic")) * F.log((F.col("n") - F.col("toxic") + 0.01) / F.col("n") / (1 - share))
    )
    marked = counted.where((F.col("toxic") >= 0.9 * F.col("n")) & (surprise > float(np.log(100 * max(counted.count(), 1)))))
    rows = sorted((np.uint64(f % 2**64), (t + 0.5) / (n + 1)) for f, t, n in marked.collect())
    return model, np.array([r[0] for r in rows], np.uint64), np.log1p(-np.array([r[1] for r in rows]))


def _score(model: np.ndarray, marked: np.ndarray, doubt: np.ndarray):
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = lru_cache(100_000)(lambda spelling: readings(spelling, model))
        for batch in slices(batches):
            clean = np.full(len(batch), np.log1p(-PRIOR))
            if len(marked):
                hashes, text = _features(_with_restored(batch.column("text"), model, cache))
                at = np.minimum(np.searchsorted(marked, hashes), len(marked) - 1)
                hit = marked[at] == hashes
                np.add.at(clean, text[hit], doubt[at[hit]])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(-np.expm1(clean))], ["doc_id", "score"])

    return score


def labelled_sample(documents: DataFrame, labels: DataFrame, toxic: int | None = None, clean: int | None = None) -> DataFrame:
    """Texts of all labelled documents, or of about ``toxic`` toxic and ``clean`` other ones.

    Documents are drawn by the hash of their id, each kind at the rate that gives
    the wanted number, so labels are neither sorted nor gathered.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "toxic").where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if toxic is not None or clean is not None:
        known = cut_lineage(known)
        count = dict(known.groupBy("toxic").count().collect())
        rates = [1.0 if wanted is None else wanted / count.get(kind, 1) for kind, wanted in ((1, toxic), (0, clean))]
        rate = F.when(F.col("toxic") == 1, rates[0]).otherwise(rates[1])
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < rate * (1 << 31))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # There may be as many labels as documents, too many to send to every task.
    return texts.join(known.hint("merge"), "doc_id").select("text", "toxic")


def score_toxicity(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Probability that each text is toxic, learned from ``labelled`` (``text``, ``toxic``).

    Returns ``doc_id`` and ``score`` for each row of ``documents``. Null and empty
    texts, and all texts if the labels are of one kind or missing, get a small
    constant score. Equal texts get equal scores; only ``doc_id`` and ``text`` are
    read.
    """
    model = train_toxicity(labelled)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_score(*model), "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labelled ones."""
    documents, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = score_toxicity(documents, labelled_sample(documents, labels.where(~held_out(3, 1))))
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
