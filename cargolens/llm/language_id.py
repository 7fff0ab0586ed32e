"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in windows of fixed length, forwards and backwards,
labels every byte, and a text's language is the one with the highest mean
probability over all its bytes. It is trained here, in numpy, by backpropagation
through time on windows from a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import LOWER, slices, text_bytes

WINDOW = 32
HIDDEN = 8
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class ByteNetwork:
    """Two gated recurrent layers, one for each reading direction, and a label for every byte."""

    def __init__(self, labels: int, seed: int = 11):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "bytes": normal(2, 256, 3 * HIDDEN, scale=0.3),
            "state": normal(2, HIDDEN, 3 * HIDDEN, scale=0.3),
            "out": normal(2, HIDDEN, labels, scale=0.3),
            "bias": np.zeros(labels, np.float32),
        }

    def _read(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions after each byte; ``windows`` is (length, batch)."""
        w, length = self.weights, len(windows)
        states = np.zeros((length, 2, windows.shape[1], HIDDEN), np.float32)
        state = np.zeros_like(states[0])
        for t in range(length):
            given = np.stack([w["bytes"][0][windows[t]], w["bytes"][1][windows[length - 1 - t]]])
            own = state @ w["state"]
            gates = _sigmoid(given[..., : 2 * HIDDEN] + own[..., : 2 * HIDDEN])
            keep, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(given[..., 2 * HIDDEN :] + reset * own[..., 2 * HIDDEN :])
            if trace is not None:
                trace.append((state, keep, reset, new, own[..., 2 * HIDDEN :]))
            state = new + keep * (state - new)
            states[t, 0], states[length - 1 - t, 1] = state
        return states

    def probabilities(self, windows: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities at every byte, and the states they come from."""
        states = self._read(windows, trace)
        scores = states[:, 0] @ self.weights["out"][0] + states[:, 1] @ self.weights["out"][1] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True), states

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over all bytes, by backpropagation through time."""
        w, trace, (length, batch) = self.weights, [], windows.shape
        error, states = self.probabilities(windows, trace)
        error[:, np.arange(batch), labels] -= 1
        error /= length * batch
        found = {k: np.zeros_like(v) for k, v in w.items()}
        found["bias"] = error.sum(axis=(0, 1))
        found["out"] = np.einsum("tdbh,tbl->dhl", states, error, optimize=True)
        back = np.zeros((2, batch, HIDDEN), np.float32)
        given = np.zeros((2, length, batch, 3 * HIDDEN), np.float32)
        for t in reversed(range(length)):
            state, keep, reset, new, own = trace[t]
            back += np.stack([error[t] @ w["out"][0].T, error[length - 1 - t] @ w["out"][1].T])
            d_new = back * (1 - keep) * (1 - new**2)
            d_keep = back * (state - new) * keep * (1 - keep)
            d_reset = d_new * own * reset * (1 - reset)
            given[0, t] = np.concatenate([d_keep[0], d_reset[0], d_new[0]], axis=-1)
            given[1, length - 1 - t] = np.concatenate([d_keep[1], d_reset[1], d_new[1]], axis=-1)
            inner = np.concatenate([d_keep, d_reset, d_new * reset], axis=-1)
            found["state"] += state.transpose(0, 2, 1) @ inner
            back = back * keep + inner @ w["state"].transpose(0, 2, 1)
        one_hot = (np.arange(256)[:, None] == windows.ravel()).astype(np.float32)
        found["bytes"] = one_hot @ given.reshape(2, length * batch, 3 * HIDDEN)
        return found

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 128, rate: float = 0.02):
        """Fit by Adam on random batches; ``windows`` is (count, length)."""
        random = np.random.default_rng(3)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self.gradients(windows[chosen].T, labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                steady = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8
                self.weights[k] -= (pace * mean[k] / (1 - 0.9**step) / steady).astype(np.float32)
        return self


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, padded with spaces; the text of each window; its real bytes."""
    counts = -(-np.diff(offsets) // WINDOW)
    text = np.repeat(np.arange(len(counts)), counts)
    begin = offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    at = begin[:, None] + np.arange(WINDOW)
    real = at < offsets[text + 1][:, None]
    return np.where(real, data[np.minimum(at, max(len(data) - 1, 0))], 32) if len(text) else at.astype(np.uint8), text, real


def _sample(each: int):
    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            windows, text, real = _windows(*(lambda d, o: (LOWER[d], o))(*text_bytes(batch.column("text"))))
            random, first = np.random.default_rng(7), np.searchsorted(text, np.arange(len(batch) + 1))
            rows = [(lang, windows[i].tobytes()) for lang, a, b in zip(batch.column("lang").to_pylist(), first, first[1:])
                    if b > a for i in random.integers(a, b, each)]
            yield pa.RecordBatch.from_pydict({"lang": [r[0] for r in rows], "window": pa.array([r[1] for r in rows], pa.binary())})

    return sample


def train_language_network(labelled: DataFrame, texts_per_language: int = 400, windows_per_text: int = 12):
    """Fit the network on at most ``texts_per_language`` texts of each language.

    ``labelled`` has ``text`` and ``lang``. The texts with the smallest hashes are
    taken, and windows from anywhere in them. Returns the languages and the
    network, or no languages and None if no text is labelled.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    rows = labelled.select("text", F.col("lang").cast("string").alias("lang")).where("lang IS NOT NULL AND length(text) > 0")
    rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts_per_language)
    found = rows.select("text", "lang").mapInArrow(_sample(windows_per_text), "lang string, window binary").toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return [], None
    found = found.sort_values(["lang", "window"])
    windows = np.frombuffer(b"".join(map(bytes, found["window"])), np.uint8).reshape(-1, WINDOW)
    labels = np.searchsorted(languages, found["lang"].to_numpy(dtype=str))
    return languages, ByteNetwork(len(languages)).train(windows, labels)


def _predict(languages: list[str], network: ByteNetwork | None):
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            total = np.zeros((len(batch), max(len(languages), 1)))
            windows, text, real = _windows(LOWER[data], offsets)
            for i in range(0, len(windows) if languages else 0, 2048):
                part = slice(i, i + 2048)
                each, _ = network.probabilities(np.ascontiguousarray(windows[part].T))
                np.add.at(total, text[part], np.einsum("tbl,bt->bl", each, real[part].astype(np.float32)))
            total /= np.maximum(np.diff(offsets), 1)[:, None]
            lettered = [bool(languages and t and any(map(str.isalpha, t))) for t in batch.column("text").to_pylist()]
            names = [languages[k] if ok else UNKNOWN for k, ok in zip(total.argmax(axis=1), lettered)]
            score = np.where(lettered, np.clip(total.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return predict


def identify_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text with a network trained on ``labelled``.

    Returns, for each row of ``documents``, ``doc_id``, ``lang_pred`` and
    ``score``, the mean probability of that language over the text's bytes. A null
    text and one without letters get ``und`` and 0, as does every text when
    nothing is labelled. Equal texts get equal results, and of two languages as
    likely the first by name wins. Only ``doc_id`` and ``text`` are read.
    """
    model = train_language_network(labelled)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_predict(*model), "doc_id long, lang_pred string, score double")


def held_out(folds: int, fold: int):
    """True for documents whose id falls in the fold that training must not see."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of all documents, learned from four of five labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(documents, documents.where(~held_out(5, 0)))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
