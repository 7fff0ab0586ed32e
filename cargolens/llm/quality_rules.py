"""Quality filtering with thresholds learned for each language and source.

Fixed cutoffs drop good text of languages and sources that differ from the ones
they were set for. Here each measure of a text is compared with the quartiles of
its own language and source, taken from mergeable quantile sketches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import SPACE, prefix_hashes, shingles, slices, span_hashes, text_bytes, word_spans
from cargolens.session import cut_lineage

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")

# Measure, its expression and the least spread between quartiles that counts as
# normal variation. The share of repeated words and lines, of symbols and of
# capitals is only judged when high, the length of words on both sides.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.05),
    "dup_line_share": ("n_dup_lines / n_lines", 0.125),
    "repeat_share": ("n_repeat_words / n_words", 0.075),
    "upper_share": ("n_upper / word_chars", 0.05),
    "word_length": ("word_chars / n_words", 1.0),
}
TWO_SIDED = {"word_length"}
FENCE = 4.0
LEAST_GROUP = 200


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside any window of eight words that occurs more than once."""
    if len(hashes) <= WINDOW_WORDS:
        return 0
    windows = shingles(hashes, WINDOW_WORDS)
    _, place, counts = np.unique(windows, return_inverse=True, return_counts=True)
    change = np.zeros(len(hashes) + 1, np.int64)
    repeated = np.flatnonzero(counts[place] > 1)
    change[repeated] += 1
    change[repeated + WINDOW_WORDS] -= 1
    return int((np.cumsum(change) > 0).sum())


def _repeated_lines(text: str) -> tuple[int, int]:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines)), len(lines)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = np.isin(np.arange(256), list(SYMBOLS.encode()))
    capitals = np.isin(np.arange(256), np.arange(65, 91))
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(prefix_hashes(data), starts, ends)

        def total(marks: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

        lines = [_repeated_lines(text or "") for text in batch.column("text").to_pylist()]
        columns = {
            "n_words": np.diff(first),
            "word_chars": total(~SPACE[data] & ((data & 0xC0) != 0x80)),
            "n_symbols": total(symbols[data]),
            "n_dup_lines": [x[0] for x in lines],
            "n_repeat_words": [_repeated_words(hashes[a:b]) for a, b in zip(first[:-1], first[1:])],
            "n_lines": [x[1] for x in lines],
            "n_upper": total(capitals[data]),
        }
        kept = {name: batch.column(name) for name in ("doc_id", "lang", "source")}
        yield pa.RecordBatch.from_pydict(kept | {k: pa.array(v, pa.int64()) for k, v in columns.items()})


def _fences(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure for every language and source.

    Groups of fewer than ``LEAST_GROUP`` texts use the sketches of their language,
    merged from those of its sources.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    sketches = cut_lineage(sketches)
    whole = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    joined = sketches.join(whole.withColumnRenamed("lang", "language"), F.col("lang").eqNullSafe(F.col("language")))
    fences = []
    for name, (_, spread) in MEASURES.items():
        sketch = F.when(F.col("n") >= LEAST_GROUP, F.col(name)).otherwise(F.col(f"all_{name}"))
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = FENCE * F.greatest(high - low, F.lit(spread))
        fences.append((high + room).alias(f"most_{name}"))
        if name in TWO_SIDED:
            fences.append((low - room).alias(f"least_{name}"))
    return joined.select(F.col("lang").alias("fence_lang"), F.col("source").alias("fence_source"), *fences)


def judge_quality(documents: DataFrame, least_words: int = 20, most_repeated_percent: int = 30) -> DataFrame:
    """Count what speaks against each text and decide whether it stays.

    Returns, for each row of ``documents``, ``doc_id``, the counts of ``COUNTS``,
    ``base_failed`` (too few words, or too many of them in repeated windows of
    eight words) and ``kept``: not failed, and every measure inside the fences of
    the text's language and source.

    A null or empty text has no words and fails. Null languages and sources form
    groups of their own, and a missing ``lang`` or ``source`` column counts as
    null. Rows are judged one by one, so repeated rows get equal results. An empty
    table gives an empty result; other columns are ignored.
    """
    given = [
        (F.col(c) if c in documents.columns else F.lit(None)).cast(kind).alias(c)
        for c, kind in (("doc_id", "long"), ("text", "string"), ("lang", "string"), ("source", "string"))
    ]
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = documents.select(*given).mapInArrow(_count, schema)
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )
    counted = cut_lineage(counted.withColumn("base_failed", failed))
    measured = counted.select("*", *[F.expr(f"try_divide({e.replace(' / ', ', ')})").alias(m) for m, (e, _) in MEASURES.items()])
    same = F.col("lang").eqNullSafe(F.col("fence_lang")) & F.col("source").eqNullSafe(F.col("fence_source"))
    judged = measured.join(_fences(measured.where("NOT base_failed")), same, "left")
    fine = ~F.col("base_failed")
    for name in MEASURES:
        fine &= F.col(name) <= F.col(f"most_{name}")
        if name in TWO_SIDED:
            fine &= F.col(name) >= F.col(f"least_{name}")
    return judged.select("doc_id", *COUNTS, "base_failed", F.coalesce(fine, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the keep decision for all documents, judged within their language and source."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
