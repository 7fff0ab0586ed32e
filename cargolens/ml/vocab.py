"""Frequency-ordered vocabularies and the lookups that use them.

A vocabulary is a small DataFrame ``(term, id, count)``. Terms are counted with
a map-side-combined aggregate; a capped vocabulary keeps the top terms with a
bounded top-k, so its size (and what is broadcast to apply it) is fixed by the
cap. Uncapped vocabularies are used only for bounded domains (HS codes,
months, years).

A capped vocabulary is applied to token arrays inside their rows, one Arrow batch
at a time, so no token is ever shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def term_counts(terms: DataFrame, term_col: str = "term") -> DataFrame:
    """``(term, count)`` of non-null terms."""
    return (
        terms.where(F.col(term_col).isNotNull())
        .groupBy(F.col(term_col).alias("term"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def frequency_vocabulary(
    counts: DataFrame, first_id: int = 1, max_terms: int | None = None
) -> DataFrame:
    """Order ``(term, count)`` by count descending, then term descending, and
    number from ``first_id``; keep at most ``max_terms`` terms."""
    order = [F.desc("count"), F.desc("term")]
    top = counts.orderBy(*order)
    if max_terms is not None:
        top = top.limit(max_terms)
    ids = Window.orderBy(*order)
    return top.select(
        "term", (F.row_number().over(ids) + (first_id - 1)).cast("int").alias("id"), "count"
    )


def sorted_vocabulary(terms: DataFrame, term_col: str = "term", first_id: int = 1) -> DataFrame:
    """Distinct non-null terms in ascending code-point order, numbered from ``first_id``."""
    distinct = terms.where(F.col(term_col).isNotNull()).select(F.col(term_col).alias("term")).distinct()
    return distinct.select(
        "term", (F.row_number().over(Window.orderBy("term")) + (first_id - 1)).cast("int").alias("id")
    )


def lookup(
    df: DataFrame, col: str, vocab: DataFrame, out: str, unknown_id: int = 0
) -> DataFrame:
    """Add ``out`` = id of ``col`` in ``vocab`` (exact match), ``unknown_id`` otherwise."""
    v = vocab.select(F.col("term").alias("_vocab_term"), F.col("id").alias("_vocab_id"))
    return (
        df.join(F.broadcast(v), df[col] == v["_vocab_term"], "left")
        .withColumn(out, F.coalesce(F.col("_vocab_id"), F.lit(unknown_id)).cast("int"))
        .drop("_vocab_term", "_vocab_id")
    )


def id_lookup(vocab: DataFrame, unknown_id: int) -> tuple:
    """Column functions that map arrays of text, and single texts, to ids of a capped vocabulary.

    The vocabulary goes to the tasks with the function. Each Arrow batch is mapped in
    one pass, so an array's ids stay in its row and in order; nulls stay null.
    """
    table = vocab.select("term", F.col("id").cast("int")).toArrow()
    terms, ids = (pa.concat_arrays(table[c].chunks) if table.num_rows else pa.array([], k) for c, k in (("term", pa.string()), ("id", pa.int32())))

    def find(values: pa.Array) -> pa.Array:
        return pc.fill_null(ids.take(pc.index_in(values.cast(terms.type), value_set=terms)), unknown_id)

    @F.arrow_udf("array<int>")
    def of_arrays(values: pa.Array) -> pa.Array:
        ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(values), 0).to_numpy()]))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), find(values.flatten()), mask=values.is_null())

    @F.arrow_udf("int")
    def of_values(values: pa.Array) -> pa.Array:
        return pc.if_else(values.is_valid(), find(values), pa.scalar(None, pa.int32()))

    return of_arrays, of_values


def token_ids(
    df: DataFrame,
    id_col: str,
    tokens_col: str,
    vocab: DataFrame,
    unknown_id: int,
    out: str,
) -> DataFrame:
    """``(id_col, out)``: each row's token array mapped to an id array in token
    order; unknown tokens get ``unknown_id`` and a null array stays null."""
    of_arrays, _ = id_lookup(vocab, unknown_id)
    return df.select(id_col, of_arrays(tokens_col).alias(out))


def pad_right(arr: Column | str, length: int, pad: int = 0) -> Column:
    """Truncate to ``length`` and pad on the right with ``pad``."""
    a = F.col(arr) if isinstance(arr, str) else arr
    cut = F.slice(a, 1, length)
    return F.concat(cut, F.array_repeat(F.lit(pad), F.lit(length) - F.size(cut)))


def one_hot(idx: Column | str, width: int) -> Column:
    """Integer indicator array of ``width`` with 1 at ``idx``."""
    i = F.col(idx) if isinstance(idx, str) else idx
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda k: F.when(k == i, 1).otherwise(0))
