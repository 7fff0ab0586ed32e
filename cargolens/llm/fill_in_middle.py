"""Fill-in-the-middle transformation of documents, assembled by a secondary sort.

Each text is cut at two points into prefix, middle and suffix, and most texts are
rearranged so that a model learns to write the middle from what surrounds it.
No task holds a whole rearranged text: texts travel as short pieces, are brought
together by document and sorted by their place in the output within each
partition, and stream from there into digests. A second sort of the same
partitions, without a shuffle, puts the pieces back in their first order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Where the part after each mark stands in the text.
PLACES = {PREFIX: 1, MIDDLE: 2, SUFFIX: 3}
UNITS, PIECE_BYTES = 1024, 4096
BATCH_ROWS = 512

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True

_ABOUT = {"doc_id": pa.int64(), "n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64()}
_ABOUT_SQL = "about struct<doc_id long, n long, form string, prefix_chars long, middle_chars long>"
_PIECE = {"row": pa.int64(), "position": pa.int64(), "piece": pa.binary(), "about": pa.struct(_ABOUT)}
_PIECE_SQL = f"row long, position long, piece binary, {_ABOUT_SQL}"


def draws(doc_id: int | None) -> list[int]:
    """Four numbers that depend on the document's id alone."""
    found = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(found[i : i + 8], 16) for i in range(0, 32, 8)]


def _record_batches(rows: Iterable[tuple], columns: dict[str, pa.DataType], most: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, most):
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*some), columns.values())]
        yield pa.RecordBatch.from_arrays(arrays, list(columns))


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _cut(plain_percent: int, suffix_first_percent: int):
    def pieces(data: np.ndarray, edges: np.ndarray, start: int, stop: int) -> Iterator[bytes]:
        """The units from ``start`` to ``stop``, some at a time; a very long unit comes in several pieces."""
        cuts = [*edges[start:stop:UNITS].tolist(), int(edges[stop])]
        for a, b in zip(cuts, cuts[1:]):
            for at in range(a, b, PIECE_BYTES):
                yield data[at : min(b, at + PIECE_BYTES)].tobytes()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            whole = data.tobytes()
            leads = (data & 0xC0) != 0x80
            begins, letters = leads.copy(), _LETTER[data]
            begins[1:] &= ~(letters[1:] & letters[:-1])
            begins[offsets[:-1][offsets[:-1] < len(data)]] = True
            units = np.flatnonzero(begins)
            first = np.searchsorted(units, offsets)
            chars = np.concatenate([[0], np.cumsum(leads)])
            for i, (row, doc_id) in enumerate(zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist())):
                n = int(first[i + 1] - first[i])
                one, two, whether, which = draws(doc_id)
                a, b = sorted((one % (n + 1), two % (n + 1)))
                edges = np.append(units[first[i] : first[i + 1]], offsets[i + 1])
                marked = any(whole.find(mark, offsets[i], offsets[i + 1]) >= 0 for mark in PLACES)
                if n == 0 or marked or whether % 100 >= 100 - plain_percent:
                    about, parts = (doc_id, n, "plain", None, None), [pieces(data, edges, 0, n)]
                else:
                    form = "spm" if which % 100 < suffix_first_percent else "psm"
                    sizes = (int(chars[edges[y]] - chars[edges[x]]) for x, y in ((0, a), (a, b)))
                    about = (doc_id, n, form, *sizes)
                    before, after = ([PREFIX], pieces(data, edges, 0, a)), ([SUFFIX], pieces(data, edges, b, n))
                    ordered = (after, before) if form == "spm" else (before, after)
                    parts = [x for part in (*ordered, ([MIDDLE], pieces(data, edges, a, b))) for x in part]
                position = 0
                for part in parts:
                    for piece in part:
                        yield row, position, piece, dict(zip(_ABOUT, about)) if position == 0 else None
                        position += 1
                if position == 0:
                    yield row, 0, b"", dict(zip(_ABOUT, about))

    return lambda batches: _record_batches(rows(batches), _PIECE)


def output_pieces(documents: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """The pieces of all outputs, each document's together in one partition and in order.

    Columns: ``row`` (one number for each row of ``documents``), ``position``,
    ``piece`` (bytes) and, in a document's first piece only, ``about``.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = texts.mapInArrow(_cut(plain_percent, suffix_first_percent), _PIECE_SQL)
    return pieces.repartition("row").sortWithinPartitions("row", "position")


def _join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def texts():
        for _, pieces in groupby(_rows(batches), itemgetter(0)):
            _, _, start, about = next(pieces)
            yield *about.values(), b"".join([start, *(piece for _, _, piece, _ in pieces)]).decode()

    return _record_batches(texts(), _ABOUT | {"text": pa.string()}, most=16)


def fill_in_middle(documents: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange texts for training on missing middles.

    A text is a row of units: runs of A-Z and a-z, and every other character by
    itself. Two places drawn from the ``doc_id`` cut it into prefix, middle and
    suffix, which become ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or, for
    ``suffix_first_percent`` of them, ``<S>suffix<P>prefix<M>middle`` (``spm``).
    ``plain_percent`` of the texts, empty ones and those that hold a mark stay
    as they are (``plain``).

    Returns for each row: ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``text``. A null text counts as empty; rows
    that repeat a ``doc_id`` are cut by the same draws, each on its own; rows without
    one share theirs. An empty table gives an empty result, and other columns are ignored.
    """
    about = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
    return output_pieces(documents, plain_percent, suffix_first_percent).mapInArrow(_join, f"{about}, text string")


_SORTED_BACK = {"row": pa.int64(), "place": pa.int32(), "position": pa.int64(), "piece": pa.binary(), "about": pa.struct(_ABOUT)}


def _read_outputs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each output and tell from its marks where in the text every piece belongs."""

    def rows():
        for row, pieces in groupby(_rows(batches), itemgetter(0)):
            digest, place, about = hashlib.sha256(), 1, None
            for _, position, piece, first in pieces:
                about = about or first
                digest.update(piece)
                if about["form"] != "plain" and piece in PLACES:
                    place = PLACES[piece]
                else:
                    yield row, place, position, piece, None
            yield row, 0, 0, digest.digest(), about

    return _record_batches(rows(), _SORTED_BACK)


def _read_restored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for _, pieces in groupby(_rows(batches), itemgetter(0)):
            _, _, _, output, about = next(pieces)
            digest = hashlib.sha256()
            for _, _, _, piece, _ in pieces:
                digest.update(piece)
            yield *about.values(), output.hex(), digest.hexdigest()

    return _record_batches(rows(), _ABOUT | {"output_sha256": pa.string(), "restored_sha256": pa.string()})


def output_digests(pieces: DataFrame) -> DataFrame:
    """Digests of outputs and of the texts rebuilt from them, from :func:`output_pieces`.

    Only the pieces' content, order and form serve to rebuild a text, so
    ``restored_sha256`` equals the original text's digest only if nothing was lost.
    """
    read = pieces.mapInArrow(_read_outputs, f"row long, place int, position long, piece binary, {_ABOUT_SQL}")
    about = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
    return read.sortWithinPartitions("row", "place", "position").mapInArrow(
        _read_restored, f"{about}, output_sha256 string, restored_sha256 string"
    )


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, sizes and digests of all documents rearranged for training on missing middles."""
    return output_digests(output_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
