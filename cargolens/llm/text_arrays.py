"""Words and hashes of many texts at once, on the bytes of an Arrow column.

The operators read documents as Arrow batches. These helpers find the words of a
whole batch with a few numpy passes over its UTF-8 bytes instead of a Python
loop over words. A word is a run of bytes other than space, tab, newline,
vertical tab, form feed and carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Lower-cases A-Z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers: dict[str, np.ndarray] = {}


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of text, or items of a list column.

    A longer text makes a piece of its own, so memory is bounded by the longest
    document and not by how many long ones meet in a batch.
    """
    for batch in batches:
        column = batch.column(text)
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        sizes = np.asarray(pc.fill_null(length(column), 0), dtype=np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            base = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, base + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the offsets where each begins."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = ~SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word.

    ``letters`` marks the byte values that words are made of.

    The last array has one more entry than there are texts, so the words of text
    ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    """
    inside = letters[data]
    begins, stops = inside.copy(), inside.copy()
    if len(data):
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        values = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        values[0] = 1
        _powers[name] = np.multiply.accumulate(values)
    return _powers[name][:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash; :func:`span_hashes` takes any span's hash from it."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _power("up", _BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of the bytes behind ``sums``; equal spans hash alike."""
    return mix((sums[ends] - sums[starts]) * _power("down", _BASE_INVERSE, len(sums))[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    size = min(size, len(words))
    if size == 0:
        return words[:0]
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total * _BASE + words[i : i + len(total)])
    return total
