"""Text to SentencePiece ids and back, one search for all distinct words of a batch.

A text is cut into marked words, each a space and the letters up to the next one.
The best pieces of a word are found by a forward search over its letters. Distinct
words are searched in sorted order, which is the order of a depth-first walk
through their trie: scores of the letters a word shares with the one before it are
kept, so each branch of the trie is searched once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.text_arrays import SLICE_BYTES, prefix_hashes, slices, span_hashes, text_bytes

# Letters without a piece are written as bytes, at a cost above that of any pieces.
BYTE_COST = 1e7
KNOWN_WORDS = 500_000
NOTHING = pa.scalar("", pa.large_string())


class Vocabulary:
    """The pieces of a SentencePiece model with their scores."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int]):
        self.spelled = [p.replace("▁", " ").encode() for p in pieces]
        for value, at in enumerate(byte_ids):
            self.spelled[at] = bytes([value])
        special = {0, 1, 2, *byte_ids}
        self.scores = {
            p.replace("▁", " "): (s, i) for i, (p, s) in enumerate(zip(pieces, scores)) if i not in special
        }
        if any(" " in p.strip(" ") or (p[:2] == "  " and p.strip(" ")) for p in self.scores):
            raise ValueError("pieces that reach over a space are not supported")
        self.longest, self.byte_ids = max(map(len, self.scores)), byte_ids

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file; its special ids 0, 1 and 2 are never produced."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        bytes_ = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        return cls([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], bytes_)

    def search(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of highest total score for each of the sorted ``words``."""
        best, back, before = [0.0], [(0, ())], ""
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del best[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                letter = word[end - 1].encode()
                score = best[end - 1] - BYTE_COST * len(letter)
                chosen = (end - 1, tuple(self.byte_ids[b] for b in letter))
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(word[start:end])
                    if piece and best[start] + piece[0] > score:
                        score, chosen = best[start] + piece[0], (start, (piece[1],))
                best.append(score)
                back.append(chosen)
            ids, at = [], len(word)
            while at:
                at, last = back[at]
                ids.extend(reversed(last))
            yield ids[::-1]
            before = word


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of several ranges, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _encode(vocabulary: Vocabulary):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text").cast(pa.large_string()), NOTHING)
            marked = pc.if_else(pc.equal(texts, NOTHING), NOTHING, pc.binary_join_element_wise(NOTHING, texts, pa.scalar(" ", pa.large_string())))
            data, offsets = text_bytes(marked)
            gap = np.append(data == 32, True)
            begins = gap[:-1] & ~(np.concatenate([[False], gap[:-2]]) & gap[1:]) if len(data) else gap[:0]
            begins[offsets[:-1][np.diff(offsets) > 0]] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            hashes, at, place = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)

            if len(known[0]) > KNOWN_WORDS:
                known = tuple(x[:0] for x in known)
            new = np.flatnonzero(~np.isin(hashes, known[0]))
            text = data.tobytes()
            words = sorted((text[starts[i] : ends[i]].decode(), h) for i, h in zip(at[new], hashes[new].tolist()))
            found = list(vocabulary.search([w for w, _ in words]))
            sizes = np.array([len(x) for x in found], np.int64)
            fresh = np.array([h for _, h in words], np.uint64), np.cumsum(sizes) - sizes + len(known[3]), sizes
            ids = np.concatenate([known[3], np.array([i for x in found for i in x], np.int32)])
            order = np.argsort(merged := np.concatenate([known[0], fresh[0]]))
            known = merged[order], *(np.concatenate([known[k], fresh[k]])[order] for k in (1, 2)), ids

            word = np.searchsorted(known[0], hashes)[place]
            values = ids[_ranges(known[1][word], known[2][word])]
            ends_of_ids = np.concatenate([[0], np.cumsum(known[2][word])])[np.searchsorted(starts, offsets)]
            lists = pa.ListArray.from_arrays(pa.array(ends_of_ids.astype(np.int32)), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), lists], ["doc_id", "text", "ids"])

    return encode


def _decode(vocabulary: Vocabulary):
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = np.frombuffer(b"".join(vocabulary.spelled), np.uint8)
        sizes = np.array([len(s) for s in vocabulary.spelled])
        begins = np.cumsum(sizes) - sizes
        for batch in slices(batches, "ids", SLICE_BYTES // 4):
            lists = batch.column("ids").fill_null([])
            ids, counts = np.asarray(lists.flatten()), np.asarray(pc.list_value_length(lists))
            data = spelled[_ranges(begins[ids], sizes[ids])]
            ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
            # The space before a text's first word is not part of the text.
            data = np.delete(data, ends[:-1][counts > 0])
            ends = np.append(ends[:1], ends[1:] - np.cumsum(counts > 0))
            texts = pa.Array.from_buffers(pa.large_string(), len(lists), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            texts = texts.cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return decode


def _encode_and_compare(vocabulary: Vocabulary):
    """Encode and decode in one worker, so that texts need not leave it to be compared."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _decode(vocabulary)(_encode(vocabulary)(batches)):
            same = pc.equal(batch.column("decoded"), pc.fill_null(batch.column("text"), ""))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), same], ["doc_id", "ids", "restored"])

    return compare


def encode_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Piece ids of every whole text: ``doc_id``, ``text`` and ``ids``.

    The pieces are those of highest total score. Of several as good, the one with
    the longest last piece is taken. Every letter without a piece, and a literal
    lower one eighth block (the mark that SentencePiece itself uses for a space),
    becomes its bytes, so decoding gives the same text again. Null and empty texts
    have no ids. Equal texts get equal ids; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_encode(vocabulary), "doc_id long, text string, ids array<int>")


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text behind ``ids``; no or null ids give an empty text."""
    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    return encoded.mapInArrow(_decode(vocabulary), schema)


def default_model() -> str:
    """The model file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents, each decoded again to show that nothing is lost."""
    vocabulary = Vocabulary.load(default_model())
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    encoded = rows.mapInArrow(_encode_and_compare(vocabulary), "doc_id long, ids array<int>, restored boolean")
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")
