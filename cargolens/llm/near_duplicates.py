"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Each set gets 160 minima
under random hash functions. Runs of five minima are band keys: documents that
share one are candidates. Of every minimum only the two lowest bits are kept,
packed into a few integers, and the similarity of two candidates is the share of
equal bit pairs, corrected for chance.
Candidates so tied form families, and inside a family links are confirmed on the
full sets, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm.components import connected_components
from cargolens.llm.text_arrays import (
    LOWER, mix, prefix_hashes, shingles, slices, span_hashes, text_bytes, word_spans,
)
from cargolens.session import cut_lineage

BANDS, ROWS = 32, 5
MINIMA = BANDS * ROWS
PLANES, WORDS = 2, -(-MINIMA // 64)
CHANCE = 2.0**-PLANES
# A pair of similarity 0.8 is estimated below 0.6 about once in ten million times.
FAMILY_MARGIN = 0.2
# Bounds of a block of documents that are compared on full sets, and on signatures.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 256, 1 << 19
COMPARED_DOCUMENTS = 4096

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)[:, None] | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, MINIMA, dtype=np.uint32)[:, None]
_SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, bits array<long>, bands array<long>"


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a batch."""
    data, offsets = text_bytes(batch.column("text"))
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(prefix_hashes(data), starts, ends)
    for begin, end in zip(first[:-1], first[1:]):
        yield np.unique(shingles(words[begin:end], size))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the random hash functions."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    found = np.full(MINIMA, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(found, (_FACTORS * low[i : i + 2048] + _SHIFTS).min(axis=1), out=found)
    return found


def packed_bits(values: np.ndarray) -> np.ndarray:
    """The lowest bits of the minima, one plane of packed integers for each bit."""
    # Low bits of a linear hash hang together; mixed ones do not.
    values, planes = mix(values.astype(np.uint64)), np.zeros((PLANES, WORDS * 64), np.uint8)
    for plane in range(PLANES):
        planes[plane, :MINIMA] = (values >> np.uint64(plane)) & np.uint64(1)
    return np.packbits(planes, axis=1).view(np.int64).ravel()


def _sketch(size: int):
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, hashes in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch, size)):
                if len(hashes) == 0:
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                values = minima(hashes)
                bands = shingles(values.astype(np.uint64), ROWS)[::ROWS]
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                whole = [int(mix(hashes + np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (1, 2)]
                rows.append((doc_id, len(hashes), *whole, packed_bits(values), bands))
            columns = list(zip(*rows))
            kinds = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "n_shingles", "set_low", "set_high", "bits", "bands"],
            )

    return sketch


def estimated_similarity(left: str, right: str):
    """Similarity of two packed signatures from their equal bit pairs, less those equal by chance."""
    unequal = " + ".join(
        "bit_count(" + " | ".join(f"({left}[{p * WORDS + w}] ^ {right}[{p * WORDS + w}])" for p in range(PLANES)) + ")"
        for w in range(WORDS)
    )
    return F.expr(f"(1 - ({unequal}) / {MINIMA}D - {CHANCE}D) / (1 - {CHANCE}D)")


def _likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of one packed signature with each of several."""
    differ = (left ^ right).reshape(len(right), PLANES, WORDS)
    unequal = np.bitwise_count(np.bitwise_or.reduce(differ, axis=1).view(np.uint64)).sum(axis=1)
    return (1 - unequal / MINIMA - CHANCE) / (1 - CHANCE)


def _compare(least: float):
    """Ties between the two sides of a task: enough of them to connect all that are similar."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("doc_id").to_numpy()
        bits = np.asarray(pc.list_flatten(table.column("bits"))).reshape(len(ids), -1)
        asking = table.column("asking").to_numpy(zero_copy_only=False)
        group, found = np.unique(ids, return_inverse=True)[1], []
        others = np.flatnonzero(~asking)
        for i in np.flatnonzero(asking):
            near = others[_likeness(bits[i], bits[others]) >= least]
            labels, first = np.unique(group[near], return_index=True)
            for label, j in zip(labels, near[first]):
                if label != group[i]:
                    group[group == label] = group[i]
                    found.append((ids[i], ids[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _families(distinct: DataFrame, least: float) -> DataFrame:
    """Families such that any two similar documents of a bucket are in one.

    Each document is compared with the first one of its buckets. Those of a bucket
    that are unlike its first one are then compared with all others there, in blocks
    of bounded size. Any two that this leaves out are both tied to the first one.
    """
    bits = distinct.select("doc_id", "bits")
    heads = bits.select(F.col("doc_id").alias("head"), F.col("bits").alias("head_bits"))
    rows = distinct.select("doc_id", F.explode("bands").alias("band"))
    buckets = rows.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    rows = cut_lineage(rows.join(buckets, "band").where("doc_id > head").select("doc_id", "band", "head"))
    pairs = rows.select("doc_id", "head").distinct().join(bits, "doc_id").join(heads, "head")
    pairs = cut_lineage(pairs.select("doc_id", "head", (estimated_similarity("bits", "head_bits") >= least).alias("tied")))

    rows = rows.join(pairs, ["doc_id", "head"]).select("doc_id", "band", "tied")
    blocks = F.ceil(F.count("*") / COMPARED_DOCUMENTS).alias("blocks")
    asks = F.ceil(F.count_if(~F.col("tied")) / COMPARED_DOCUMENTS).alias("asks")
    apart = rows.groupBy("band").agg(blocks, asks, F.count("*").alias("n")).where("asks > 0 AND n > 1").drop("n")
    rows = cut_lineage(rows.join(apart, "band"))
    block = lambda many: F.pmod(F.xxhash64("doc_id"), F.col(many))
    every = lambda many: F.explode(F.sequence(F.lit(0).cast("long"), F.col(many) - 1))
    asking = rows.where("NOT tied").select("doc_id", "band", F.lit(True).alias("asking"), block("asks").alias("l"), every("blocks").alias("r"))
    asked = rows.select("doc_id", "band", F.lit(False).alias("asking"), every("asks").alias("l"), block("blocks").alias("r"))
    tasks = asking.union(asked).join(bits, "doc_id").groupBy("band", "l", "r")
    ties = tasks.applyInArrow(_compare(least), "a long, b long")
    return connected_components(ties.union(pairs.where("tied").select("doc_id", "head")))


def _confirm(size: int, percent: int):
    """Links among the documents of one block: enough of them to connect all that are similar."""

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sets = [], []
        for batch in slices(table.to_batches()):
            ids += batch.column("doc_id").to_pylist()
            sets += shingle_sets(batch, size)
        sizes = np.array([len(s) for s in sets])
        universe, place = np.unique(np.concatenate(sets), return_inverse=True)
        begins = np.cumsum(sizes) - sizes
        group, found = np.arange(len(ids)), []
        for i in range(len(ids) - 1):
            seen = np.zeros(len(universe), np.int32)
            seen[place[begins[i] : begins[i] + sizes[i]]] = 1
            shared = np.add.reduceat(seen[place[begins[i + 1] :]], begins[i + 1 :] - begins[i + 1])
            linked = 100 * shared >= percent * (sizes[i] + sizes[i + 1 :] - shared)
            for j in np.flatnonzero(linked) + i + 1:
                if group[i] != group[j]:
                    group[group == group[j]] = group[i]
                    found.append((ids[i], ids[j]))
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return confirm


def _links(texts: DataFrame, families: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links of all families.

    A family is cut into blocks. First each block is compared within itself and
    with the family's first block. That joins most of a large family; only
    documents it leaves apart from the first block are then compared with all
    blocks.
    """
    share = F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)
    many = families.join(sizes, "node").groupBy("component").agg(F.ceil(share).alias("blocks"))
    members = cut_lineage(
        families.join(many, "component").select(
            F.col("node").alias("doc_id"), "component", "blocks",
            F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"),
        )
    )

    def compared(tasks: DataFrame) -> DataFrame:
        keys = ["component", "left", "right"]
        rows = tasks.select("doc_id", *keys).distinct().join(texts, "doc_id")
        return rows.groupBy(*keys).applyInArrow(_confirm(size, percent), "a long, b long")

    others = F.explode(F.sequence(F.lit(1).cast("long"), F.greatest(F.lit(1), F.col("blocks") - 1)))
    near = members.where("block > 0").select("doc_id", "component", F.lit(0).alias("left"), F.col("block").alias("right"))
    first = members.where("block = 0").select("doc_id", "component", F.lit(0).alias("left"), others.alias("right"))
    links = cut_lineage(compared(near.union(first)))

    large = members.where("blocks > 2")
    inside = links.join(large.select(F.col("doc_id").alias("a")), "a", "left_semi")
    labels = connected_components(inside).withColumnRenamed("node", "doc_id").withColumnRenamed("component", "label")
    large = cut_lineage(large.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")))
    main = large.where("block = 0").groupBy("component", "label").count()
    main = main.groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    apart = large.join(main, "component").where("label != main")
    some = apart.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    all_blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    all_parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    queries = apart.join(some, "component").select("doc_id", "component", part.alias("left"), all_blocks.alias("right"))
    against = large.join(some, "component").select("doc_id", "component", all_parts.alias("left"), F.col("block").alias("right"))
    return links.union(compared(queries.union(against)))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row for each row of ``documents``: ``doc_id``, ``n_shingles``
    (distinct shingles), ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept``, true for that smallest one. Words are lower-cased in A-Z.

    A text with fewer words than a shingle is one shingle; a text without words
    and a null text have none and link with nothing. Rows that share a ``doc_id``
    count as one document, tied to all its texts' links. A row without ``doc_id``
    links with nothing, has a null ``component_id`` and is kept. An empty table
    gives an empty result, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = cut_lineage(texts.mapInArrow(_sketch(shingle_words), _SKETCH))
    same = ["set_low", "set_high"]
    firsts = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    firsts = cut_lineage(firsts.where("first IS NOT NULL"))
    distinct = sketches.join(firsts.select(F.col("first").alias("doc_id"), *same), ["doc_id", *same])
    distinct = cut_lineage(distinct.dropDuplicates(["doc_id", *same]))
    families = cut_lineage(_families(distinct, percent / 100 - FAMILY_MARGIN))
    sizes = distinct.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("n_shingles"))
    links = _links(texts.where("doc_id IS NOT NULL"), families, sizes, shingle_words, percent)
    copies = sketches.join(firsts, same).where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    labels = connected_components(links.union(copies))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") <= F.col("component"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on pairs of words, at a similarity of 0.8."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
