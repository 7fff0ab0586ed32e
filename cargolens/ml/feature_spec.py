"""Feature specs: which inputs a model gets and how each one is encoded.

A spec maps each input column to an encoder kind and its options::

    {
        "weight": {"kind": "numeric_to_normalized"},
        "month": {"kind": "categorical_str_to_encoded"},
        "text": {"kind": "text_to_embedded", "max_terms": 20_000, "output": "mean"},
    }

:func:`compile_spec` turns it into an ML ``Pipeline`` with one estimator for each
input. Fitted pipelines save and load like any other, and encode a table without
looking at it as a whole. An encoded input is a struct of ``slots`` (ascending)
and ``values``: a sparse row, as wide models need it.

Kinds and their options (all optional):

* ``numeric_to_normalized``: ``mean`` and ``variance``, fitted if not given.
* ``numeric_to_discretized``: ``edges`` of left-closed bins, or ``bins`` of equal
  frequency (32); ``output`` is ``int`` or ``one_hot``.
* ``categorical_int_to_encoded``, ``categorical_str_to_encoded``: ``vocabulary``
  (ids follow its order), or ``order`` of a fitted one, ``frequency`` or ``sorted``;
  ``max_terms``; ``output`` is ``one_hot`` or ``int``.
* ``categorical_int_to_embedded``, ``categorical_str_to_embedded``: the same
  vocabulary options, ``size`` of the vectors (square root of the vocabulary) and
  ``context``, a text column whose words shape the vectors, so that values used
  with the same words get nearby ones.
* ``text_to_embedded``: ``max_terms`` (20,000), ``ngrams`` (1 or 2), ``standardize``
  (``delete_punctuation`` or ``letters``), ``length`` in tokens (200), and ``output``:
  ``multi_hot``, ``count``, ``tf_idf``, ``int`` (the sequence of ids) or vectors of
  ``size`` pooled by ``mean`` or ``max``, or laid side by side by ``flatten``.

Slot and id 0 stand for null and unknown values. Missing numbers and texts without
tokens have no slots.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from collections.abc import Mapping

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.numeric import bin_left_closed, nan_to_null
from cargolens.functions.text import standardize_ascii, tokens, unigrams_and_bigrams
from cargolens.ml.encoders import MIN_STD, moments, quantile_edges_exact
from cargolens.ml.vectors import POOLS, indexed_vectors, pool_vectors, token_vectors, vector_matrix
from cargolens.ml.vocab import frequency_vocabulary, id_lookup, pad_right, sorted_vocabulary, term_counts
from cargolens.session import cut_lineage

OPTIONS = {
    "numeric_to_normalized": {"mean", "variance"},
    "numeric_to_discretized": {"edges", "bins", "output"},
    "categorical_int_to_encoded": {"vocabulary", "order", "max_terms", "output"},
    "categorical_str_to_encoded": {"vocabulary", "order", "max_terms", "output"},
    "categorical_int_to_embedded": {"vocabulary", "order", "max_terms", "size", "context"},
    "categorical_str_to_embedded": {"vocabulary", "order", "max_terms", "size", "context"},
    "text_to_embedded": {"max_terms", "ngrams", "standardize", "length", "output", "size"},
}
OUTPUTS = {
    "numeric_to_discretized": ("int", "one_hot"),
    "categorical_int_to_encoded": ("one_hot", "int"),
    "categorical_str_to_encoded": ("one_hot", "int"),
    "text_to_embedded": ("multi_hot", "count", "tf_idf", "int", *POOLS),
}
MAX_TERMS, LENGTH, BINS = 20_000, 200, 32


def _encoded(slots: Column, values: Column) -> Column:
    return F.struct(slots.cast("array<int>").alias("slots"), values.cast("array<double>").alias("values"))


def _number(value: Column) -> Column:
    """A single number in slot 0, or no slot for a missing one."""
    none = _encoded(F.array(), F.array())
    return F.when(value.isNull(), none).otherwise(_encoded(F.array(F.lit(0)), F.array(value)))


def _present(slot: Column) -> Column:
    return _encoded(F.array(slot), F.array(F.lit(1.0)))


def _pack(matrix: np.ndarray) -> dict:
    return {"shape": matrix.shape, "data": base64.b64encode(zlib.compress(matrix.astype("<f4").tobytes())).decode()}


def _unpack(packed: dict) -> np.ndarray:
    return np.frombuffer(zlib.decompress(base64.b64decode(packed["data"])), "<f4").reshape(packed["shape"])


class _Named(Params):
    """Parameters that encoders and their fitted models share."""

    inputCol = Param(Params._dummy(), "inputCol", "column to encode", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "encoded column", TypeConverters.toString)
    kind = Param(Params._dummy(), "kind", "encoder kind", TypeConverters.toString)
    options = Param(Params._dummy(), "options", "options of the kind, as JSON", TypeConverters.toString)

    def _read(self) -> tuple[str, str, str, dict]:
        values = [self.getOrDefault(p) for p in (self.inputCol, self.outputCol, self.kind, self.options)]
        return *values[:3], json.loads(values[3])


class InputEncoder(Estimator, _Named, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the encoding of one input column; see the module's text for kinds and options."""

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, kind=None, options=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, rows: DataFrame) -> InputEncoderModel:
        column, out, kind, options = self._read()
        learn = _learn_number if kind.startswith("numeric") else _learn_text if kind.startswith("text") else _learn_category
        state = learn(rows, column, kind, options)
        model = InputEncoderModel(state=json.dumps(state))
        return model._set(inputCol=column, outputCol=out, kind=kind, options=json.dumps(options))


class InputEncoderModel(Model, _Named, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted encoder: adds its output column to a table."""

    state = Param(Params._dummy(), "state", "what was learned, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, rows: DataFrame) -> DataFrame:
        column, out, kind, options = self._read()
        state = json.loads(self.getOrDefault(self.state))
        if kind.startswith("numeric"):
            return rows.withColumn(out, _number_column(column, kind, options, state))
        encode = _encode_text if kind.startswith("text") else _encode_category
        return encode(rows, column, out, options, state)


def _learn_number(rows: DataFrame, column: str, kind: str, options: dict) -> dict:
    present = rows.select(nan_to_null(F.col(column).cast("double")).alias(column)).where(F.col(column).isNotNull())
    if kind == "numeric_to_normalized":
        found = moments(present, column).first()
        return {"mean": options.get("mean", found["_mean"] or 0.0), "variance": options.get("variance", found["_var"] or 0.0)}
    if "edges" in options:
        return {"edges": sorted(options["edges"])}
    edges = quantile_edges_exact(present, column, options.get("bins", BINS)).first()
    return {"edges": sorted({e for e in (edges["edges"] if edges else []) if e is not None})}


def _number_column(column: str, kind: str, options: dict, state: dict) -> Column:
    value = nan_to_null(F.col(column).cast("double"))
    if kind == "numeric_to_normalized":
        return _number((value - state["mean"]) / max(math.sqrt(state["variance"]), MIN_STD))
    if not state["edges"]:
        return _number(F.when(value.isNotNull(), F.lit(0)))
    place = bin_left_closed(value, state["edges"])
    if options.get("output", "int") == "int":
        return _number(place)
    return F.when(place.isNull(), _encoded(F.array(), F.array())).otherwise(_present(place))


def _learn_category(rows: DataFrame, column: str, kind: str, options: dict) -> dict:
    # Whole numbers are compared, and ordered, as numbers and kept as text.
    plain = "long" if "_int_" in kind else "string"
    typed = F.col(column).try_cast(plain)
    values = rows.select(typed.alias("term"))
    if "vocabulary" in options:
        terms = options["vocabulary"]
    elif options.get("order", "frequency") == "sorted":
        terms = [r.term for r in sorted_vocabulary(values).orderBy("id").collect()]
    else:
        known = frequency_vocabulary(term_counts(values), max_terms=options.get("max_terms", MAX_TERMS) - 1)
        terms = [r.term for r in known.orderBy("id").collect()]
    state = {"type": plain, "terms": [str(t) for t in terms[: options.get("max_terms", len(terms) + 1) - 1]]}
    if kind.endswith("embedded"):
        size = options.get("size") or max(1, math.isqrt(len(state["terms"]) + 1))
        find, spark = id_lookup(_vocabulary(rows, state["terms"]), 0)[1], rows.sparkSession
        ids = spark.range(len(state["terms"]) + 1).select(F.col("id").cast("int").alias("id"), F.lit(None).cast("string").alias("term"))
        words = tokens(F.col(options["context"])) if "context" in options else F.array().cast("array<string>")
        near = rows.select(F.coalesce(find(typed.cast("string")), F.lit(0)).alias("id"), F.explode(words).alias("near"))
        pairs = near.groupBy("id", F.xxhash64("near").alias("near")).agg(F.count("*").alias("n"))
        state["vectors"] = _pack(vector_matrix(indexed_vectors(pairs, ids, size)))
    return state


def _vocabulary(rows: DataFrame, terms: list[str]) -> DataFrame:
    return rows.sparkSession.createDataFrame([(t, i) for i, t in enumerate(terms, 1)], "term string, id int")


def _encode_category(rows: DataFrame, column: str, out: str, options: dict, state: dict) -> DataFrame:
    find = id_lookup(_vocabulary(rows, state["terms"]), 0)[1]
    slot = F.coalesce(find(F.col(column).try_cast(state["type"]).cast("string")), F.lit(0))
    if "vectors" in state:
        # Ids count from 0 here; pooling a single id, moved past the padding, gives its own vector.
        vectors = _unpack(state["vectors"])
        padded = np.concatenate([np.zeros((1, vectors.shape[1]), np.float32), vectors])
        return _pool(rows.withColumn(f"{out}_ids", F.array(slot + 1)), f"{out}_ids", padded, "mean", out, None)
    encoded = rows.withColumn(out, slot)
    return encoded.withColumn(out, _present(F.col(out)) if options.get("output", "one_hot") == "one_hot" else _number(F.col(out)))


def _pool(rows: DataFrame, ids: str, matrix: np.ndarray, how: str, out: str, length: int | None) -> DataFrame:
    pooled = pool_vectors(rows, ids, matrix, how, out, length)
    return pooled.withColumn(out, _encoded(F.sequence(F.lit(0), F.size(out) - 1), F.col(out)))


def _terms(column: str, options: dict) -> Column:
    text = F.col(column)
    return tokens(standardize_ascii(text) if options.get("standardize") == "letters" else text)


def _with_terms(rows: DataFrame, column: str, out: str, options: dict) -> DataFrame:
    found = rows.withColumn(out, _terms(column, options))
    return found.withColumn(out, unigrams_and_bigrams(out)) if options.get("ngrams", 1) == 2 else found


def _learn_text(rows: DataFrame, column: str, kind: str, options: dict) -> dict:
    texts = _with_terms(rows.select(column), column, "terms", options)
    output = options.get("output", "multi_hot")
    # Sequences and pooled vectors need one id for padding and another for unknown terms.
    first = 2 if output in ("int", *POOLS) else 1
    counts = term_counts(texts.select(F.explode_outer("terms").alias("term")))
    known = cut_lineage(frequency_vocabulary(counts, first, options.get("max_terms", MAX_TERMS) - first))
    state = {"terms": [r.term for r in known.orderBy("id").collect()]}
    if output == "tf_idf":
        found = texts.select(F.explode(F.array_distinct("terms")).alias("term")).join(F.broadcast(known), "term")
        held, total = {r.term: r["count"] for r in found.groupBy("term").count().collect()}, texts.where("terms IS NOT NULL").count()
        state["idf"] = [math.log(1 + total / (1 + n)) for n in (0, *(held[t] for t in state["terms"]))]
    if output in POOLS:
        size = options.get("size") or max(1, math.isqrt(len(state["terms"]) + 2))
        numbered = texts.select(F.monotonically_increasing_id().alias("row"), F.concat_ws(" ", "terms").alias("text"))
        state["vectors"] = _pack(vector_matrix(token_vectors(numbered, "row", "text", known, size)))
    return state


def _encode_text(rows: DataFrame, column: str, out: str, options: dict, state: dict) -> DataFrame:
    output, length = options.get("output", "multi_hot"), options.get("length", LENGTH)
    ordered = output in ("int", *POOLS)
    vocabulary = _vocabulary(rows, state["terms"]).withColumn("id", F.col("id") + int(ordered))
    texts = _with_terms(rows, column, out, options)
    terms = F.slice(out, 1, length) if ordered else F.col(out)
    texts = texts.withColumn(out, F.coalesce(id_lookup(vocabulary, int(ordered))[0](terms), F.array().cast("array<int>")))
    if output in POOLS:
        texts = texts.withColumnRenamed(out, f"{out}_ids")
        return _pool(texts, f"{out}_ids", _unpack(state["vectors"]), output, out, length if output == "flatten" else None)
    if output == "int":
        return texts.withColumn(out, _encoded(F.sequence(F.lit(0), F.lit(length - 1)), pad_right(out, length)))
    slots = F.array_sort(F.array_distinct(out))
    if output == "multi_hot":
        return texts.withColumn(out, _encoded(slots, F.array_repeat(F.lit(1.0), F.size(slots))))
    count = lambda slot: F.size(F.filter(out, lambda other: other == slot)).cast("double")
    if output == "count":
        return texts.withColumn(out, _encoded(slots, F.transform(slots, count)))
    idf = F.array(*[F.lit(x) for x in state["idf"]])
    return texts.withColumn(out, _encoded(slots, F.transform(slots, lambda slot: count(slot) * F.get(idf, slot))))


def encoded_name(column: str) -> str:
    """The column that holds the encoded form of an input."""
    return f"{column}_encoded"


def compile_spec(spec: Mapping[str, Mapping]) -> Pipeline:
    """An unfitted pipeline that encodes every input of a spec, each by itself.

    Unknown kinds, options and outputs raise ``ValueError``.
    """
    stages = []
    for column, given in spec.items():
        options = {k: v for k, v in given.items() if k != "kind" and v is not None}
        kind = given.get("kind")
        if kind not in OPTIONS or set(options) - OPTIONS[kind]:
            raise ValueError(f"{column}: unknown kind or options in {dict(given)}")
        if options.get("output") and options["output"] not in OUTPUTS.get(kind, ()):
            raise ValueError(f"{column}: {kind} has no output {options['output']!r}")
        names = {"inputCol": column, "outputCol": encoded_name(column)}
        stages.append(InputEncoder(kind=kind, options=json.dumps(options), **names))
    return Pipeline(stages=stages)
