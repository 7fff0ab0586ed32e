"""Feature-encoding jobs: vocabularies, lookups, one-hot and multi-hot
encodings, token sequences, TF-IDF and weight bins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.dates import month_abbrev, year_range
from cargolens.functions.numeric import GIVEN_WEIGHT_EDGES, bin_left_closed, nan_to_null, truncate_to_long
from cargolens.functions.text import UNKNOWN, fill_unknown, tokens, unigrams_and_bigrams
from cargolens.ml.encoders import quantile_edges_approx, quantile_edges_exact, standardize
from cargolens.ml.vocab import (
    frequency_vocabulary,
    lookup,
    one_hot,
    pad_right,
    sorted_vocabulary,
    term_counts,
    token_ids,
)
from cargolens.plans.cleaning import valid_shipments
from cargolens.plans.sqlparts import MONTH_SQL, VALID_CTE, nan_null
from cargolens.sources.tables import read_shipments, read_table

MAX_TOKENS = 20_000
SEQUENCE_LENGTH = 200

# DuckDB spellings of the token rules: lower-case, delete ASCII punctuation,
# split on Unicode white space.
_PUNCT_SQL = "[!-/:-@\\[-`{-~]"
_TOKEN_SQL = (
    "[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+"
)


def tokens_sql(c: str) -> str:
    return f"regexp_extract_all(regexp_replace(lower({c}), '{_PUNCT_SQL}', '', 'g'), '{_TOKEN_SQL}')"


# --- hs_code_vocabulary -----------------------------------------------------

HS_CODE_VOCABULARY_SQL = """
SELECT term, CAST(row_number() OVER (ORDER BY count DESC, term DESC) AS INTEGER) AS id, count
FROM (SELECT hscode_04 AS term, count(*) AS count FROM bol_shipments
      WHERE hscode_04 IS NOT NULL GROUP BY hscode_04)
"""


def hs_code_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered HS code vocabulary; id 0 is reserved for unknown codes."""
    raw = read_shipments(spark, data_dir, ["hscode_04"])
    return frequency_vocabulary(term_counts(raw, "hscode_04"), first_id=1)


# --- integer_code_ids -------------------------------------------------------

INTEGER_CODE_IDS_SQL = """
WITH v AS (SELECT y, CAST(row_number() OVER (ORDER BY c DESC, y DESC) AS INTEGER) AS id
           FROM (SELECT year(date_estimated_arrival) AS y, count(*) AS c FROM bol_shipments
                 WHERE date_estimated_arrival IS NOT NULL GROUP BY y))
SELECT f.feed_id, CAST(year(f.ada_month) AS INTEGER) AS year, CAST(coalesce(v.id, 0) AS INTEGER) AS id,
       -1 AS unknown_token
FROM import_feed f LEFT JOIN v ON year(f.ada_month) = v.y
"""

UNKNOWN_INTEGER = -1


def integer_code_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered ids of arrival years applied to the feed (unknown -> 0,
    unknown token -1)."""
    raw = read_shipments(spark, data_dir, ["date_estimated_arrival"])
    vocab = frequency_vocabulary(term_counts(raw.select(F.year("date_estimated_arrival").alias("term"))))
    feed = read_table(spark, data_dir, "import_feed", ["feed_id", "ada_month"]).withColumn(
        "year", F.year("ada_month")
    )
    return lookup(feed, "year", vocab, "id").select(
        "feed_id", "year", "id", F.lit(UNKNOWN_INTEGER).alias("unknown_token")
    )


# --- hs_code_lookup_ids -----------------------------------------------------

HS_CODE_LOOKUP_IDS_SQL = """
WITH v AS (SELECT code, CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS id
           FROM (SELECT DISTINCT hscode_04 AS code FROM bol_shipments
                 WHERE hscode_04 IS NOT NULL AND year(date_estimated_arrival) BETWEEN 2016 AND 2019))
SELECT f.feed_id, coalesce(f.hscode_04, '[UNK]') AS code, CAST(coalesce(v.id, 0) AS INTEGER) AS code_id
FROM import_feed f LEFT JOIN v ON coalesce(f.hscode_04, '[UNK]') = v.code
"""


def hs_code_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed codes mapped to the sorted vocabulary of 2016-2019 codes; unknown -> 0."""
    raw = read_shipments(spark, data_dir, ["hscode_04", "date_estimated_arrival"]).where(
        year_range("date_estimated_arrival", 2016, 2019)
    )
    vocab = sorted_vocabulary(raw, "hscode_04")
    feed = read_table(spark, data_dir, "import_feed", ["feed_id", "hscode_04"]).withColumn(
        "code", fill_unknown("hscode_04")
    )
    return lookup(feed, "code", vocab, "code_id").select("feed_id", "code", "code_id")


# --- month_one_hot ----------------------------------------------------------

MONTH_ONE_HOT_SQL = f"""
WITH m AS (SELECT record_id, {MONTH_SQL.format(c='date_estimated_arrival')} AS ade_month FROM bol_shipments),
v AS (SELECT ade_month, row_number() OVER (ORDER BY c DESC, ade_month DESC) AS id
      FROM (SELECT ade_month, count(*) c FROM m WHERE ade_month IS NOT NULL GROUP BY ade_month)),
n AS (SELECT count(*) AS k FROM v)
SELECT m.record_id, m.ade_month,
       list_transform(range(0, n.k + 1), lambda i: CASE WHEN i = coalesce(v.id, 0) THEN 1 ELSE 0 END) AS one_hot
FROM m LEFT JOIN v ON m.ade_month = v.ade_month, n
"""


def month_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrival month from a frequency-ordered vocabulary; slot 0 unknown."""
    raw = read_shipments(spark, data_dir, ["record_id", "date_estimated_arrival"]).withColumn(
        "ade_month", month_abbrev("date_estimated_arrival")
    )
    vocab = frequency_vocabulary(term_counts(raw, "ade_month"))
    size = vocab.agg(F.count(F.lit(1)).alias("_k"), F.lit(1).alias("_one"))
    ided = lookup(raw, "ade_month", vocab, "_id").withColumn("_one", F.lit(1))
    joined = ided.join(F.broadcast(size), "_one")
    hot = F.transform(
        F.sequence(F.lit(0), F.col("_k").cast("int")),
        lambda k: F.when(k == F.col("_id"), 1).otherwise(0),
    )
    return joined.select("record_id", "ade_month", hot.alias("one_hot"))


# --- description tokens and n-grams -----------------------------------------

DESCRIPTION_TOKENS_SQL = f"""
SELECT record_id, {tokens_sql('container_description_text')} AS tokens FROM bol_shipments
"""


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, punctuation-deleted, white-space-split description tokens."""
    raw = read_shipments(spark, data_dir, ["record_id", "container_description_text"])
    return raw.select("record_id", tokens("container_description_text").alias("tokens"))


DESCRIPTION_NGRAMS_SQL = f"""
SELECT record_id,
       CASE WHEN t IS NULL THEN NULL
            ELSE list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) END AS ngrams
FROM (SELECT record_id, {tokens_sql('container_description_text')} AS t FROM bol_shipments)
"""


def description_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigrams followed by bigrams of each description's tokens."""
    raw = read_shipments(spark, data_dir, ["record_id", "container_description_text"])
    toks = raw.select("record_id", tokens("container_description_text").alias("_t"))
    return toks.select("record_id", unigrams_and_bigrams("_t").alias("ngrams"))


# --- description vocabulary and token ids -----------------------------------

def _vocab_sql(terms_expr: str, first_id: int, cap: int, null_as_unknown: bool) -> str:
    src = f"coalesce(container_description_text, '{UNKNOWN}')" if null_as_unknown else "container_description_text"
    return f"""
(SELECT term, CAST(row_number() OVER (ORDER BY count DESC, term DESC) + {first_id - 1} AS INTEGER) AS id, count
 FROM (SELECT term, count(*) AS count
       FROM (SELECT unnest({terms_expr.replace('{src}', src)}) AS term FROM bol_shipments)
       GROUP BY term)
 ORDER BY count DESC, term DESC LIMIT {cap})
"""


def _token_vocab_sql() -> str:
    return _vocab_sql(tokens_sql("{src}"), 2, MAX_TOKENS - 2, True)


DESCRIPTION_VOCABULARY_SQL = "SELECT * FROM " + _token_vocab_sql()


def description_counts(raw: DataFrame, null_as_unknown: bool = True) -> DataFrame:
    text = fill_unknown("container_description_text") if null_as_unknown else F.col("container_description_text")
    return term_counts(raw.select(F.explode_outer(tokens(text)).alias("term")))


def description_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description tokens by count; ids 2.. for the first 19,998 (0 padding, 1 unknown)."""
    raw = read_shipments(spark, data_dir, ["container_description_text"])
    return frequency_vocabulary(description_counts(raw), first_id=2, max_terms=MAX_TOKENS - 2)


DESCRIPTION_TOKEN_IDS_SQL = f"""
WITH v AS {_token_vocab_sql()},
t AS (SELECT record_id, {tokens_sql(f"coalesce(container_description_text, '{UNKNOWN}')")} AS tok FROM bol_shipments),
e AS (SELECT record_id, pos, tok[pos] AS term FROM t, range(1, len(tok) + 1) r(pos) WHERE pos <= {SEQUENCE_LENGTH}),
m AS (SELECT e.record_id, list(coalesce(v.id, 1) ORDER BY e.pos) AS ids FROM e LEFT JOIN v ON e.term = v.term
      GROUP BY e.record_id)
SELECT t.record_id,
       CAST(list_concat(coalesce(m.ids, []), list_transform(range(0, {SEQUENCE_LENGTH} - len(coalesce(m.ids, []))), lambda x: 0))
            AS INTEGER[]) AS ids
FROM t LEFT JOIN m ON t.record_id = m.record_id
"""


def sequence_ids(df: DataFrame, text_col: str, vocab: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Fixed-length token-id sequences: first ``length`` tokens, unknown 1, padding 0."""
    toks = df.withColumn("_tok", F.slice(tokens(fill_unknown(text_col)), 1, length))
    mapped = token_ids(toks, "record_id", "_tok", vocab, 1, "_ids")
    return mapped.select("record_id", pad_right("_ids", length, 0).alias("ids"))


def description_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-id sequences of length 200 for every description."""
    raw = read_shipments(spark, data_dir, ["record_id", "container_description_text"])
    vocab = frequency_vocabulary(description_counts(raw), first_id=2, max_terms=MAX_TOKENS - 2)
    return sequence_ids(raw, "container_description_text", vocab).select("record_id", "ids")


# --- description_multi_hot --------------------------------------------------

DESCRIPTION_MULTI_HOT_SQL = f"""
WITH g AS (SELECT record_id, list_concat(t, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS ng
           FROM (SELECT record_id, {tokens_sql('container_description_text')} AS t FROM bol_shipments
                 WHERE container_description_text IS NOT NULL)),
v AS (SELECT term, row_number() OVER (ORDER BY count DESC, term DESC) AS id
      FROM (SELECT term, count(*) AS count FROM (SELECT unnest(ng) AS term FROM g) GROUP BY term)
      ORDER BY count DESC, term DESC LIMIT {MAX_TOKENS - 1}),
e AS (SELECT g.record_id, coalesce(v.id, 0) AS id FROM (SELECT record_id, unnest(ng) AS term FROM g) g
      LEFT JOIN v ON g.term = v.term)
SELECT g.record_id, CAST(coalesce(list_sort(list_distinct(x.ids)), []) AS INTEGER[]) AS present
FROM g LEFT JOIN (SELECT record_id, list(id) AS ids FROM e GROUP BY record_id) x ON g.record_id = x.record_id
"""


def multi_hot_ids(df: DataFrame, id_col: str, terms_col: str, vocab: DataFrame) -> DataFrame:
    """Ascending distinct vocabulary ids of each row's terms (0 for unknown terms)."""
    mapped = token_ids(df, id_col, terms_col, vocab, 0, "_ids")
    return mapped.withColumn("present", F.array_sort(F.array_distinct("_ids"))).drop("_ids")


def description_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of vocabulary unigrams and bigrams per description; 0 = unknown term."""
    raw = read_shipments(spark, data_dir, ["record_id", "container_description_text"]).where(
        F.col("container_description_text").isNotNull()
    )
    toks = raw.select("record_id", tokens("container_description_text").alias("_t"))
    grams = toks.select("record_id", unigrams_and_bigrams("_t").alias("ng"))
    vocab = frequency_vocabulary(
        term_counts(grams.select(F.explode_outer("ng").alias("term"))), first_id=1, max_terms=MAX_TOKENS - 1
    )
    return multi_hot_ids(grams, "record_id", "ng", vocab).select("record_id", "present")


# --- description_tfidf ------------------------------------------------------

DESCRIPTION_TFIDF_SQL = f"""
WITH d AS (SELECT record_id, {tokens_sql('container_description_text')} AS t FROM bol_shipments
           WHERE container_description_text IS NOT NULL),
n AS (SELECT count(*) AS n FROM d),
v AS (SELECT term, row_number() OVER (ORDER BY count DESC, term DESC) AS id
      FROM (SELECT term, count(*) AS count FROM (SELECT unnest(t) AS term FROM d) GROUP BY term)
      ORDER BY count DESC, term DESC LIMIT {MAX_TOKENS - 1}),
tf AS (SELECT record_id, term, count(*) AS tf FROM (SELECT record_id, unnest(t) AS term FROM d) GROUP BY record_id, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.record_id, tf.term, CAST(v.id AS INTEGER) AS id, CAST(tf.tf AS INTEGER) AS tf,
       ln(1 + n.n / (1 + df.df)) AS idf, tf.tf * ln(1 + n.n / (1 + df.df)) AS weight
FROM tf JOIN v ON tf.term = v.term JOIN df ON tf.term = df.term, n
"""


def tfidf(docs: DataFrame, id_col: str, tokens_col: str, vocab: DataFrame) -> DataFrame:
    """Per document and vocabulary term: tf, idf = ln(1 + N / (1 + df)) and tf * idf."""
    n = docs.agg(F.count(F.lit(1)).alias("_N"), F.lit(1).alias("_one"))
    tf = (
        docs.select(id_col, F.explode_outer(tokens_col).alias("term"))
        .join(F.broadcast(vocab.select("term", "id")), "term")
        .groupBy(id_col, "term", "id")
        .agg(F.count(F.lit(1)).cast("int").alias("tf"))
    )
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = (
        df_.withColumn("_one", F.lit(1))
        .join(F.broadcast(n), "_one")
        .select("term", F.log(1 + F.col("_N") / (1 + F.col("_df"))).alias("idf"))
    )
    # One idf row per vocabulary term: bounded by the vocabulary cap, so broadcast.
    return tf.join(F.broadcast(idf), "term").withColumn("weight", F.col("tf") * F.col("idf"))


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of description tokens in the 19,999-token vocabulary."""
    raw = read_shipments(spark, data_dir, ["record_id", "container_description_text"]).where(
        F.col("container_description_text").isNotNull()
    )
    docs = raw.select("record_id", tokens("container_description_text").alias("t"))
    vocab = frequency_vocabulary(
        term_counts(docs.select(F.explode_outer("t").alias("term"))), first_id=1, max_terms=MAX_TOKENS - 1
    )
    return tfidf(docs, "record_id", "t", vocab).select("record_id", "term", "id", "tf", "idf", "weight")


# --- weight encoders --------------------------------------------------------

def _valid_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = valid_shipments(read_shipments(spark, data_dir))
    return valid.select("record_id", truncate_to_long("harmonized_weight").alias("weight"))


STANDARDIZE_WEIGHT_SQL = f"""
WITH {VALID_CTE},
w AS (SELECT record_id, CAST(trunc(harmonized_weight) AS BIGINT) AS weight FROM valid),
s AS (SELECT avg(weight) m, var_pop(weight) v FROM w)
SELECT record_id, weight, (weight - m) / greatest(sqrt(v), 1e-7) AS z FROM w, s
"""


def standardize_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bill weights standardized with their mean and population variance."""
    w = _valid_weights(spark, data_dir)
    return standardize(w, "weight", "z").select("record_id", "weight", "z")


WEIGHT_QUANTILE_BINS_SQL = f"""
WITH {VALID_CTE},
w AS (SELECT record_id, CAST(trunc(harmonized_weight) AS BIGINT) AS weight FROM valid),
e AS (SELECT [{', '.join(f'quantile_cont(weight, {k}/32)' for k in range(1, 32))}] AS edges FROM w)
SELECT record_id, weight, CAST(len(list_filter(edges, lambda x: x <= weight)) AS INTEGER) AS bin FROM w, e
"""


def weight_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid bill weights in 32 equal-frequency bins (exact edges, left-closed)."""
    w = _valid_weights(spark, data_dir)
    edges = quantile_edges_exact(w, "weight", 32)
    return _apply_edges(w, edges)


def _apply_edges(w: DataFrame, edges: DataFrame) -> DataFrame:
    joined = w.withColumn("_one", F.lit(1)).join(F.broadcast(edges.withColumn("_one", F.lit(1))), "_one")
    return joined.select(
        "record_id", "weight",
        F.size(F.filter("edges", lambda e: e <= F.col("weight"))).cast("int").alias("bin"),
    )


def approx_weight_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """32 approximately equal-frequency weight bins from a mergeable sketch."""
    raw = read_shipments(spark, data_dir, ["record_id", "harmonized_weight"])
    w = raw.where(nan_to_null("harmonized_weight") > 0).select(
        "record_id", truncate_to_long("harmonized_weight").alias("weight")
    )
    edges = quantile_edges_approx(w, "weight", 32)
    return _apply_edges(w, edges)


WEIGHT_BINS_GIVEN_EDGES_SQL = f"""
SELECT record_id,
       CASE WHEN w IS NULL THEN NULL ELSE CAST(len(list_filter([{', '.join(str(float(e)) for e in GIVEN_WEIGHT_EDGES)}], lambda x: x <= w)) AS INTEGER) END AS bin
FROM (SELECT record_id, {nan_null('harmonized_weight')} AS w FROM bol_shipments)
"""


def weight_bins_given_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill weights binned by the given left-closed edges (14 bins)."""
    raw = read_shipments(spark, data_dir, ["record_id", "harmonized_weight"])
    return raw.select("record_id", bin_left_closed("harmonized_weight", GIVEN_WEIGHT_EDGES).alias("bin"))
