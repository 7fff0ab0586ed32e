"""Valuation requests: JSON bodies holding arrays of records.

Bodies are parsed once into VARIANT values, so every field's JSON type can be
checked exactly (a number is not a string and vice versa) before it is read.
A record needs ``ade_month``, ``hscode_04`` and ``description`` as JSON
strings and ``weight`` as a whole number: a JSON integer, a number with zero
fraction, or a string of decimal digits. Extra fields are ignored, also where one
is given twice; of a needed field given twice the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRING_FIELDS = ("ade_month", "hscode_04", "description")

_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _string_field(rec: Column, name: str) -> tuple[Column, Column]:
    v = F.try_variant_get(rec, f"$.{name}", "variant")
    ok = F.coalesce(_kind(v) == "STRING", F.lit(False))
    return F.when(ok, F.try_variant_get(rec, f"$.{name}", "string")), ok


def _weight_field(rec: Column) -> tuple[Column, Column]:
    v = F.try_variant_get(rec, "$.weight", "variant")
    kind = _kind(v)
    as_text = F.try_variant_get(rec, "$.weight", "string")
    as_num = F.try_variant_get(rec, "$.weight", "double")
    whole = (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(rec, "$.weight", "bigint"))
        .when(
            (kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")) & (as_num == F.floor(as_num)),
            as_num.try_cast("bigint"),
        )
        .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint"))
    )
    return whole, whole.isNotNull()


def parse_requests(df: DataFrame, id_col: str = "request_id", body_col: str = "body") -> DataFrame:
    """One row per record (or per invalid body) with the typed fields, ``valid``
    and an ``error`` message; ``pos`` is the 0-based record position, null for a
    body that is not a JSON array. An empty array gives no rows.

    Spark looks up whether a key may be repeated when it plans a query, so that
    setting stays on in the session."""
    df.sparkSession.conf.set(_REPEATED_KEYS, "true")
    parsed = df.withColumn("_json", F.try_parse_json(body_col))
    is_array = F.coalesce(_kind(F.col("_json")).startswith("ARRAY"), F.lit(False))
    bad_body = parsed.where(~is_array).select(
        id_col,
        F.lit(None).cast("int").alias("pos"),
        *[F.lit(None).cast("string").alias(c) for c in STRING_FIELDS],
        F.lit(None).cast("bigint").alias("weight"),
        F.lit(False).alias("valid"),
        F.when(F.col(body_col).isNull(), "body is null")
        .when(F.col("_json").isNull(), "body is not valid JSON")
        .otherwise("body is not a JSON array")
        .alias("error"),
    )
    records = parsed.where(is_array).select(
        id_col,
        F.posexplode(F.try_variant_get("_json", "$", "array<variant>")).alias("pos", "_rec"),
    )
    is_object = F.coalesce(_kind(F.col("_rec")).startswith("OBJECT"), F.lit(False))
    cols, oks, errs = [], [], []
    for name in STRING_FIELDS:
        val, ok = _string_field(F.col("_rec"), name)
        cols.append(val.alias(name))
        oks.append(ok)
        errs.append(F.when(~ok, F.lit(f"{name} must be a string")))
    weight, wok = _weight_field(F.col("_rec"))
    oks.append(wok)
    errs.append(F.when(~wok, F.lit("weight must be a whole number")))
    all_ok = is_object
    for ok in oks:
        all_ok = all_ok & ok
    good = records.select(
        id_col,
        F.col("pos").cast("int").alias("pos"),
        *cols,
        weight.alias("weight"),
        all_ok.alias("valid"),
        F.when(~is_object, F.lit("record is not a JSON object"))
        .otherwise(F.nullif(F.concat_ws("; ", *errs), F.lit("")))
        .alias("error"),
    )
    return good.unionByName(bad_body)
