"""Plain types for text columns, judged by all their values.

Types form a chain from narrow to wide: date, whole number, number, text. Whether
all values of a column fit a type is a conjunction, which merges over partitions, so
one aggregate judges every column at once and one ``select`` converts the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.functions.dates import parse_date

NARROW_TO_WIDE = ("date", "bigint", "double", "string")
MISSING = ("", "NA")

_WHOLE = r"^[+-]?[0-9]+\z"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _present(column: str, missing: Sequence[str]) -> Column:
    return F.when(~F.col(column).isin(*missing), F.col(column))


def as_type(text: Column, kind: str) -> Column:
    """Text read as one of the plain types; null where it does not fit.

    Numbers may hold ``$`` and ``,``. A whole number beyond 64 bits does not fit ``bigint``.
    """
    digits = F.regexp_replace(text, "[$,]", "")
    return {
        "date": lambda: parse_date(text),
        "bigint": lambda: F.when(digits.rlike(_WHOLE), digits.try_cast("bigint")),
        "double": lambda: F.when(digits.rlike(_NUMBER), digits.try_cast("double")),
        "string": lambda: text,
    }[kind]()


def infer_types(table: DataFrame, text_columns: Sequence[str] = (), missing: Sequence[str] = MISSING) -> dict[str, str]:
    """The narrowest type that all present values of each text column fit.

    ``text_columns`` stay text whatever they hold (codes with leading zeros), as do
    columns without a present value. Values listed in ``missing`` are not present.
    Whole numbers with gaps become ``double``.
    """
    free = [c for c in table.columns if c not in text_columns]
    judged = [F.count_if(_present(c, missing).isNull()).alias(f"{i} gaps") for i, c in enumerate(free)]
    for i, column in enumerate(free):
        value = _present(column, missing)
        fits = [F.bool_and(F.when(value.isNotNull(), as_type(value, kind).isNotNull())) for kind in NARROW_TO_WIDE]
        judged += [fit.alias(f"{i} {kind}") for fit, kind in zip(fits, NARROW_TO_WIDE)]
    found = table.agg(*judged).first() if free else {}
    types = dict.fromkeys(table.columns, "string")
    for i, column in enumerate(free):
        types[column] = next((kind for kind in NARROW_TO_WIDE if found[f"{i} {kind}"]), "string")
        if types[column] == "bigint" and found[f"{i} gaps"]:
            types[column] = "double"
    return types


def to_types(table: DataFrame, types: Mapping[str, str], missing: Sequence[str] = MISSING) -> DataFrame:
    """Text columns converted to the given types, missing values to null; other columns stay."""
    return table.withColumns({c: as_type(_present(c, missing), kind) for c, kind in types.items()})


def typed_column_report(table: DataFrame) -> DataFrame:
    """Per column of a table of plain types: type, present, missing and distinct values, and its range."""
    kinds = dict(table.dtypes)
    cells = [
        F.struct(
            F.lit(c).alias("column"), F.lit(kinds[c]).alias("type"), F.col(c).cast("string").alias("value"),
            (F.col(c) if kinds[c] == "date" else F.lit(None).cast("date")).alias("date"),
            (F.col(c) if kinds[c] in ("bigint", "double") else F.lit(None)).cast("double").alias("number"),
        )
        for c in table.columns
    ]
    rows = table.select(F.inline(F.array(*cells)))
    # Equal values collapse before the shuffle, and each one counts once after it.
    values = rows.groupBy("column", "type", "value", "date", "number").agg(F.count("*").alias("n"))
    present = F.when(F.col("value").isNotNull(), F.col("n"))
    return values.groupBy("column", "type").agg(
        F.coalesce(F.sum(present), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count("value").alias("distinct"),
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
    )
