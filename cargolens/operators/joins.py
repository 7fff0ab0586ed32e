"""Dimension joins: HS sections and yearly price index.

Both dimensions are fixed-size reference tables (about a hundred chapters and
one row per year), so they are broadcast; the shipment side never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolens.functions.numeric import nan_to_null, truncate_to_long


def section_pairs(hs: DataFrame) -> DataFrame:
    """Distinct (hscode_02, hssection) pairs; a pair with a null section included."""
    return hs.select("hscode_02", "hssection").distinct()


def add_hs_section(df: DataFrame, hs: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``hssection`` by exact chapter equality.

    Repeated dimension rows never multiply bills; a chapter listed under two
    sections gives two rows; a null or unknown chapter gets a null section.
    """
    pairs = section_pairs(hs).withColumnRenamed("hscode_02", "_chapter")
    return (
        df.join(F.broadcast(pairs), df["hscode_02"] == pairs["_chapter"], how)
        .drop("_chapter")
    )


def inflation_ratios(price_index: DataFrame, base_year: int = 2022) -> DataFrame:
    """Per year, ``index[base_year] / index[year]``, computed on the dimension."""
    whole = Window.partitionBy()
    base = F.max(F.when(F.col("year") == base_year, F.col("index"))).over(whole)
    return price_index.select(
        F.col("year").cast("int").alias("_year"),
        F.try_divide(base, F.col("index")).alias("_ratio"),
    )


def adjust_inflation(
    df: DataFrame,
    price_index: DataFrame,
    value: str,
    year: str,
    out: str,
    base_year: int = 2022,
) -> DataFrame:
    """``out = trunc(value * ratio)``, ratio first; unknown years give null."""
    ratios = inflation_ratios(price_index, base_year)
    joined = df.join(F.broadcast(ratios), df[year] == ratios["_year"], "left")
    return joined.withColumn(
        out, truncate_to_long(nan_to_null(F.col(value)) * F.col("_ratio"))
    ).drop("_year", "_ratio")
