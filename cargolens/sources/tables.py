"""Scans of the cargo tables and the shipment schema.

Each table is one Parquet dataset named ``<name>.parquet`` under a data folder.
Readers select their columns first so that Parquet reads only those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The twelve columns a data provider delivers for each bill of lading.
PROVIDER_COLUMNS: tuple[str, ...] = (
    "date_estimated_arrival",
    "hschapter",
    "hscode_02",
    "hscode_02_desc_short",
    "hscode_04",
    "hscode_04_desc_short",
    "harmonized_number",
    "harmonized_weight",
    "harmonized_value",
    "port_of_foreign_lading_name",
    "port_of_unlading_name",
    "container_description_text",
)

# Provider column -> curated shipment column.
RENAMES: dict[str, str] = {
    "date_estimated_arrival": "ade",
    "harmonized_number": "quantity",
    "harmonized_weight": "weight",
    "harmonized_value": "value",
    "port_of_foreign_lading_name": "port_of_lading",
    "port_of_unlading_name": "port_of_unlading",
    "container_description_text": "description",
}

DOUBLE_PROVIDER_COLUMNS: tuple[str, ...] = (
    "harmonized_number", "harmonized_weight", "harmonized_value",
)

STRING_PROVIDER_COLUMNS: tuple[str, ...] = (
    "hschapter", "hscode_02", "hscode_02_desc_short", "hscode_04",
    "hscode_04_desc_short", "port_of_foreign_lading_name",
    "port_of_unlading_name", "container_description_text",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan one table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"{name} lacks columns {missing}")
        df = df.select(*columns)
    return df


def read_shipments(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Raw bills of lading: ``record_id`` plus the provider columns."""
    cols = list(columns) if columns is not None else ["record_id", *PROVIDER_COLUMNS]
    return read_table(spark, data_dir, "bol_shipments", cols)


def conform(df: DataFrame, renames: dict[str, str] = RENAMES) -> DataFrame:
    """Rename provider columns to curated names, keeping all other columns."""
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})
