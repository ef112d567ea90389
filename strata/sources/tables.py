"""Reading the raw tables with their explicit schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    Only the columns a query later selects are read: Catalyst prunes the scan's
    ``ReadSchema`` and pushes filters into the Parquet reader.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))
