"""The surveillance tables, read under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentinela.schema import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema, never an inferred one.

    Parquet keeps filters and column pruning at the scan: only the columns a
    plan uses are decoded, and row groups outside a pushed filter are skipped.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())
