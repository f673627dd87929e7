"""Loading the Parquet tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small literal table (seeds, lookups, parameter lists) with a DDL schema."""
    return spark.createDataFrame(rows, schema)
