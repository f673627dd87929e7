"""Managed tables in the session catalog: namespaces, delimited tables, saved results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a catalog namespace (database) if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")


def create_delimited_table(spark: SparkSession, table: str, ddl: str, location: str, sep: str = ",") -> None:
    """A table over delimited text files already at ``location``."""
    spark.sql(
        f"CREATE TABLE {table} ({ddl}) USING csv OPTIONS (sep '{sep}', header 'false', escape '\"') LOCATION '{location}'"
    )


def save_as_table(df: DataFrame, table: str) -> None:
    """Save ``df`` as a new managed table; fails if the table exists."""
    df.write.mode("errorifexists").saveAsTable(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def drop_namespace(spark: SparkSession, name: str) -> None:
    """Drop a namespace and everything in it, if it exists."""
    spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")
