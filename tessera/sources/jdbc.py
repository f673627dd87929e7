"""Relational databases over JDBC: parallel scans and batched writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Scan ``table`` in ``num_partitions`` parallel key ranges of ``column``.

    The bounds only shape the ranges: the first and last ranges are open, so rows
    outside the bounds are still read, each exactly once.
    """
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "error", batch_size: int = 500,
               properties: dict | None = None, column_types: str | None = None) -> None:
    """Insert rows in batches, one transaction per partition; modes error, append, ignore, overwrite."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    if column_types:
        props["createTableColumnTypes"] = column_types
    df.write.jdbc(url, table, mode=mode, properties=props)
