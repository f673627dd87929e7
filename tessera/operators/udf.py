"""User code: named SQL functions and per-partition batch functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """Register a temporary SQL function, e.g. ``("name_upper", "s STRING", "STRING", "upper(s)")``.

    The body is a SQL expression, so calls stay inside generated code.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def map_partitions(df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``fn`` to each Arrow record batch of each partition (vectorised, no row loop)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def phone_digits_batch(batch: pa.RecordBatch, key: str = "member_id", phone: str = "phone") -> pa.RecordBatch:
    """Phone numbers reduced to ASCII digits, without a leading 86 on 13-digit numbers."""
    digits = pc.replace_substring_regex(batch.column(phone), pattern="[^0-9]", replacement="")
    strip = pc.and_(pc.equal(pc.utf8_length(digits), 13), pc.starts_with(digits, "86"))
    cleaned = pc.if_else(strip, pc.utf8_slice_codeunits(digits, 2), digits)
    return pa.RecordBatch.from_arrays([batch.column(key), cleaned], names=[key, "phone_digits"])
