"""Text files as typed rows: delimited fields picked by position, and key/value lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.functions.text import field, split_fields
from tessera.operators.records import split_key_value


def fields_by_position(lines: DataFrame, sep: str, schema: StructType | str, positions: Sequence[int],
                       line_col: str = "value") -> DataFrame:
    """Typed columns from delimited lines: field ``positions[i]`` cast to the i-th schema
    field (null when missing or unparsable).  Trailing empty fields are dropped before
    counting, as line-oriented tools do."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    f = split_fields(F.col(line_col), sep)
    cols = []
    for pos, sf in zip(positions, schema.fields):
        c = field(f, pos)
        cols.append((c if sf.dataType.typeName() == "string" else c.try_cast(sf.dataType)).alias(sf.name))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str,
                   positions: Sequence[int] | None = None) -> DataFrame:
    """Text files under ``path`` split on ``sep``; fields picked by position and typed."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    positions = list(positions) if positions is not None else list(range(len(schema.fields)))
    return fields_by_position(spark.read.text(path), sep, schema, positions)


def read_key_value(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """Lines cut at the first ``sep`` into ``key`` and ``value`` (no separator: the
    whole line is the key and the value is empty)."""
    key, value = split_key_value(F.col("value"), sep)
    return spark.read.text(path).select(key.alias("key"), value.alias("value"))
