"""Incremental ingestion: pull rows past a stored offset, append them, then store the offset.

The offset store is a folder of small Parquet snapshots, one per successful run,
holding ``(source, offset)``.  The new offset is written only after the append
succeeded, so a failed run is simply repeated; the stored offset is the largest id
appended, so gaps in ids and restarts never re-read rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_offset(spark: SparkSession, offsets_path: str, source: str, default: int = 0) -> int:
    """The stored offset of ``source`` (``default`` when none is stored yet)."""
    try:
        df = spark.read.schema("source string, offset long").parquet(offsets_path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":  # any other fault must not restart the ingestion
            raise
        return default
    row = df.where(F.col("source") == source).agg(F.max("offset").alias("o")).first()
    return default if row is None or row["o"] is None else int(row["o"])


def render_line(cols: Sequence[str], terminator: str = ",") -> Column:
    """Each value as text followed by ``terminator``; null renders as empty text."""
    return F.concat(*[F.concat(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(terminator)) for c in cols])


def ingest_incremental(
    spark: SparkSession,
    source: DataFrame,
    source_name: str,
    id_col: str,
    line_cols: Sequence[str],
    target_path: str,
    offsets_path: str,
    start_from: int | None = None,
) -> tuple[int, int]:
    """Append rows with ``id_col > offset`` to ``target_path`` as rendered lines.

    Returns ``(old_offset, new_offset)``.  The id filter reaches the scan (Parquet
    statistics or a JDBC ``WHERE``).
    """
    offset = read_offset(spark, offsets_path, source_name, 0) if start_from is None else start_from
    rows = source.where(F.col(id_col) > offset).select(F.col(id_col), render_line(line_cols).alias("line"))
    obs = Observation("ingest")
    rows.observe(obs, F.max(id_col).alias("m"), F.count(F.lit(1)).alias("n")).write.mode("append").parquet(target_path)
    new = obs.get["m"]
    if new is None:
        return offset, offset
    spark.createDataFrame([(source_name, int(new))], "source string, offset long").write.mode("append").parquet(
        f"{offsets_path}/run={uuid.uuid4().hex[:12]}"
    )
    return offset, int(new)
