"""Structured Streaming plumbing: table folders as streams, idempotent per-batch sinks,
and bounded runs that resume from their checkpoints.

Every job here keeps its read position and state in a checkpoint folder, so a
stopped or failed run restarts where it left off.  Sinks written from
``foreachBatch`` put each micro-batch in its own ``batch=<id>`` folder and overwrite
it on replay, so a batch that runs twice leaves the same files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType


def stream_parquet(spark: SparkSession, folder: str, glob: str | None = None, max_files: int | None = None,
                   schema=None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally a glob of file names
    and a cap on files per micro-batch).  The schema is taken from the files present."""
    if schema is None:
        reader = spark.read
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        schema = reader.parquet(folder).schema
    rs = spark.readStream.schema(schema)
    if glob:
        rs = rs.option("pathGlobFilter", glob)
    if max_files:
        rs = rs.option("maxFilesPerTrigger", max_files)
    return rs.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``, a folder or one file, read as a stream of its files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return stream_parquet(spark, path.toString(), None, max_files)
    return stream_parquet(spark, tables_dir, f"{name}.parquet", max_files)


def new_rows(batch: DataFrame, batch_id: int, key: Sequence[str], day: Column, log: str) -> DataFrame:
    """The rows of a micro-batch that neither it nor an earlier one brought before.

    Rows with the same ``key`` are copies; they agree on ``day``.  The keys of every batch are
    logged by day, so a batch reads only the logged keys of its own days, and nothing
    expires however late a row arrives.  A replayed batch sees the same earlier keys.
    """
    spark = batch.sparkSession
    fresh = batch.withColumn("_day", F.coalesce(day.cast("string"), F.lit("none"))).dropDuplicates(list(key)).persist()
    if batch_id > 0:
        days = [r[0] for r in fresh.select("_day").distinct().collect()]
        kinds = StructType([*(StructField(c, fresh.schema[c].dataType) for c in key), StructField("_day", StringType()), StructField("batch", LongType())])
        seen = spark.read.schema(kinds).parquet(log).where((F.col("batch") < batch_id) & F.col("_day").isin(days))
        seen = seen.select(*(F.col(c).alias(f"_seen_{c}") for c in key))
        same = [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in key]
        fresh = fresh.join(seen, reduce(and_, same), "left_anti")
    fresh.select(*key, "_day").write.mode("overwrite").partitionBy("_day").parquet(f"{log}/batch={batch_id}")
    return fresh.drop("_day")


def total_per_key(batches: DataFrame, key: Sequence[str], count: str) -> DataFrame:
    """Counts stored batch by batch, added up per key."""
    return batches.groupBy(*key).agg(F.sum(count).alias(count))


def run_available(query: StreamingQuery, timeout_s: float | None = None) -> list[int]:
    """Wait for an ``availableNow`` run to finish and surface its failure, if any.

    Returns the number of input rows of each micro-batch of the run (from the query's
    progress reports), for checking rate caps.
    """
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return [int(p["numInputRows"]) for p in query.recentProgress]


def batch_folder_writer(path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    The folder is overwritten, so a replayed batch (after a failure between writing
    and committing) replaces its own earlier output instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.format(fmt).save(f"{path}/batch={batch_id}")

    return write


def latest_per_key(batches: DataFrame, key: Sequence[str], order: str = "batch") -> DataFrame:
    """Resolve a folder of per-batch updates: for each key, the row from the latest batch."""
    cols = [c for c in batches.columns if c not in key and c != order]
    latest = batches.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def start_batches(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update",
                  name: str | None = None) -> StreamingQuery:
    """Run ``df`` once over everything available, handing each micro-batch to ``sink``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start()


def start_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append ``df`` to a file sink (exactly once through the sink's own log)."""
    w = df.writeStream.outputMode("append").format(fmt).option("checkpointLocation", checkpoint).option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.trigger(availableNow=True).start()


def stream_text(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Lines of text files as they land in ``folder`` (rolled log files, for example)."""
    rs = spark.readStream
    if max_files:
        rs = rs.option("maxFilesPerTrigger", max_files)
    return rs.text(folder)


def jdbc_batch_writer(url: str, table: str, properties: dict | None = None,
                      batch_size: int = 500) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function inserting each micro-batch into a database table.

    Rows carry ``batch_id``.  Give the target table a unique key that includes
    ``batch_id``: a batch replayed after a failure then cannot insert its rows twice.
    Each partition inserts in one transaction, ``batch_size`` rows per round trip.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.jdbc(url, table, mode="append", properties=props)

    return write
