"""Event-time windows on a stream with a watermark for every single event.

Spark moves its own watermark between micro-batches, so what counts as late there depends
on how the input happens to be cut.  Here each event meets the watermark of all events that
arrived before it, in its own micro-batch too, and any cut gives the same windows.

Every micro-batch reads what the one before stored and writes its own folders, which a
replay overwrites:

- ``mark``: the newest event time so far;
- ``open``: windows that may still take events, with their counts so far;
- ``emitted``: counts of the windows that the watermark passed in this batch (version 1),
  and one more version for each event that a passed window still accepted;
- ``late``: events that came too late for all their windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import prefix_max_before
from tessera.streaming.core import run_available, start_batches


@dataclass(frozen=True)
class EventWindows:
    """Windows of ``size`` that start every ``slide``, all in milliseconds.

    The watermark runs ``delay`` behind the newest event.  A window is emitted when the
    watermark passes its end and accepts events until ``grace`` later.
    """

    size: int
    slide: int
    delay: int
    grace: int = 0

    def starts(self, ms: Column) -> Column:
        """Starts of all windows that hold ``ms``, the latest first."""
        latest = ms - F.pmod(ms, F.lit(self.slide))
        back = F.transform(F.sequence(F.lit(0), F.lit((self.size - 1) // self.slide)), lambda i: latest - i * self.slide)
        return F.filter(back, lambda start: start + self.size > ms)


def count_windows(stream: DataFrame, key: Sequence[str], time_col: str, arrival_col: str, windows: EventWindows, out: str, checkpoint: str) -> None:
    """Count events per ``key`` and window over everything available, into the folders under ``out``.

    ``time_col`` is epoch milliseconds.  ``arrival_col`` is unique and rises in order of
    arrival, also from one micro-batch to the next.
    """
    key = list(key)
    grace = windows.grace

    def passed(watermark: Column, wait: int = 0) -> Column:
        return F.coalesce(F.col("start") + windows.size + wait <= watermark, F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _mark(spark, out, batch_id - 1) if batch_id else None
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
        met = prefix_max_before(batch, arrival_col, time_col, ranges, "_seen")
        met = met.withColumn("_watermark", F.greatest("_seen", F.lit(seen).cast("long")) - windows.delay).drop("_seen")
        met = met.withColumn("_starts", windows.starts(F.col(time_col))).persist()
        try:
            newest = met.agg(F.greatest(F.max(time_col), F.lit(seen).cast("long"))).first()[0]
            before, after = (F.lit(None if x is None else x - windows.delay).cast("long") for x in (seen, newest))
            late = met.withColumn("start", F.get("_starts", F.lit(0))).where(passed(F.col("_watermark"), grace))
            late.drop("_watermark", "_starts").withColumnRenamed("start", "window_start_ms").write.mode("overwrite").parquet(f"{out}/late/batch={batch_id}")

            each = met.select(*key, arrival_col, "_watermark", F.explode("_starts").alias("start")).where(~passed(F.col("_watermark"), grace))
            each = each.withColumn("_after", passed(F.col("_watermark")))
            new = each.groupBy(*key, "start").agg(F.count_if(~F.col("_after")).alias("on_time"), F.count_if("_after").alias("after")).withColumn("after_before", F.lit(0).cast("long"))
            if batch_id:
                old = spark.read.parquet(f"{out}/open/batch={batch_id - 1}").select(*key, "start", "on_time", "after", F.col("after").alias("after_before"))
                new = new.unionByName(old).groupBy(*key, "start").agg(*(F.sum(c).alias(c) for c in ("on_time", "after", "after_before")))
            new = new.persist()
            new.where(~passed(after, grace)).drop("after_before").write.mode("overwrite").parquet(f"{out}/open/batch={batch_id}")

            first = new.where((F.col("on_time") > 0) & passed(after) & ~passed(before)).select(*key, "start", F.lit(1).cast("long").alias("version"), F.col("on_time").alias("events"))
            if grace:
                nth = F.row_number().over(Window.partitionBy(*key, "start").orderBy(arrival_col)) + F.col("after_before")
                totals = new.select(*(F.col(c).alias(f"_of_{c}") for c in [*key, "start"]), "on_time", "after_before")
                same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*key, "start"]]
                again = each.where("_after").join(totals, same).withColumn("nth", nth)
                first = first.unionAll(again.select(*key, "start", F.col("nth") + (F.col("on_time") > 0).cast("long"), F.col("on_time") + F.col("nth")))
            first.write.mode("overwrite").parquet(f"{out}/emitted/batch={batch_id}")
            new.unpersist()
            spark.createDataFrame([(newest,)], "seen long").write.mode("overwrite").parquet(f"{out}/mark/batch={batch_id}")
        finally:
            met.unpersist()

    run_available(start_batches(stream, sink, checkpoint, "append"))


def _mark(spark: SparkSession, out: str, batch_id: int) -> int | None:
    return spark.read.parquet(f"{out}/mark/batch={batch_id}").first()["seen"]


def read_counts(spark: SparkSession, out: str, key: Sequence[str], windows: EventWindows) -> DataFrame:
    """``key``, ``window_start``, ``window_end`` and ``events``: windows as last emitted, and those still open as they stand."""
    key = list(key)
    emitted = spark.read.parquet(f"{out}/emitted").groupBy(*key, "start").agg(F.max("events").alias("events"))
    last = spark.read.parquet(f"{out}/mark").agg(F.max("batch")).first()[0]
    watermark = _mark(spark, out, last)
    waiting = spark.read.parquet(f"{out}/open/batch={last}")
    if watermark is not None:
        waiting = waiting.where(F.col("start") + windows.size > watermark - windows.delay)
    every = emitted.unionAll(waiting.select(*key, "start", F.col("on_time").alias("events")))
    return every.select(*key, F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + windows.size).alias("window_end"), "events")


def read_late(spark: SparkSession, out: str) -> DataFrame:
    """Events that no window took, as they arrived, with ``window_start`` of their latest window."""
    late = spark.read.parquet(f"{out}/late")
    return late.withColumn("window_start", F.timestamp_millis("window_start_ms")).drop("window_start_ms", "batch")
