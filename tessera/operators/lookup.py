"""Lookups against dimension tables: range lookup and size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension (rows) that is broadcast on our own initiative.  Anything larger is
# joined by shuffle; adaptive execution may still broadcast it when the measured
# shuffle size turns out small, and splits skewed keys otherwise.
BROADCAST_ROW_LIMIT = 500_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (checked, not assumed)."""
    return df.limit(limit + 1).count() <= limit


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``limit``, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, limit) else df


def locate_ranges(
    points: DataFrame,
    point_col: str,
    ranges: DataFrame,
    start_col: str = "range_start",
    end_col: str = "range_end",
    bucket_bits: int = 16,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join each point to the disjoint range with ``start <= point <= end``.

    Spark has no range-join strategy and would plan a nested loop, so each range is
    exploded over the ``point >> bucket_bits`` buckets it spans and the join becomes an
    equi-join on the bucket plus a ``between`` test.  Disjoint ranges overlap each
    bucket boundary at most once, so the exploded table has at most
    ``ranges + 2**(32 - bucket_bits)`` rows, a bound independent of the points.  A point
    falls in one bucket, so no duplicates arise.  Range columns are null for points in
    no range.  The range columns other than the bounds are appended to the points.
    """
    extra = [c for c in ranges.columns if c not in (start_col, end_col)]
    exploded = ranges.select(
        F.explode(
            F.sequence(F.shiftright(F.col(start_col), bucket_bits), F.shiftright(F.col(end_col), bucket_bits))
        ).alias("_bucket"),
        F.col(start_col).alias("_lo"),
        F.col(end_col).alias("_hi"),
        *[F.col(c).alias(f"_r_{c}") for c in extra],
    )
    exploded = maybe_broadcast(exploded, broadcast_limit)
    p = points.withColumn("_bucket", F.shiftright(F.col(point_col), bucket_bits))
    cond = (p["_bucket"] == exploded["_bucket"]) & (p[point_col] >= exploded["_lo"]) & (p[point_col] <= exploded["_hi"])
    joined = p.join(exploded, cond, "left")
    return joined.select(*[p[c] for c in points.columns], *[F.col(f"_r_{c}").alias(c) for c in extra])


def latest_per_key(df: DataFrame, key: list[str], order: list) -> DataFrame:
    """One row per key: the first row by ``order`` (for example latest ``updated_at``)."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
