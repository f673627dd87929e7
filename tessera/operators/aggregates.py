"""Grouped counts, facets and per-bucket metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.relational import top_n_per_group


def group_count(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per key (a null key is one group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def terms_facet(df: DataFrame, field: str, size: int = 10, name: str = "docs") -> DataFrame:
    """Rows per whole value of ``field`` (nulls are no bucket); the ``size`` largest
    buckets ranked by count, ties by value."""
    counts = df.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias(name))
    top = counts.orderBy(F.col(name).desc(), F.col(field).asc()).limit(size)
    w = Window.orderBy(F.col(name).desc(), F.col(field).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), field, name)


def nested_facet(df: DataFrame, outer: str, inner: str, size: int = 10, inner_size: int = 10) -> DataFrame:
    """Top ``size`` outer buckets, and inside each the top ``inner_size`` inner buckets."""
    outer_top = terms_facet(df, outer, size, name=f"{outer}_docs").select(outer, f"{outer}_docs")
    pairs = (
        df.where(F.col(outer).isNotNull() & F.col(inner).isNotNull())
        .groupBy(outer, inner)
        .agg(F.count(F.lit(1)).alias("docs"))
        .join(F.broadcast(outer_top), outer)
    )
    ranked = top_n_per_group(pairs, [outer], [F.col("docs").desc(), F.col(inner).asc()], inner_size)
    return ranked.select(outer, f"{outer}_docs", inner, "docs", "rank")


def facet_metrics(df: DataFrame, bucket: str, metrics: Sequence[Column], order_by: Column | None = None) -> DataFrame:
    """Several metrics per bucket in one aggregate, optionally ordered by one of them."""
    out = df.groupBy(bucket).agg(*metrics)
    return out.orderBy(order_by) if order_by is not None else out
