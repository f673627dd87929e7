"""Relational building blocks: ranking, paging, partitioning, joins, unions and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lookup import maybe_broadcast
from tessera.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the in-partition index in 33 bits


def global_row_number(df: DataFrame, order: Sequence[Column], n_partitions: int, name: str = "rank") -> DataFrame:
    """Number all rows 1..N in a total ``order`` without funnelling them through one task.

    Rows are range-partitioned on the order and sorted inside each partition; each
    row's id then carries its partition and local position.  A tiny per-partition
    count table gives every partition its starting offset, and that table (one row
    per partition) is broadcast back.  The order must be total (include a unique
    tie-break) for the numbering to be reproducible.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.repartitionByRange(n_partitions, *order).sortWithinPartitions(*order)
    with_id = sorted_df.withColumn("_mid", F.monotonically_increasing_id())
    # Materialise the numbered rows once: ids from partition positions are only
    # stable if both uses below read the same evaluation.
    with_id = (
        with_id.withColumn("_part", F.shiftright("_mid", _POS_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    out = with_id.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop(
        "_mid", "_part", "_local", "_offset"
    )


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``; ties do not extend ``n``.

    Filtering directly on ``row_number`` lets Spark apply its per-group limit before
    the shuffle, so a group with millions of rows ships only ``n`` of them per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= n)


def paginate(df: DataFrame, order: Sequence[Column], page: int, size: int, name: str = "position") -> DataFrame:
    """Rows at positions ``(page - 1) * size + 1 .. page * size`` of a total order.

    A top-k with offset: each task keeps only its best ``page * size`` rows.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    skip = (page - 1) * size
    rows = df.orderBy(*order).offset(skip).limit(size)
    w = Window.orderBy(*order)
    return rows.withColumn(name, (F.row_number().over(w) + F.lit(skip)).cast("bigint"))


def first_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of a total order (a top-k: each task keeps only ``n``)."""
    return df.orderBy(*order).limit(n)


def hash_partition(df: DataFrame, n: int, *keys: str, name: str = "partition") -> DataFrame:
    """Place equal keys in one of ``n`` partitions and report the partition index."""
    return df.repartition(n, *keys).withColumn(name, F.spark_partition_id())


def range_partition(df: DataFrame, n: int, *keys: Column | str, name: str = "partition") -> DataFrame:
    """``n`` partitions holding ordered, disjoint key ranges (nulls first)."""
    return df.repartitionByRange(n, *keys).withColumn(name, F.spark_partition_id())


def rebalance(df: DataFrame, n: int, name: str = "partition") -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin), e.g. after a filter."""
    return df.repartition(n).withColumn(name, F.spark_partition_id())


def sort_partitions(df: DataFrame, order: Sequence[Column], name: str = "pos", part: str = "partition") -> DataFrame:
    """Sort inside each partition only and number rows 1..k per partition.

    No shuffle: the position comes from the in-partition index of the sorted rows.
    """
    sorted_df = df.sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    return (
        sorted_df.withColumn(part, F.spark_partition_id())
        .withColumn(name, (F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)) + 1).cast("bigint"))
        .drop("_mid")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames of one shape, matching columns by name and keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect(left: DataFrame, right: DataFrame, left_cols: Sequence[Column], right_cols: Sequence[Column],
            left_tag: str = "left", right_tag: str = "right", tag: str = "side") -> DataFrame:
    """Merge two differently shaped inputs: each side projected to one shape and tagged."""
    lhs = left.select(F.lit(left_tag).alias(tag), *left_cols)
    rhs = right.select(F.lit(right_tag).alias(tag), *right_cols)
    return lhs.unionByName(rhs)


def tag_rows(rules: Sequence[tuple[str, Column]]) -> Column:
    """An array of the names of the rules a row satisfies, in rule order (null is false)."""
    tags = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(tags, lambda t: t.isNotNull())


def select_tagged(df: DataFrame, tags_col: str, wanted: Sequence[str]) -> DataFrame:
    """Rows carrying at least one of the ``wanted`` tags."""
    return df.where(F.arrays_overlap(F.col(tags_col), F.array(*[F.lit(t) for t in wanted])))


def lookup_join(facts: DataFrame, dim: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Join facts to a dimension, broadcasting the dimension only when its size is checked."""
    return facts.join(maybe_broadcast(dim), on, how)


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, n_partitions: int, name: str) -> DataFrame:
    """For each row, the maximum of ``value_col`` over all rows strictly earlier in
    ``order_col`` (null for the first row), computed without a global window.

    Rows are range-partitioned on the order; a running maximum is taken inside each
    range, and each range's starting value comes from a tiny table of per-range maxima
    (one row per range, broadcast).  ``order_col`` must be unique.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Materialised once, so that both uses see the same range of each row.
    parted = (
        df.repartitionByRange(n_partitions, order_col).withColumn("_rng", F.spark_partition_id()).checkpoint(eager=True)
    )
    maxima = parted.groupBy("_rng").agg(F.max(value_col).alias("_mx"))
    starts = maxima.select(
        "_rng", F.max("_mx").over(Window.orderBy("_rng").rowsBetween(Window.unboundedPreceding, -1)).alias("_start")
    )
    w = Window.partitionBy("_rng").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local", F.max(value_col).over(w))
    out = local.join(F.broadcast(starts), "_rng")
    return out.withColumn(name, F.greatest(F.col("_local"), F.col("_start"))).drop("_rng", "_local", "_start")


def outer_join(left: DataFrame, right: DataFrame, on: str, how: str, fill: dict | None = None) -> DataFrame:
    """Left, right or full outer join on one key; the key comes from whichever side has
    it, and ``fill`` gives values for columns of a missing side (real nulls otherwise)."""
    if how not in ("left", "right", "full"):
        raise ValueError("how is left, right or full")
    j = left.alias("_l").join(right.alias("_r"), F.col(f"_l.{on}") == F.col(f"_r.{on}"), how)
    cols = [F.coalesce(F.col(f"_l.{on}"), F.col(f"_r.{on}")).alias(on)]
    for side, df in (("_l", left), ("_r", right)):
        for c in df.columns:
            if c == on:
                continue
            v = F.col(f"{side}.{c}")
            if fill and c in fill:
                v = F.coalesce(v, F.lit(fill[c]))
            cols.append(v.alias(c))
    return j.select(*cols)


def tagged_join(lines: DataFrame, is_right: Column, left_key: Column, right_key: Column,
                line_col: str = "line") -> DataFrame:
    """Join two record kinds mixed in one input: rows where ``is_right`` holds form the
    right side, the rest the left side; both keyed by their own expression.  A full
    outer join keeps unmatched records of either kind."""
    tagged = lines.select(F.coalesce(is_right, F.lit(False)).alias("_right"), F.col(line_col).alias("_line"),
                          F.when(is_right, right_key).otherwise(left_key).alias("key"))
    lhs = tagged.where(~F.col("_right")).select("key", F.col("_line").alias("left_line"))
    rhs = tagged.where(F.col("_right")).select("key", F.col("_line").alias("right_line"))
    return outer_join(lhs, rhs, "key", "full")


def run_sql(spark, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL in which ``{name}`` refers to the DataFrame passed as ``name``.

    The frames are bound to the statement only, so nothing is registered in the
    session catalog and concurrent jobs cannot clash on view names.
    """
    return spark.sql(query, **views)
