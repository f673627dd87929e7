"""Versioned wide-column tables kept as a mutation log of cells.

A log row is ``(row_key, family, qualifier, ts, seq, op, value)``: ``put`` writes a
version at ``ts``; ``delete_row`` and ``delete_column`` hide every version at or
below their ``ts``; ``delete_latest`` hides the newest version visible when it was
written.  ``seq`` orders writes.  Reads resolve deletes and versions first, then
filter, so every query works on the same current state.  Mutations produce new
snapshots; nothing overwrites the log being read.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "ts", "value"]


def _join_cells(left: DataFrame, right: DataFrame, how: str, keys: Sequence[str] = CELL) -> DataFrame:
    """Join on cell keys treating null family or qualifier as a value (null-safe)."""
    r = right.select(*[F.col(k).alias(f"_j_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_j_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"_j_{k}" for k in keys])


def dedupe_log(log: DataFrame) -> DataFrame:
    """Writes sent twice share ``seq``; keep one."""
    return log.dropDuplicates(["seq"])


def put_versions(log: DataFrame) -> DataFrame:
    """One version per (cell, ts): the value of the highest-seq put, and the seq of the
    first put that created it."""
    puts = log.where(F.col("op") == "put")
    return puts.groupBy(*CELL, "ts").agg(
        F.max_by("value", "seq").alias("value"),
        F.min("seq").alias("first_seq"),
    )


_LATEST_SCHEMA = "row_key string, family string, qualifier string, ts long"


def _latest_targets(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one cell's events in write order and return the versions that its
    ``delete_latest`` writes hide.

    Events: ``v`` a version appears (its first put), ``m`` a row or column delete
    masks versions at or below its ts from then on, ``l`` hides the newest version
    that exists, is not masked and is not hidden yet.
    """
    pdf = pdf.sort_values(["seq", "kind"], kind="mergesort")
    newest: list[int] = []  # heap of negated times of the versions not hidden yet
    hidden: list[int] = []
    mask = None
    for kind, ts in zip(pdf["kind"], pdf["ts"]):
        if kind == "v":
            heapq.heappush(newest, -int(ts))
        elif kind == "m":
            mask = int(ts) if mask is None else max(mask, int(ts))
        elif newest and (mask is None or -newest[0] > mask):
            hidden.append(-heapq.heappop(newest))
    key = pdf.iloc[0]
    n = len(hidden)
    return pd.DataFrame(
        {
            "row_key": pd.Series([key["row_key"]] * n, dtype=object),
            "family": pd.Series([key["family"]] * n, dtype=object),
            "qualifier": pd.Series([key["qualifier"]] * n, dtype=object),
            "ts": pd.Series(sorted(hidden), dtype="int64"),
        }
    )


def delete_latest_targets(log: DataFrame, versions: DataFrame) -> DataFrame:
    """(cell, ts) of the versions hidden by ``delete_latest`` writes.

    Only cells that received such a write take part; their inputs are their distinct
    versions and the deletes that touch them, not their raw values.
    """
    dl = log.where(F.col("op") == "delete_latest").select(*CELL, "seq").dropDuplicates(["seq"])
    cells = dl.select(*CELL).distinct()
    v = _join_cells(versions, cells, "left_semi").select(*CELL, F.lit("v").alias("kind"), "ts", F.col("first_seq").alias("seq"))
    c = _join_cells(log.where(F.col("op") == "delete_column"), cells, "left_semi").select(
        *CELL, F.lit("m").alias("kind"), "ts", "seq"
    )
    r = (
        log.where(F.col("op") == "delete_row")
        .select("row_key", "ts", "seq")
        .join(cells, "row_key")
        .select(*CELL, F.lit("m").alias("kind"), "ts", "seq")
    )
    lat = dl.select(*CELL, F.lit("l").alias("kind"), F.lit(None).cast("long").alias("ts"), "seq")
    events = v.unionByName(c).unionByName(r).unionByName(lat)
    return events.groupBy(*CELL).applyInPandas(_latest_targets, _LATEST_SCHEMA)


def visible_versions(log: DataFrame) -> DataFrame:
    """Every version still visible after all deletes: (cell, ts, value).

    Writes sent twice are exact copies, and copies change none of the aggregates
    below (latest value, first seq, largest delete ts), so the log is not
    deduplicated as a whole; only the ordered delete-newest fold dedupes its input.
    """
    vers = put_versions(log)
    row_del = log.where(F.col("op") == "delete_row").groupBy("row_key").agg(F.max("ts").alias("_row_del"))
    col_del = log.where(F.col("op") == "delete_column").groupBy(*CELL).agg(F.max("ts").alias("_col_del"))
    v = _join_cells(vers.join(row_del, "row_key", "left"), col_del, "left")
    masked = (F.col("ts") <= F.col("_row_del")) | (F.col("ts") <= F.col("_col_del"))
    v = v.where(~F.coalesce(masked, F.lit(False))).drop("_row_del", "_col_del")
    hidden = delete_latest_targets(log, vers)
    return _join_cells(v, hidden, "left_anti", [*CELL, "ts"]).select(*CELL, "ts", "value")


def current_cells(log: DataFrame) -> DataFrame:
    """The newest visible version of every cell."""
    vis = visible_versions(log)
    newest = vis.groupBy(*CELL).agg(F.max_by(F.struct("ts", "value"), "ts").alias("c"))
    return newest.select(*CELL, "c.ts", "c.value")


def versions_with_retention(log: DataFrame, max_versions: int = 5, min_versions: int = 3,
                            ttl_ms: int = 30_000, as_of: int | Column | None = None) -> DataFrame:
    """Visible versions kept under retention: at most ``max_versions``, expired after
    ``ttl_ms`` before ``as_of``, but always the newest ``min_versions``."""
    vis = visible_versions(log)
    w = Window.partitionBy(*CELL).orderBy(F.col("ts").desc())
    numbered = vis.withColumn("version", F.row_number().over(w).cast("int"))
    if as_of is None:
        as_of = log.agg(F.max("ts").alias("m")).first()["m"]
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    keep = (F.col("version") <= max_versions) & (
        (F.col("version") <= min_versions) | (F.col("ts") >= as_of_col - F.lit(ttl_ms))
    )
    return numbered.where(keep).select(*CELL, "version", "ts", "value")


def column_name(family: Column, qualifier: Column) -> Column:
    """``family:qualifier`` of a cell."""
    return F.concat_ws(":", family, qualifier)


def rows_passing(cells: DataFrame, row_condition: Column) -> DataFrame:
    """All cells of the rows for which ``row_condition`` (an aggregate over a row's
    cells) is true."""
    passing = cells.groupBy("row_key").agg(row_condition.alias("_ok")).where("_ok").select("row_key")
    return cells.join(passing, "row_key", "left_semi")


def get_rows(cells: DataFrame, keys: Sequence[str] | DataFrame, families: Sequence[str] = (), columns: Sequence[str] = ()) -> DataFrame:
    """Cells of the given row keys, limited to whole families plus named columns."""
    if not isinstance(keys, DataFrame):
        keys = cells.sparkSession.createDataFrame([(k,) for k in keys], "row_key string")
    picked = cells.join(F.broadcast(keys.select("row_key").distinct()), "row_key", "left_semi")
    cond = F.col("family").isin(list(families)) | column_name(F.col("family"), F.col("qualifier")).isin(list(columns))
    return picked.where(cond)


def scan_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Cells with ``start <= row_key < stop`` (code-point order; the filter reaches the scan)."""
    return cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop))


def row_key_condition(op: str, operand: str) -> Column:
    """The row-key test for ``op`` (``<``, ``<=``, ``=``, ``>=``, ``>`` or ``prefix``) against ``operand``."""
    k = F.col("row_key")
    return {
        "<": k < operand,
        "<=": k <= operand,
        "=": k == operand,
        ">=": k >= operand,
        ">": k > operand,
        "prefix": k.startswith(operand),
    }[op]


def substring_filter(cells: DataFrame, part: str, substring: str) -> DataFrame:
    """Cells whose family, qualifier or value contains ``substring``, ignoring case."""
    return cells.where(F.lower(F.col(part)).contains(substring.lower()))


def column_value_filter(cells: DataFrame, column: str, value: str, keep_missing: bool = True) -> DataFrame:
    """Whole rows whose current ``column`` equals ``value``; rows lacking it pass when
    ``keep_missing``."""
    fam, qual = column.split(":", 1)
    is_col = (F.col("family") == fam) & (F.col("qualifier") == qual)
    has = F.max(is_col.cast("int")) == 1
    match = F.max((is_col & (F.col("value") == value)).cast("int")) == 1
    cond = match | (~has if keep_missing else F.lit(False))
    return rows_passing(cells, cond)


def copy_columns(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Current cells of the named columns, with their timestamps."""
    return cells.where(column_name(F.col("family"), F.col("qualifier")).isin(list(columns)))


def page_rows(cells: DataFrame, page: int, size: int) -> DataFrame:
    """Cells of the rows on one page of the sorted distinct row keys."""
    keys = cells.select("row_key").distinct().orderBy("row_key").offset((page - 1) * size).limit(size)
    return cells.join(F.broadcast(keys), "row_key", "left_semi")


def to_rows(cells: DataFrame, typed: dict[str, tuple[str, str]], joined_family: str | None = None) -> DataFrame:
    """Reassemble rows: ``typed`` maps output column to (family:qualifier, type);
    ``joined_family`` adds that family's values comma-joined in qualifier order."""
    col = column_name(F.col("family"), F.col("qualifier"))
    aggs = []
    for out, (name, typ) in typed.items():
        v = F.max(F.when(col == name, F.col("value")))
        aggs.append((v if typ == "string" else v.try_cast(typ)).alias(out))
    if joined_family:
        parts = F.array_sort(F.collect_list(F.when(F.col("family") == joined_family, F.struct("qualifier", "value"))))
        aggs.append(parts.alias("_parts"))
    out = cells.groupBy("row_key").agg(*aggs)
    if joined_family:
        joined = F.when(F.size("_parts") > 0, F.array_join(F.transform("_parts", lambda s: s["value"]), ","))
        out = out.withColumn(f"{joined_family}_joined", joined).drop("_parts")
    return out


def to_cells(df: DataFrame, row_key: Column, families: dict[str, dict[str, Column]], ts: Column) -> DataFrame:
    """Flat records as cells, one per non-null value."""
    entries = []
    for fam, cols in families.items():
        for qual, c in cols.items():
            entries.append(F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"), c.cast("string").alias("value")))
    exploded = df.select(row_key.alias("row_key"), ts.alias("ts"), F.explode(F.array(*entries)).alias("c"))
    return exploded.where(F.col("c.value").isNotNull()).select("row_key", "c.family", "c.qualifier", "ts", "c.value")


def bulk_load(cells: DataFrame, path: str, n: int) -> None:
    """Key-sorted, range-split files: at most ``n`` files of disjoint row-key ranges."""
    (
        cells.repartitionByRange(n, "row_key")
        .sortWithinPartitions(*CELL)
        .write.mode("errorifexists")
        .parquet(path)
    )


def mirror_writes(log: DataFrame, column: str, path: str) -> None:
    """Write the log (``path/target=main``) and a mirror of every put to ``column``
    (``path/target=mirror``) in one pass over the input."""
    fam, qual = column.split(":", 1)
    mirrored = (F.col("op") == "put") & (F.col("family") == fam) & (F.col("qualifier") == qual)
    targets = F.when(F.coalesce(mirrored, F.lit(False)), F.array(F.lit("main"), F.lit("mirror"))).otherwise(
        F.array(F.lit("main"))
    )
    routed = dedupe_log(log).withColumn("target", F.explode(targets))
    routed.write.mode("errorifexists").partitionBy("target").parquet(path)
