"""Keyed state on streams: per-key running folds released in event-time order.

Rows of a key reach a stateful operator in arrival order and in several chunks.
The processor here buffers each key's rows in its state and releases them in
``(event time, tie-break)`` order once the watermark has passed them, folding a
running value as it goes.  The output therefore equals the batch definition (which
orders by event time) for every row no later than the watermark delay; rows later
than that are dropped by Spark before they reach the state.

Keys are dealt by hash to slices, and the state store holds one entry per slice: for
each of its keys the buffered rows not yet released plus the running accumulator, as
one JSON text.  A call into Python has a fixed cost far above that of a row, so it
serves all keys of a slice at once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FOLDS = ("sum", "avg", "concat")

# How many slices the keys are dealt to.  A checkpoint is bound to this number.
SLICES = 1024


def _values(column: pd.Series) -> list:
    """The values of a column as plain Python values, with None for null."""
    return [None if v is None or v != v else v for v in column.tolist()]


def _nulls_first(row: list) -> list[tuple]:
    """Sort key of a row: column by column, with null before any value."""
    return [(v is not None, 0 if v is None else v) for v in row]


def _release_by_slices(stream: DataFrame, key: str, time_col: str, columns: Sequence[str], delay: str, start: object,
                       release: Callable, out: dict[str, tuple[str, str]]) -> DataFrame:
    """Buffer each key's rows (``time_col`` and ``columns``) and release them in the
    order of these columns once the watermark has passed them.

    ``release(acc, ready, keep, watermark)`` gets a key's accumulator (``start`` at
    first), its released rows and those still buffered.  It returns the new accumulator,
    the rows to keep, the output rows and the time of the key's next timer, if any.
    ``out`` names the output columns after the key with their Spark and pandas types.
    """

    def process(_, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        entries = {k: (buffer, acc) for k, buffer, acc in json.loads(state.get[0])} if state.exists else {}
        if not state.hasTimedOut:
            for chunk in chunks:
                for k, *row in zip(*(_values(chunk[c]) for c in (key, time_col, *columns))):
                    if k not in entries:
                        entries[k] = ([], start)
                    entries[k][0].append(row)
        watermark = state.getCurrentWatermarkMs()
        kept, timers, keys, rows = [], [], [], []
        for k, (buffer, acc) in entries.items():
            buffer.sort(key=_nulls_first)
            ready = [r for r in buffer if r[0] <= watermark]
            keep = [r for r in buffer if r[0] > watermark]
            acc, keep, emitted, timer = release(acc, ready, keep, watermark)
            kept.append((k, keep, acc))
            if keep:
                timers.append(keep[0][0] + 1)
            if timer is not None:
                timers.append(timer)
            keys.extend([k] * len(emitted))
            rows.extend(emitted)
        state.update((json.dumps(kept),))
        if timers:
            state.setTimeoutTimestamp(min(timers))
        if rows:
            values = {c: pd.Series(v, dtype=kind) for (c, (_, kind)), v in zip(out.items(), zip(*rows))}
            yield pd.DataFrame({key: pd.Series(keys, dtype=object), **values})

    rows = stream.select(F.pmod(F.xxhash64(key), F.lit(SLICES)).alias("_slice"), key, time_col, *columns,
                         F.timestamp_millis(time_col).alias("_event_time"))
    return rows.withWatermark("_event_time", delay).groupBy("_slice").applyInPandasWithState(
        process,
        ", ".join([f"{key} string", *(f"{c} {kind}" for c, (kind, _) in out.items())]),
        "keys string",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def _python_double_text(x: float) -> str:
    """Plain decimal text of a double with a fractional part (``20.0``, ``13.97``),
    the same text as ``tessera.functions.text.double_text`` gives in Spark."""
    text = repr(float(x))
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text if "." in text else text + ".0"


def _step(kind: str, acc: dict, value: float) -> tuple[dict, object]:
    n = acc.get("n", 0) + 1
    total = acc.get("sum", 0.0) + value
    out: object
    if kind == "sum":
        out = total
    elif kind == "avg":
        out = total / n
    else:
        hist = acc.get("hist", "") + ("and" if n > 1 else "") + _python_double_text(value)
        acc = {**acc, "hist": hist}
        out = "Contains" + hist
    return {**acc, "n": n, "sum": total}, out


def _fold_release(kind: str, min_count: int) -> Callable:
    def release(acc, ready, keep, watermark):
        rows = []
        for _, i, v in ready:
            acc, out = _step(kind, acc, math.nan if v is None else v)
            if acc["n"] >= min_count:
                rows.append((i, out))
        return acc, keep, rows, None

    return release


def ordered_running(stream: DataFrame, kind: str, key: str, time_col: str, tie_col: str, value_col: str,
                    delay: str, min_count: int = 1) -> DataFrame:
    """Running ``sum``, ``avg`` or history text (``concat``) of ``value_col`` per key,
    one output row per input row, in ``(time_col, tie_col)`` order.

    ``time_col`` is epoch milliseconds; ``delay`` is the watermark delay (a duration
    text such as ``"1 hour"``) that bounds both lateness and buffered state.
    """
    if kind not in FOLDS:
        raise ValueError(f"kind is one of {FOLDS}")
    value = ("string", "object") if kind == "concat" else ("double", "float64")
    rows = stream.withColumn(value_col, F.col(value_col).cast("double"))
    return _release_by_slices(rows, key, time_col, [tie_col, value_col], delay, {}, _fold_release(kind, min_count),
                              {tie_col: ("long", "int64"), "value": value})


def _session_release(idle_ms: int) -> Callable:
    def release(acc, ready, keep, watermark):
        acc, rows = dict(acc), []
        for t, i, seed in ready:
            last = acc.get("last")
            if last is None or t - last > idle_ms:
                acc["sessions"] = acc.get("sessions", 0) + 1
                acc["n"] = 1 + (seed if acc["sessions"] == 1 else 0)
            else:
                acc["n"] += 1
            acc["last"] = t
            rows.append((i, t, acc["n"]))
        last = acc.get("last")
        if not keep and last is not None and watermark > last + idle_ms:
            # idle: forget the count, keep only how many sessions the key had
            acc = {"sessions": acc.get("sessions", 0)}
        timer = acc["last"] + idle_ms + 1 if not keep and "last" in acc else None
        return acc, keep, rows, timer

    return release


def expiring_sessions(stream: DataFrame, seed: DataFrame, key: str, time_col: str, tie_col: str, idle_ms: int,
                      delay: str) -> DataFrame:
    """Running count per key that restarts after ``idle_ms`` without events (in event
    time), seeded from ``seed(key, count)`` for the key's first session only.

    One output row per event: the key's ``count`` and ``last_ms`` after it.  The live
    snapshot at any point is the latest row per key whose ``last_ms`` is within
    ``idle_ms`` of the newest event.  An idle key's state shrinks to its session count.
    """
    seeded = stream.join(F.broadcast(seed.select(key, F.col("count").alias("_seed"))), key, "left").select(
        key, time_col, tie_col, F.coalesce(F.col("_seed"), F.lit(0)).cast("long").alias("_seed")
    )
    return _release_by_slices(seeded, key, time_col, [tie_col, "_seed"], delay, {}, _session_release(idle_ms),
                              {tie_col: ("long", "int64"), "last_ms": ("long", "int64"), "count": ("long", "int64")})


def live_snapshot(updates: DataFrame, key: str, tie_col: str, idle_ms: int) -> DataFrame:
    """Keys still live at the newest event: each key's latest count if its last event
    is within ``idle_ms`` of the newest one."""
    end = updates.agg(F.max("last_ms").alias("m")).first()["m"]
    latest = updates.groupBy(key).agg(F.max_by(F.struct("last_ms", "count"), F.struct("last_ms", tie_col)).alias("_r"))
    live = latest.where(F.col("_r.last_ms") >= F.lit(end) - F.lit(idle_ms))
    return live.select(key, F.col("_r.count").cast("bigint").alias("count"))


_WINDOW_AGGS = ("max", "avg", "ids")


def _count_window_release(n: int, agg: str) -> Callable:
    def release(acc, ready, keep, watermark):
        window, members, rows = acc["window"], list(acc["open"]), []
        for _, i, v in ready:
            members.append([i, math.nan if v is None else v])
            if len(members) == n:
                vals = [x[1] for x in members]
                if agg == "max":
                    out = max(vals)
                elif agg == "avg":
                    out = sum(vals) / n
                else:
                    out = json.dumps([x[0] for x in members])
                rows.append((window, out))
                window, members = window + 1, []
        return {"window": window, "open": members}, keep, rows, None

    return release


def ordered_count_windows(stream: DataFrame, key: str, time_col: str, tie_col: str, value_col: str, n: int,
                          agg: str, delay: str) -> DataFrame:
    """Tumbling windows of ``n`` consecutive rows per key in ``(time_col, tie_col)`` order,
    emitted once full: ``max`` or ``avg`` of ``value_col``, or ``ids`` (the tie-break
    values in order, as a JSON list).  Only the open window and unreleased rows are
    kept in state; an incomplete tail emits nothing."""
    if agg not in _WINDOW_AGGS:
        raise ValueError(f"agg is one of {_WINDOW_AGGS}")
    value = ("string", "object") if agg == "ids" else ("double", "float64")
    rows = stream.withColumn(value_col, F.col(value_col).cast("double"))
    return _release_by_slices(rows, key, time_col, [tie_col, value_col], delay, {"window": 0, "open": []},
                              _count_window_release(n, agg), {"window_no": ("long", "int64"), "value": value})


def _timeout_release(within_ms: int, start_status: int, end_status: int) -> Callable:
    def release(acc, ready, keep, watermark):
        rows = []
        for t, s, p in ready:
            if acc.get("done"):
                break
            if "created" not in acc:
                if s == start_status:
                    acc = {"created": t, "price": p}
            elif s == end_status and acc["created"] <= t < acc["created"] + within_ms:
                rows.append(("paid", acc["created"], t, acc["price"]))
                acc = {"done": True}
        if "created" in acc and watermark >= acc["created"] + within_ms:
            rows.append(("timeout", acc["created"], None, acc["price"]))
            acc = {"done": True}
        timer = acc["created"] + within_ms if "created" in acc else None
        return acc, [] if acc.get("done") else keep, rows, timer

    return release


def follow_up_timeouts(stream: DataFrame, key: str, time_col: str, status_col: str, price_col: str,
                       within_ms: int, delay: str, start_status: int = 1, end_status: int = 2) -> DataFrame:
    """Per key: the first start event opens a window of ``within_ms``; the first end event
    inside it emits ``paid``, and the watermark passing the window's end without one
    emits ``timeout`` (an event-time timer).  Events are taken in event-time order, so
    late arrivals within the watermark delay are placed correctly; a decided key keeps
    only a done flag."""
    return _release_by_slices(
        stream, key, time_col, [status_col, price_col], delay, {},
        _timeout_release(within_ms, start_status, end_status),
        {"outcome": ("string", "object"), "create_ms": ("long", "int64"), "pay_ms": ("long", "Int64"),
         "price": ("double", "float64")},
    )


def _pairing_release(waiting, ready, keep, watermark):
    rows = []
    for _, side, *_, payload in ready:
        if waiting is not None and waiting[0] != side:
            rows.append((waiting[1], payload) if waiting[0] == 0 else (payload, waiting[1]))
            waiting = None
        else:
            waiting = [side, payload]
    return waiting, keep, rows, None


def pair_streams(stream: DataFrame, key: str, time_col: str, side_col: str, tie_cols: Sequence[str],
                 payload_cols: Sequence[str], delay: str) -> DataFrame:
    """One-to-one pairing of two interleaved sides (``side_col`` 0 and 1) per key, in
    ``(time_col, side, tie_cols)`` order: an arrival pairs with the other side's waiting
    record, clearing it, or waits, replacing its own side's.  At most one waiting record
    is kept per key.  Each pair is emitted as JSON texts ``left`` and ``right`` of the
    ``payload_cols``; read them back with ``from_json``."""
    rows = stream.withColumn("_payload", F.to_json(F.struct(*payload_cols)))
    return _release_by_slices(rows, key, time_col, [side_col, *tie_cols, "_payload"], delay, None, _pairing_release,
                              {"left": ("string", "object"), "right": ("string", "object")})


def _lag_release(k: int) -> Callable:
    def release(recent, ready, keep, watermark):
        rows = []
        for t, i, p in ready:
            rows.append((i, t, "[" + ",".join(recent) + "]"))
            recent = (recent + [p])[-k:]
        return recent, keep, rows, None

    return release


def ordered_lags(stream: DataFrame, key: str, time_col: str, tie_col: str, payload_cols: Sequence[str], k: int,
                 delay: str) -> DataFrame:
    """Every row of a key with up to ``k`` previous rows of the same key (oldest first),
    in ``(time_col, tie_col)`` order, as ``previous``: a JSON array of the
    ``payload_cols`` structs.  Only the last ``k`` released rows stay in state."""
    rows = stream.withColumn("_payload", F.to_json(F.struct(*payload_cols)))
    return _release_by_slices(rows, key, time_col, [tie_col, "_payload"], delay, [], _lag_release(k),
                              {tie_col: ("long", "int64"), time_col: ("long", "int64"), "previous": ("string", "object")})
