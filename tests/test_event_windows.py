"""Windows with a watermark per event, against a plain walk over the events one by one."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.streaming.core import stream_parquet
from tessera.streaming.windows import EventWindows, count_windows, read_counts, read_late

SCHEMA = "id long, action string, ms long"


def _events(n: int, seed: int) -> list[tuple]:
    """Events made up for the tests: mostly in order, some seconds and some minutes late."""
    rng = random.Random(seed)
    rows, now = [], 1_000_000
    for i in range(n):
        now += rng.choice([0, 100, 900, 2_500])
        back = rng.choice([0, 0, 0, 1_000, 6_000, 11_000, 13_500, 60_000])
        rows.append((i, rng.choice(["view", "pay", None]), now - back))
    return rows


def _walk(rows, w: EventWindows):
    """Counts, late ids and every (key, start, version, events) emitted after the last event."""
    newest, on_time, emitted, versions, late = None, Counter(), {}, [], []

    def close(watermark):
        for k in [k for k in on_time if k not in emitted and k[1] + w.size <= watermark]:
            emitted[k] = 1
            versions.append((*k, 1, on_time[k]))

    for i, action, ms in rows:
        watermark = None if newest is None else newest - w.delay
        latest = ms - ms % w.slide
        starts = [s for s in range(latest, ms - w.size, -w.slide) if s + w.size > ms]
        if watermark is not None and latest + w.size + w.grace <= watermark:
            late.append(i)
        for s in starts:
            k = (action, s)
            if watermark is not None and s + w.size + w.grace <= watermark:
                continue
            on_time[k] += 1
            if watermark is not None and s + w.size <= watermark:
                emitted[k] = emitted.get(k, 0) + 1
                versions.append((*k, emitted[k], on_time[k]))
        newest = ms if newest is None else max(newest, ms)
        close(newest - w.delay)
    return on_time, late, versions


def _run(spark, rows, cuts, windows):
    base = tempfile.mkdtemp(prefix="tessera-windows-")
    src, out = os.path.join(base, "in"), os.path.join(base, "out")
    for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        part = os.path.join(base, f"part{i}")
        spark.createDataFrame(rows[a:b], SCHEMA).coalesce(1).write.parquet(part)
        os.makedirs(src, exist_ok=True)
        name = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        target = os.path.join(src, f"{i:03d}.parquet")
        os.link(os.path.join(part, name), target)
        os.utime(target, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    stream = stream_parquet(spark, src, max_files=1)
    count_windows(stream, ["action"], "ms", "id", windows, out, os.path.join(base, "checkpoint"))
    return out


@pytest.mark.parametrize("cuts", [[], [1, 2, 40], [25, 25, 50]])
@pytest.mark.parametrize("windows", [EventWindows(3_000, 3_000, 10_000, 2_000), EventWindows(10_000, 5_000, 10_000)])
def test_any_cut_gives_the_windows_of_single_events(spark, cuts, windows):
    rows = _events(80, seed=len(cuts))
    counts, late, versions = _walk(rows, windows)
    out = _run(spark, rows, cuts, windows)
    got = read_counts(spark, out, ["action"], windows)
    got = {(r[0], r[1]): r[2] for r in got.select("action", F.unix_millis("window_start"), "events").collect()}
    assert got == dict(counts)
    assert sorted(r["id"] for r in read_late(spark, out).collect()) == late
    emitted = spark.read.parquet(f"{out}/emitted").select("action", "start", "version", "events").collect()
    assert sorted(map(tuple, emitted), key=repr) == sorted(versions, key=repr)


def test_windows_are_emitted_in_the_batch_that_closes_them(spark):
    windows = EventWindows(3_000, 3_000, 10_000)
    rows = [(0, "pay", 0), (1, "pay", 12_999), (2, "pay", 13_000), (3, "pay", 1_000)]
    out = _run(spark, rows, [1, 2, 3], windows)
    emitted = spark.read.parquet(f"{out}/emitted").select("batch", "start", "events").collect()
    assert [tuple(r) for r in emitted] == [(2, 0, 1)]
    assert [r["id"] for r in read_late(spark, out).collect()] == [3]


def test_no_events(spark):
    windows = EventWindows(3_000, 3_000, 10_000, 2_000)
    out = _run(spark, [], [], windows)
    assert read_counts(spark, out, ["action"], windows).count() == 0
    assert read_late(spark, out).count() == 0
