"""Visits and peak rates against step-by-step versions, for any length of the stretches of time."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import visits


@pytest.fixture(scope="module")
def requests():
    rng = random.Random(5)
    # "a" comes most of the time, "b" now and then, with repeated seconds and a null time
    times = {"a": [rng.randrange(0, 900) for _ in range(250)], "b": [rng.randrange(0, 4000) for _ in range(40)] + [7, 7, 37], "c": [50]}
    rows = [(who, t, i) for who, ts in times.items() for i, t in enumerate(ts)]
    return times, rows + [("a", None, 999), ("d", None, 0)]


def _frame(spark, rows):
    return spark.createDataFrame(rows, "who string, s long, id long").withColumn("at", F.timestamp_seconds("s"))


@pytest.mark.parametrize("stretch", [10, 61, 5000])
def test_sessions(spark, requests, stretch):
    times, rows = requests
    want = []
    for who, ts in times.items():
        ordered = sorted((t, i) for i, t in enumerate(ts))
        for k, (t, i) in enumerate(ordered):
            if k == 0 or t - ordered[k - 1][0] > 30:
                want.append([who, t, t, 0, 0, i])
            want[-1][2], want[-1][3], want[-1][4] = t, want[-1][3] + 1, want[-1][4] + i
    found = visits.sessions(_frame(spark, rows), "who", "at", 30, {"n": F.lit(1), "ids": F.col("id")}, F.col("id"), ["id"], stretch)
    got = found.select("who", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n", "ids", "entry").collect()
    assert sorted(map(list, got)) == sorted(want)


@pytest.mark.parametrize("seconds", [1, 20, 700])
def test_peak_rates(spark, requests, seconds):
    times, rows = requests
    want = []
    for who, ts in times.items():
        spans = [(-sum(t <= u < t + seconds for u in ts), t) for t in ts]
        most, start = min(spans)
        want.append((who, len(ts), -most, start))
    got = visits.peak_rates(_frame(spark, rows), "who", "at", seconds)
    assert sorted(map(tuple, got.withColumn("peak_start", F.unix_seconds("peak_start")).collect())) == want
