"""Rows that arrive late or are written oddly, with results worked out by hand.

All input rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import tables_dir
from tessera.operators.records import parse_ratings
from tessera.plans import streams as P
from tessera.streaming.core import stream_parquet, total_per_key

LINE = '10.0.0.1 - - [{day}/Mar/2024:08:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "x"'


def land(spark, folder, k, rows, schema):
    """One arrival as its own file, so each is a micro-batch of its own."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/arrival={k}")


def arrivals(spark, folder, schema):
    return stream_parquet(spark, folder, max_files=1).select(*[c.split()[0] for c in schema.split(", ")])


@pytest.mark.parametrize("job, table", [(P.stream_running_counts, "user_events"), (P.blacklist_word_counts, "feed_actions"), (P.stream_city_hourly_views, "access_lines")])
def test_tables_stored_as_folders(spark, tmp_path, job, table):
    source = tables_dir("sf0.001")
    for name in {table, "ip_ranges"}:
        spark.read.parquet(f"{source}/{name}.parquet").repartition(6).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = lambda folder: sorted(map(repr, job(spark, folder).collect()))
    assert rows(str(tmp_path)) == rows(source)


def test_only_one_json_object_is_a_rating(spark):
    good = '{"movie":"1","rate":"5","timeStamp":"9","uid":"7"}'
    lines = [good, " " + good + " ", "{'movie':'1'}", good + good, good + "," + good, good + " x", "null", "[1]", '{"movie":"1"', ""]
    df = spark.createDataFrame([("p", i, x) for i, x in enumerate(lines)], "path string, line_no long, line string")
    got = {r.line_no: (r.movie, r.rate, r.time_stamp, r.uid) for r in parse_ratings(df).collect()}
    assert got == {i: ("1", "5", "9", "7") if i < 2 else (None,) * 4 for i in range(len(lines))}
