"""Web-log jobs against their SQL statements and against small hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, tables_dir
from tessera.operators import weblog as W
from tessera.plans import weblog as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.access_log_parse, P.ACCESS_LOG_PARSE_SQL),
        (P.visitor_sessions, P.VISITOR_SESSIONS_SQL),
        (P.access_peak_rates, P.ACCESS_PEAK_RATES_SQL),
        (P.access_log_rejects, P.ACCESS_LOG_REJECTS_SQL),
        (P.access_log_daily_report, P.ACCESS_LOG_DAILY_REPORT_SQL),
        (P.access_top_referrers, P.ACCESS_TOP_REFERRERS_SQL),
        (P.ip_location_visits, P.IP_LOCATION_VISITS_SQL),
        (P.province_daily_views, P.PROVINCE_DAILY_VIEWS_SQL),
        (P.access_log_partitioned_write, P.ACCESS_LOG_PARTITIONED_WRITE_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_approx_visitors_within_bound(spark):
    d = tables_dir("odd")
    est = {r["day"]: r for r in P.approx_daily_unique_visitors(spark, d).collect()}
    exact = P._parsed(spark, d).groupBy(W.utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv")
    )
    for r in exact.collect():
        assert est[r["day"]]["pv"] == r["pv"]
        assert abs(est[r["day"]]["uv_estimate"] - r["uv"]) <= 0.05 * r["uv"]


def test_parse_edge_lines(spark):
    # Made-up log lines for the test, including invalid ones.
    lines = [
        ("s", "f", 1, '1.2.3.4 - - [01/Mar/2024:08:00:00 +0800] "GET /a HTTP/1.1" 200 10 "-" "ua x  "'),
        ("s", "f", 2, '1.2.3.4 - - [01/Mar/2024:08:00:00 +0800] "GET /a HTTP/1.1" 304 - "-" "ua"'),
        ("s", "f", 3, ""),
        ("s", "f", 4, 'x y z [01/Mar/2024:00:00:00 +0000] "get /b HTTP/1.0" 404 0 "r" ""'),
    ]
    df = spark.createDataFrame(lines, "server string, log_file string, line_no long, line string")
    rows = {r["line_no"]: r for r in W.parse_access_log(df).collect()}
    assert set(rows) == {1, 4}
    assert rows[1]["browser"] == '"ua x  "'
    assert rows[1]["event_time"].isoformat().startswith("2024-03-01T00:00")
    assert rows[4]["method"] == "get"
    assert W.access_log_rejects(df).count() == 2


def test_range_lookup_edges(spark):
    ranges = spark.createDataFrame(
        [(0, 10, "a"), (65530, 65545, "b"), (200000, 300000, "c")], "range_start long, range_end long, tag string"
    )
    pts = spark.createDataFrame([(0,), (10,), (11,), (65536,), (65545,), (250000,), (None,)], "p long")
    got = {r["p"]: r["tag"] for r in W.locate_ranges(pts, "p", ranges).collect()}
    assert got == {0: "a", 10: "a", 11: None, 65536: "b", 65545: "b", 250000: "c", None: None}


def test_pattern_splits_each_line_once(spark):
    """Every field is taken from one split of the line, not from a regex pass of its own."""
    lines = spark.createDataFrame([("s", "f", 1, "x")], "server string, log_file string, line_no long, line string")
    plan = W.parse_access_log(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1


def test_visits_take_one_shuffle_to_drop_copies_and_one_to_join(spark, tmp_path):
    # Made-up log lines for the test: a copy, a line logged again, a tie between servers, an unreadable time and no request.
    line = '{} - - [{}:00 +0000] "GET /{} HTTP/1.1" 200 {} "-" "x"'
    rows = [
        ("s2", 1, line.format("1.1.1.1", "01/Mar/2024:08:50", "b", 10)),
        ("s2", 1, line.format("1.1.1.1", "01/Mar/2024:08:50", "b", 10)),
        ("s2", 2, line.format("1.1.1.1", "01/Mar/2024:08:50", "b", 10)),
        ("s1", 9, line.format("1.1.1.1", "01/Mar/2024:08:50", "a", 1)),
        ("s1", 3, line.format("1.1.1.1", "01/Mar/2024:09:20", "c", 100)),
        ("s1", 4, line.format("1.1.1.1", "01/Mar/2024:09:51", "d", 5)),
        ("s1", 5, line.format("1.1.1.1", "31/Feb/2024:09:51", "e", 7)),
        ("s1", 6, line.format("2.2.2.2", "01/Foo/2024:09:51", "e", 7)),
        ("s1", 7, ""),
    ]
    lines = spark.createDataFrame([(s, "f", n, x) for s, n, x in rows], "server string, log_file string, line_no long, line string")
    lines.write.parquet(str(tmp_path / "access_lines.parquet"))
    visits = P.visitor_sessions(spark, str(tmp_path))
    got = visits.select("ip", F.date_format("session_start", "HH:mm"), F.date_format("session_end", "HH:mm"), "requests", "bytes", "entry_page")
    assert sorted(map(tuple, got.collect())) == [("1.1.1.1", "08:50", "09:20", 4, 121, "/a"), ("1.1.1.1", "09:51", "09:51", 1, 5, "/d")]
    plan = visits._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2 and plan.count("- Sort [") == 4
