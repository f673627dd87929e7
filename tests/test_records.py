"""Landed-record jobs against their SQL statements and hand-built lines."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, tables_dir
from tessera.functions.text import split_fields
from tessera.operators import records as R
from tessera.plans import records as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.flow_totals, P.FLOW_TOTALS_SQL),
        (P.flow_totals_sorted, P.FLOW_TOTALS_SORTED_SQL),
        (P.flow_site_usage, P.FLOW_SITE_USAGE_SQL),
        (P.video_top_by_category, P.VIDEO_TOP_BY_CATEGORY_SQL),
        (P.flow_by_phone_prefix, P.FLOW_BY_PHONE_PREFIX_SQL),
        (P.video_clean, P.VIDEO_CLEAN_SQL),
        (P.extract_six_fields, P.EXTRACT_SIX_FIELDS_SQL),
        (P.review_routing, P.REVIEW_ROUTING_SQL),
        (P.key_value_counts, P.KEY_VALUE_COUNTS_SQL),
        (P.command_keyword_filter, P.COMMAND_KEYWORD_FILTER_SQL),
        (P.friend_inversion, P.FRIEND_INVERSION_SQL),
        (P.common_friends, P.COMMON_FRIENDS_SQL),
        (P.line_chunks, P.LINE_CHUNKS_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_split_fields_like_line_tools(spark):
    rows = [("",), ("\t\t",), ("a\t\tb\t\t",), ("\ta",), (None,)]
    df = spark.createDataFrame(rows, "line string")
    got = [r[0] for r in df.select(split_fields("line", "\t")).collect()]
    assert got == [[""], [], ["a", "", "b"], ["", "a"], None]


def test_ratings_json(spark):
    # Made-up rating lines, including broken ones.
    rows = [
        ("p", 1, '{"movie":"1","rate":5,"timeStamp":"9","uid":"2"}'),
        ("p", 2, '  {"movie":"1", "extra": 3}  '),
        ("p", 3, '{"movie":"1","rate"'),
        ("p", 4, "null"),
        ("p", 5, '{"Movie":"x","uid":null}'),
        ("p", 6, '{"rate": 4.50, "movie": 12, "timeStamp": 1e3, "uid": "7"}'),
        ("p", 7, '{"movie":"a"} trailing'),
        ("p", 8, '{"uid":{"rate":1.50},"rate":"x"}'),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    got = {r["line_no"]: tuple(r)[2:] for r in R.parse_ratings(df).collect()}
    assert got[1] == ("1", "5", "9", "2")
    assert got[2] == ("1", None, None, None)
    assert got[3] == (None, None, None, None)
    assert got[4] == (None, None, None, None)
    assert got[5] == (None, None, None, None)
    assert got[6] == ("12", "4.50", "1e3", "7")
    assert got[7] == (None, None, None, None)
    assert got[8][1] == "x"


def test_flow_counter_limits(spark):
    base = ["0", "p1", "m", "ip", "h", "s"]
    rows = [
        ("f", 1, "\t".join(base + ["1", "2", "3", "4", "200"])),
        ("f", 2, "\t".join(base + ["2147483647", "0", "0", "0"])),
        ("f", 3, "\t".join(base + ["2147483648", "0", "0", "0"])),
        ("f", 4, "\t".join(base + ["12a", "0", "0", "0"])),
        ("f", 5, "\t".join(base + ["", "0", "0", "0"])),
        ("f", 6, "\t".join(base + ["00000000000001", "0", "0", "0"])),
    ]
    df = spark.createDataFrame(rows, "path string, line_no long, line string")
    rec = R.flow_records(df)
    assert sorted(r["line_no"] for r in rec.where("usable").collect()) == [1, 2, 6]
    tot = R.flow_totals(rec).collect()[0]
    assert tot["up_flow"] == 1 + 2147483647 + 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ratings_match_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(P.rating_json_parse(spark, d), duck(d), P.RATING_JSON_PARSE_SQL)


def test_flow_totals_are_stored_in_rank_order(spark):
    out = P.flow_totals_sorted(spark, tables_dir("sf0.001"))
    ranks = []
    for file in sorted(out.inputFiles(), key=lambda f: f.rsplit("/", 1)[-1]):
        ranks += [r["rank"] for r in spark.read.parquet(file).collect()]
    assert len(ranks) > 1 and ranks == list(range(1, len(ranks) + 1))


def test_common_friends_meet_in_blocks(spark):
    # one friend named by everybody, others by some; blocks hold about four users
    edges = [(f"u{i:02}", "all") for i in range(30)] + [(f"u{i:02}", f"f{i % 7}") for i in range(30)] + [("u01", "all"), ("u05", "alone")]
    named = {}
    for user, friend in edges:
        named.setdefault(user, set()).add(friend)
    want = {(a, b): sorted(named[a] & named[b]) for a in named for b in named if a < b and named[a] & named[b]}
    df = spark.createDataFrame(edges, "user string, friend string")
    for size in (4, 1000):
        got = R.common_friends(df, size).collect()
        assert len(got) == len(want) and {(r["user_a"], r["user_b"]): r["friends"] for r in got} == want
