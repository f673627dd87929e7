"""Feed jobs against SQL, and the follow replay against a step-by-step version."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck, tables_dir
from tessera.operators import social as SO
from tessera.plans import feed as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.feed_follow_graph, P.FEED_FOLLOW_GRAPH_SQL),
        (P.feed_inbox_fanout, P.FEED_INBOX_FANOUT_SQL),
        (P.feed_timeline, P.FEED_TIMELINE_SQL),
        (P.word_count, P.WORD_COUNT_SQL),
        (P.job_counters, P.JOB_COUNTERS_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def test_follow_replay(spark):
    def t(m):
        return dt.datetime(2024, 3, 1, 0, m)

    rows = [
        (1, 1, "follow", 2, None, t(1)),
        (2, 1, "follow", 2, None, t(2)),
        (3, 1, "unfollow", 2, None, t(3)),
        (4, 1, "follow", 2, None, t(5)),
        (5, 1, "follow", 2, None, t(6)),
        (6, 3, "unfollow", 4, None, t(1)),
        (7, 5, "follow", 5, None, t(1)),
        (8, 6, "follow", 7, None, t(1)),
        (9, 6, "unfollow", 7, None, t(2)),
        (9, 6, "unfollow", 7, None, t(2)),
    ]
    df = spark.createDataFrame(rows, "action_id long, uid long, action string, target_uid long, content string, ts timestamp")
    got = {(r["follower"], r["followee"]): r["since"] for r in SO.follow_edges(SO.dedupe_requests(df)).collect()}
    assert got == {(1, 2): t(5), (5, 5): t(1)}
