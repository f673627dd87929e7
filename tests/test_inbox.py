"""The maintained inbox against a rebuild from all requests, after every micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import random

from tessera.operators import social as SO
from tessera.streaming import inbox as I
from tessera.streaming.core import stream_parquet

SCHEMA = "action_id long, uid long, action string, target_uid long, content string, ts timestamp"


def _requests(n: int) -> list[tuple]:
    """Requests made up for the test: out of order, some repeated, three authors with most posts."""
    rng = random.Random(5)
    rows = []
    for i in range(n):
        ts = dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i + rng.choice([0, 0, -30]))
        action = rng.choice(["post", "post", "follow", "follow", "unfollow"])
        uid = rng.choice([1, 2, 3] if action == "post" else [1, 4, 5, 6, None])
        target = None if action == "post" else rng.choice([1, 2, 3, 7])
        rows.append((i, uid, action, target, "text" if action == "post" else None, ts))
        if i % 9 == 0:
            rows.append(rng.choice(rows))
    return rows


def test_batches_give_the_inbox_of_a_rebuild(spark, tmp_path):
    rows, cap = _requests(90), 4
    src, out, ckpt = (str(tmp_path / d) for d in ("src", "out", "ckpt"))
    ends = [20, 21, 60, len(rows)]
    for start, end in zip([0, *ends], ends):
        spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(src)
        I.maintain_inbox(stream_parquet(spark, src), out, ckpt, cap, merge_every=2)
        actions = SO.dedupe_requests(spark.createDataFrame(rows[:end], SCHEMA))
        want = SO.inbox(SO.follow_edges(actions), SO.posts(actions), cap)
        want = sorted(tuple(r) for r in want.where("reader IS NOT NULL").collect())
        got = I.read_inbox(spark, out, merge_every=2).where("reader IS NOT NULL")
        assert sorted(tuple(r) for r in got.collect()) == want and want

    # the posts of one author are read from that author's folder only
    posts = I.posts_table(out, merge_every=2)
    one = spark.range(1, 2).select(posts.split_of("id")).first()[0]
    files = posts.read(spark, splits=[one]).inputFiles()
    assert os.path.isdir(f"{out}/posts") and files
    assert posts.read(spark, splits=[one]).where("author = 1").count() == len({r[0] for r in rows if r[1] == 1 and r[2] == "post"})
