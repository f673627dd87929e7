"""Streaming jobs: their final results equal the batch answers."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, tables_dir
from tessera.plans import streams as P
from tessera.plans.events import SLIDING_WINDOW_COUNTS_SQL

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.stream_running_counts, P.STREAM_RUNNING_COUNTS_SQL),
        (P.stream_window_counts, SLIDING_WINDOW_COUNTS_SQL),
        (P.stream_sql_filter, P.STREAM_SQL_FILTER_SQL),
        (P.stream_upsert_latest, P.STREAM_UPSERT_LATEST_SQL),
        (P.blacklist_word_counts, P.BLACKLIST_WORD_COUNTS_SQL),
        (P.access_log_bucketed_sink, P.ACCESS_LOG_BUCKETED_SINK_SQL),
        (P.stream_city_hourly_views, P.STREAM_CITY_HOURLY_VIEWS_SQL),
    ],
)
def test_stream_equals_batch(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_topic_partitions(spark, folder):
    d = tables_dir(folder)
    rows = P.topic_publish(spark, d).collect()
    assert_same_rows(
        spark.createDataFrame([(r["message_id"], r["key"], r["value"]) for r in rows], "message_id long, key string, value string"),
        duck(d),
        P.TOPIC_PUBLISH_VALUE_SQL,
    )
    by_key: dict = {}
    for r in rows:
        assert 0 <= r["partition"] < 3
        by_key.setdefault(r["key"], set()).add(r["partition"])
    assert all(len(v) == 1 for v in by_key.values())


def _replay_one_per_file(spark, rows, schema, folder):
    """Write each row as its own file, in arrival order (one micro-batch per event)."""
    import time

    for r in rows:
        spark.createDataFrame([r], schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)


def test_replayed_batch_leaves_sinks_unchanged(spark, tmp_path):
    from tessera.streaming.core import batch_folder_writer, latest_per_key

    out = str(tmp_path / "t")
    sink = batch_folder_writer(out)
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    b1 = spark.createDataFrame([("a", 3)], "k string, n long")
    sink(b0, 0)
    sink(b1, 1)
    before = sorted(tuple(r) for r in latest_per_key(spark.read.parquet(out), ["k"]).collect())
    sink(b1, 1)  # the same batch delivered again after a failure
    after = sorted(tuple(r) for r in latest_per_key(spark.read.parquet(out), ["k"]).collect())
    assert before == after == [("a", 3), ("b", 2)]
    assert spark.read.parquet(out).count() == 3


def test_keyed_state_serves_many_keys_per_entry(spark, tmp_path):
    """Thousands of keys share the slices of the state store, and each is still decided on its own."""
    from tessera.streaming.core import run_available, stream_parquet
    from tessera.streaming.state import SLICES, follow_up_timeouts, pair_streams

    schema = "key string, ms long, status int, price double"
    n = 3000
    events = [(f"k{i}", 1000 + i, 1, 2.5 if i % 3 else None) for i in range(n)]
    events += [(f"k{i}", 1000 + i + (499 if i % 4 else 500), 2, 1.0) for i in range(0, n, 2)]
    src = f"{tmp_path}/src"
    spark.createDataFrame(events + [("end", 10**9, 0, None)], schema).repartition(3).write.parquet(src)
    stream = stream_parquet(spark, src, schema=schema)
    sides = stream.where("status > 0 OR key = 'end'").selectExpr("*", "CASE WHEN status = 2 THEN 1 ELSE 0 END AS side")
    jobs = {
        "paid": follow_up_timeouts(stream, "key", "ms", "status", "price", 500, "1 second"),
        "pairs": pair_streams(sides, "key", "ms", "side", ["price"], ["ms", "price"], "1 second"),
    }
    for name, job in jobs.items():
        q = (job.writeStream.format("parquet").option("path", f"{tmp_path}/{name}")
             .option("checkpointLocation", f"{tmp_path}/{name}-checkpoint").trigger(availableNow=True).start())
        run_available(q)
        assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress) <= SLICES
    got = {r["key"]: (r["outcome"], r["create_ms"], r["pay_ms"], r["price"])
           for r in spark.read.parquet(f"{tmp_path}/paid").collect()}
    want = {}
    for i in range(n):
        paid = i % 2 == 0 and i % 4 != 0
        want[f"k{i}"] = ("paid" if paid else "timeout", 1000 + i, 1499 + i if paid else None, 2.5 if i % 3 else None)
    assert got == want
    pairs = spark.read.parquet(f"{tmp_path}/pairs")
    assert pairs.count() == n // 2 == pairs.select("key").distinct().count()
