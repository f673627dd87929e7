"""Counters and stored offsets that jobs report beside their main result."""

from __future__ import annotations

import os
import tempfile

from conftest import duck, tables_dir
from tessera.operators import weblog as W
from tessera.plans import feed, members, records
from tessera.sources.ingest import ingest_incremental, read_offset
from tessera.sources.tables import load


def _dir(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tessera-side-"), name)


def test_incremental_ingest_stores_offset_and_reruns_empty(spark):
    d = tables_dir("odd")
    m = load(spark, d, "members")
    target, offsets = _dir("lines"), _dir("offsets")
    first = ingest_incremental(spark, m, "members", "member_id", members.INGEST_COLUMNS, target, offsets)
    top = duck(d).execute("SELECT max(member_id) FROM members").fetchall()[0][0]
    assert first == (0, top) and read_offset(spark, offsets, "members") == top
    again = ingest_incremental(spark, m, "members", "member_id", members.INGEST_COLUMNS, target, offsets)
    assert again == (top, top)
    assert spark.read.parquet(target).count() == m.count()


def test_log_store_counts_rejects(spark):
    d = tables_dir("odd")
    path = _dir("log")
    counts = W.store_access_log(load(spark, d, "access_lines"), path)
    con = duck(d)
    keys = con.execute("SELECT count(*) FROM (SELECT DISTINCT server, log_file, line_no FROM access_lines)").fetchall()[0][0]
    assert counts["requests"] + counts["rejects"] == keys
    assert W.read_stored_rejects(spark, path).count() == counts["rejects"]
    assert W.read_stored_requests(spark, path).count() == counts["requests"]


def test_extract_counts_discards(spark):
    d = tables_dir("odd")
    c = records.extract_six_fields_counted(spark, d, _dir("extract"))
    total = duck(d).execute("SELECT count(*) FROM landed_lines WHERE starts_with(path, '/landing/extract/')").fetchall()[0][0]
    assert c["kept"] + c["discarded"] == total
    assert c["kept"] == records.extract_six_fields(spark, d).count()


def test_word_count_counters_match_output(spark):
    d = tables_dir("odd")
    out = _dir("words")
    c = feed.word_count_with_counters(spark, d, out)
    assert c["distinct_words"] == spark.read.parquet(out).count()
    assert c["tokens"] == spark.read.parquet(out).groupBy().sum("occurrences").first()[0]


def test_flow_rejects_written(spark):
    d = tables_dir("odd")
    rejects = _dir("flow_rejects")
    totals = records.flow_totals_with_rejects(spark, d, rejects)
    rec = records.flow_records(spark, d)
    assert spark.read.parquet(rejects).count() == rec.where("NOT usable").count()
    assert totals.count() == records.flow_totals(spark, d).count()


def test_late_events_split_every_event(spark):
    from tessera.plans import events

    d = tables_dir("odd")
    late = events.late_event_side_output(spark, d).count()
    on_time = events.late_event_main_output(spark, d).groupBy().sum("events").first()[0]
    assert late + on_time == load(spark, d, "user_events").count()


def test_text_stream_reads_landed_lines(spark):
    from tessera.streaming.core import run_available, stream_text

    src = _dir("text_src")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w") as f:
        f.write("one\ntwo\n")
    out, ckpt = _dir("text_out"), _dir("text_ckpt")
    q = stream_text(spark, src).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", ckpt).trigger(availableNow=True).start()
    run_available(q)
    assert sorted(r["value"] for r in spark.read.parquet(out).collect()) == ["one", "two"]
