"""Physical-plan checks: the properties that decide how the jobs behave on large data."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

from conftest import tables_dir
from tessera.plans import cells, events, members, orders, records, weblog
from tessera.sources.tables import load


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_range_lookup_is_an_equi_join(spark):
    p = plan(weblog.ip_location_visits(spark, tables_dir("sf0.001")))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "BroadcastHashJoin" in p


def test_daily_report_pushes_day_filter_and_prunes_columns(spark):
    p = plan(weblog.day_totals(load(spark, tables_dir("sf0.001"), "access_lines"), dt.date(2024, 3, 1)))
    assert "StringStartsWith(log_file,access.2024-03-01.)" in p
    read_schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert read_schemas and all("line" in s and len(s.split(",")) <= 4 for s in read_schemas)
    assert len(read_schemas) == 1  # all reports come from one parse of the day


def test_cell_lookups_filter_the_log_by_row_key(spark):
    d = tables_dir("sf0.001")
    for df in (cells.cells_get_rows(spark, d), cells.cells_scan_range(spark, d), cells.cells_row_key_filter(spark, d), cells.cells_filter_all(spark, d)):
        pushed = [x for x in re.findall(r"PushedFilters: \[([^\n]*)\]", plan(df))]
        assert pushed and all(re.search(r"(In|GreaterThanOrEqual|LessThan|StringStartsWith)\(row_key", x) for x in pushed)


def test_cleaning_jobs_scan_only_what_they_use(spark):
    p = plan(records.flow_totals(spark, tables_dir("sf0.001")))
    assert "StringStartsWith(path,/landing/flow/)" in p
    assert "ReadSchema: struct<path:string,line:string>" in p or "ReadSchema: struct<path:string,line_no:bigint,line:string>" in p
    p = plan(members.geo_box(spark, tables_dir("sf0.001")))
    assert "PushedFilters" in p and "lat" in p and "GreaterThanOrEqual" in p


def simple_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def unpartitioned_window_keys(p: str) -> list[str]:
    """Order keys of windows that have no partition spec (the spec starts with a sort key)."""
    return re.findall(r"windowspecdefinition\(([^,()]+?) (?:ASC|DESC)", p)


def test_no_unpartitioned_window_over_fact_tables(spark):
    d = tables_dir("sf0.001")
    for df in (
        events.running_sum(spark, d),
        events.login_bursts(spark, d),
        events.watermarked_window_counts(spark, d),
        orders.top_two_prices_per_order(spark, d),
        records.ranked_flow_totals(spark, d),
    ):
        # the only unpartitioned windows run over one-row-per-partition tables
        for key in unpartitioned_window_keys(simple_plan(df)):
            assert key.startswith(("_part", "_rng")), key


def test_python_runs_only_where_expected(spark):
    d = tables_dir("sf0.001")
    for df in (
        weblog.province_daily_views(spark, d),
        records.flow_totals(spark, d),
        orders.order_outcomes(spark, d),
        events.temperature_breaches(spark, d),
        members.document_term_query(spark, d),
    ):
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p and "FlatMapGroupsInPandas" not in p
    assert "FlatMapGroupsInPandas" in plan(cells.current(spark, d))
    assert "ArrowEvalPython" in plan(members.document_fuzzy_query(spark, d))


def test_partitioned_requests_prune_by_day(spark):
    from pyspark.sql import functions as F

    df = weblog.access_log_partitioned_write(spark, tables_dir("sf0.001")).where(F.col("day") == "2024-03-02")
    p = plan(df)
    assert re.search(r"PartitionFilters: \[[^\]]*day", p)


def _below(p: str, upper: str, lower: str) -> bool:
    """In a simple plan (root first), whether a ``lower`` node appears under the first ``upper`` node."""
    i = p.find(upper)
    return i >= 0 and p.find(lower, i) > i


def test_addresses_are_counted_before_the_lookup(spark):
    p = simple_plan(weblog.ip_location_visits(spark, tables_dir("sf0.001")))
    # the join consumes one row per address, produced by a partial/final count
    assert _below(p, "BroadcastHashJoin", "HashAggregate(keys=[addr")


def test_feed_trims_posts_before_fan_out(spark):
    from tessera.operators import social
    from tessera.plans import feed

    a = feed.actions(spark, tables_dir("sf0.001"))
    p = simple_plan(social.inbox(social.follow_edges(a), social.posts(a)))
    join = p.find("Join")
    assert join >= 0
    assert "WindowGroupLimit" in p[join:] or "Filter (rank" in p[join:]
