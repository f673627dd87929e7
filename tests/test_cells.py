"""Wide-column jobs against SQL and against a small hand-built mutation log."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, tables_dir
from tessera.operators import cells as C
from tessera.plans import cells as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.cells_resolve, P.CELLS_RESOLVE_SQL),
        (P.cells_get_rows, P.CELLS_GET_ROWS_SQL),
        (P.cells_scan_range, P.CELLS_SCAN_RANGE_SQL),
        (P.cells_row_key_filter, P.CELLS_ROW_KEY_FILTER_SQL),
        (P.cells_substring_filter, P.CELLS_SUBSTRING_FILTER_SQL),
        (P.cells_column_value_filter, P.CELLS_COLUMN_VALUE_FILTER_SQL),
        (P.cells_filter_all, P.CELLS_FILTER_ALL_SQL),
        (P.cells_page_rows, P.CELLS_PAGE_ROWS_SQL),
        (P.cells_versions_ttl, P.CELLS_VERSIONS_TTL_SQL),
        (P.cells_copy_columns, P.CELLS_COPY_COLUMNS_SQL),
        (P.cells_to_rows, P.CELLS_TO_ROWS_SQL),
        (P.cells_bulk_load, P.CELLS_RESOLVE_SQL),
        (P.cells_mirror_writes, P.CELLS_MIRROR_WRITES_SQL),
        (P.cells_load_from_members, P.CELLS_LOAD_FROM_MEMBERS_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


SCHEMA = "row_key string, family string, qualifier string, ts long, seq long, op string, value string"


def _resolve(spark, rows):
    return {(r["row_key"], r["qualifier"]): (r["ts"], r["value"]) for r in C.current_cells(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_delete_latest_picks_newest_visible(spark):
    rows = [
        ("r", "f", "a", 10, 1, "put", "v10"),
        ("r", "f", "a", 20, 2, "put", "v20"),
        ("r", "f", "a", 20, 3, "put", "v20b"),
        ("r", "f", "a", 0, 4, "delete_latest", None),
        ("r", "f", "a", 20, 5, "put", "again"),
        ("r", "f", "a", 30, 6, "put", "v30"),
        ("r", "f", "a", 0, 7, "delete_latest", None),
    ]
    assert _resolve(spark, rows) == {("r", "a"): (10, "v10")}


def test_many_deletes_of_one_cell(spark):
    """20,000 versions of a cell, half of them deleted newest first."""
    n = 20_000
    puts = spark.range(n).selectExpr("'r' row_key", "'f' family", "'a' qualifier", "id ts", "id seq", "'put' op", "cast(id as string) value")
    deletes = spark.range(n // 2).selectExpr("'r' row_key", "'f' family", "'a' qualifier", "0L ts", f"id + {n} seq", "'delete_latest' op", "cast(null as string) value")
    assert [tuple(r) for r in C.current_cells(puts.unionAll(deletes)).collect()] == [("r", "f", "a", n // 2 - 1, str(n // 2 - 1))]


def test_row_delete_and_later_put(spark):
    rows = [
        ("r", "f", "a", 10, 1, "put", "x"),
        ("r", "f", "b", 15, 2, "put", "y"),
        ("r", None, None, 12, 3, "delete_row", None),
        ("r", "f", "a", 11, 4, "put", "hidden"),
        ("r", "f", "a", 13, 5, "put", "seen"),
        ("r", "f", "a", 13, 5, "put", "seen"),
        ("s", "f", "a", 5, 6, "put", "s5"),
        ("s", "f", "a", 9, 7, "delete_column", None),
    ]
    assert _resolve(spark, rows) == {("r", "a"): (13, "seen"), ("r", "b"): (15, "y")}


def test_retention_rules(spark):
    rows = [("r", "f", "a", t, i, "put", str(t)) for i, t in enumerate([1000, 2000, 3000, 40000, 50000, 60000, 70000])]
    out = C.versions_with_retention(spark.createDataFrame(rows, SCHEMA), 5, 3, 30_000, 70_000).collect()
    assert sorted(r["ts"] for r in out) == [40000, 50000, 60000, 70000]
