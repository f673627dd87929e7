"""Joins, ranking and tagging on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import relational as REL


def test_outer_joins(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k long, l string")
    right = spark.createDataFrame([(1, "x"), (2, "y"), (4, "z")], "k long, r string")
    assert REL.outer_join(left, right, "k", "left").count() == 3
    assert REL.outer_join(left, right, "k", "right").count() == 3
    full = REL.outer_join(left, right, "k", "full", fill={"r": "none"}).collect()
    assert sorted((r["k"], r["l"], r["r"]) for r in full) == [(1, "a", "x"), (2, "b", "y"), (3, "c", "none"), (4, None, "z")]


def test_tagged_join(spark):
    # Made-up mixed order and product lines.
    lines = ["p0001,phone,2000", "1001,20150710,p0001,2", "1002,20150710,p0002,3", "p0003,case,5"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parts = F.split("line", ",")
    out = REL.tagged_join(df, F.col("line").startswith("p"), F.get(parts, 2), F.get(parts, 0)).collect()
    got = sorted((r["key"], r["left_line"] is not None, r["right_line"] is not None) for r in out)
    assert got == [("p0001", True, True), ("p0002", True, False), ("p0003", False, True)]


def test_global_row_number_is_total(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "a long, b long")
    ranked = REL.global_row_number(df, [F.col("a"), F.col("b")], 5).collect()
    got = sorted((r["rank"], r["a"], r["b"]) for r in ranked)
    want = sorted((a, b) for a, b in ((i % 7, i) for i in range(200)))
    assert [(a, b) for _, a, b in got] == want
    assert [r for r, _, _ in got] == list(range(1, 201))


def test_prefix_max_before(spark):
    vals = [5, 3, 9, 1, 9, 2, 10, 4]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v long")
    got = {r["id"]: r["m"] for r in REL.prefix_max_before(df, "id", "v", 3, "m").collect()}
    want = {i: (max(vals[:i]) if i else None) for i in range(len(vals))}
    assert got == want
