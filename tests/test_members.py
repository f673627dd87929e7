"""Member-profile jobs against SQL, plus placement laws and search edge cases."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, tables_dir
from tessera.plans import members as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.member_masking, P.MEMBER_MASKING_SQL),
        (P.member_project_filter, P.MEMBER_PROJECT_FILTER_SQL),
        (P.member_sql_age_counts, P.MEMBER_SQL_AGE_COUNTS_SQL),
        (P.member_udf_case, P.MEMBER_UDF_CASE_SQL),
        (P.member_map_partitions, P.MEMBER_MAP_PARTITIONS_SQL),
        (P.member_phone_digits, P.MEMBER_MAP_PARTITIONS_SQL),
        (P.member_distinct_cities, P.MEMBER_DISTINCT_CITIES_SQL),
        (P.member_first_n, P.MEMBER_FIRST_N_SQL),
        (P.member_paginate, P.MEMBER_PAGINATE_SQL),
        (P.member_tag_split, P.MEMBER_TAG_SPLIT_SQL),
        (P.member_incremental_ingest, P.MEMBER_INCREMENTAL_INGEST_SQL),
        (P.terms_facet, P.TERMS_FACET_SQL),
        (P.nested_facet, P.NESTED_FACET_SQL),
        (P.facet_metrics, P.FACET_METRICS_SQL),
        (P.geo_box, P.GEO_BOX_SQL),
        (P.geo_distance, P.GEO_DISTANCE_SQL),
        (P.member_documents_index, P.MEMBER_DOCUMENTS_INDEX_SQL),
        (P.document_get_by_ids, P.DOCUMENT_GET_BY_IDS_SQL),
        (P.document_range_query, P.DOCUMENT_RANGE_QUERY_SQL),
        (P.document_bool_query, P.DOCUMENT_BOOL_QUERY_SQL),
        (P.document_term_query, P.DOCUMENT_TERM_QUERY_SQL),
        (P.document_wildcard_query, P.DOCUMENT_WILDCARD_QUERY_SQL),
        (P.document_delete_by_query, P.DOCUMENT_DELETE_BY_QUERY_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def _point_in_polygon(lat, lon, vertices):
    inside = False
    n = len(vertices)
    for i in range(n):
        (yi, xi), (yj, xj) = vertices[i], vertices[(i + 1) % n]
        if (yi > lat) != (yj > lat) and lon < xi + (lat - yi) * (xj - xi) / (yj - yi):
            inside = not inside
    return inside


def test_polygon_brute_force(spark):
    d = tables_dir("odd")
    got = {r["member_id"] for r in P.geo_polygon(spark, d).collect()}
    rows = P._members(spark, d).select("member_id", "lat", "lon").collect()
    want = {r["member_id"] for r in rows if r["lat"] is not None and r["lon"] is not None
            and _point_in_polygon(r["lat"], r["lon"], P.POLYGON)}
    assert got == want


def test_highlight_and_hits(spark):
    d = tables_dir("odd")
    rows = P.document_highlight(spark, d).collect()
    terms = P.document_term_query(spark, d).collect()
    assert len(rows) == len(terms)
    for r in rows:
        assert r["total_hits"] == len(terms)
        assert "<font style='color:red'>" in r["highlighted"]


def test_placement_laws(spark):
    d = tables_dir("odd")
    hp = P.member_hash_partition(spark, d).collect()
    by_city: dict = {}
    for r in hp:
        assert 0 <= r["partition"] < 8
        by_city.setdefault(r["city"], set()).add(r["partition"])
    assert all(len(v) == 1 for v in by_city.values())
    rp = P.member_range_partition(spark, d).collect()
    span: dict = {}
    for r in rp:
        a = -1 if r["age"] is None else r["age"]
        lo, hi = span.get(r["partition"], (a, a))
        span[r["partition"]] = (min(lo, a), max(hi, a))
    parts = sorted(span)
    for p, q in zip(parts, parts[1:]):
        assert span[p][1] < span[q][0]
    rb = P.member_rebalance(spark, d).collect()
    assert len({r["member_id"] for r in rb}) == len(rb)
    sp = P.member_sorted_partitions(spark, d).collect()
    per: dict = {}
    for r in sp:
        per.setdefault(r["partition"], []).append(r)
    for rows in per.values():
        rows.sort(key=lambda r: r["pos"])
        assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(-(r["age"] if r["age"] is not None else -10**9), r["member_id"]) for r in rows]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_polygon_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(P.geo_polygon(spark, d), duck(d), P.GEO_POLYGON_SQL)
