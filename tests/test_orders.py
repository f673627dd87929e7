"""Order jobs against SQL, and pairing against a step-by-step replay."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck, tables_dir
from tessera.plans import orders as P

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (P.top_two_prices_per_order, P.TOP_TWO_PRICES_PER_ORDER_SQL),
        (P.order_product_full_join, P.ORDER_PRODUCT_FULL_JOIN_SQL),
        (P.product_items_right_join, P.PRODUCT_ITEMS_RIGHT_JOIN_SQL),
        (P.order_product_lookup, P.ORDER_PRODUCT_LOOKUP_SQL),
        (P.order_revenue_by_category, P.ORDER_REVENUE_BY_CATEGORY_SQL),
        (P.product_units_sold, P.PRODUCT_UNITS_SOLD_SQL),
        (P.category_status_cross, P.CATEGORY_STATUS_CROSS_SQL),
        (P.order_lifecycle, P.ORDER_LIFECYCLE_SQL),
        (P.products_bought_together, P.PRODUCTS_BOUGHT_TOGETHER_SQL),
        (P.payment_timeouts, P.PAYMENT_TIMEOUTS_SQL),
        (P.connect_order_and_user_streams, P.CONNECT_ORDER_AND_USER_STREAMS_SQL),
        (P.event_union_all, P.EVENT_UNION_ALL_SQL),
        (P.item_product_inner_join, P.ITEM_PRODUCT_INNER_JOIN_SQL),
    ],
)
def test_matches_sql(spark, folder, job, sql):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), duck(d), sql)


def _replay_pairs(rows):
    """Step-by-step pairing, as the state machine describes it."""
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r["order_id"], []).append(r)
    out = []
    for k, evs in by_key.items():
        evs.sort(key=lambda r: (r["at"], r["side"], r["item_no"] if r["item_no"] is not None else -1, r["address"] or ""))
        waiting = None
        for e in evs:
            if waiting is not None and waiting["side"] != e["side"]:
                left, right = (waiting, e) if waiting["side"] == 0 else (e, waiting)
                out.append((k, left["item_no"], right["at"]))
                waiting = None
            else:
                waiting = e
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_pairing_matches_replay(spark, folder):
    from pyspark.sql import functions as F

    d = tables_dir(folder)
    left = P.items(spark, d).select("order_id", F.col("added_at").alias("at"), F.lit(0).alias("side"), "item_no",
                                    F.lit(None).cast("string").alias("address"))
    right = P.order_events(spark, d).where("status = 4").select(
        "order_id", F.col("ts").alias("at"), F.lit(1).alias("side"), F.lit(None).cast("int").alias("item_no"), "address")
    rows = [r.asDict() for r in left.unionByName(right).where(F.col("at").isNotNull()).collect()]
    want = _replay_pairs(rows)
    got = sorted(((r["order_id"], r["item_no"], r["ship_time"]) for r in P.order_halves_pairing(spark, d).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_pairing_matches_sql(spark, folder):
    d = tables_dir(folder)
    assert_same_rows(P.order_halves_pairing(spark, d), duck(d), P.ORDER_HALVES_PAIRING_SQL)
