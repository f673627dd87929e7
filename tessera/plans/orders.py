"""Order jobs over ``order_items``, ``products`` and ``order_events``: rankings, catalogue
joins, revenue, payment timeouts and stream pairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.time import parse_utc
from tessera.operators import patterns as PT
from tessera.operators import relational as REL
from tessera.operators.lookup import maybe_broadcast
from tessera.session import fresh_dir
from tessera.sources.tables import load


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines, once per (order_id, item_no): copies are identical."""
    return load(spark, tables_dir, "order_items").dropDuplicates(["order_id", "item_no"])


def current_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalogue row per product: the one with the latest ``updated_at``."""
    p = load(spark, tables_dir, "products").dropDuplicates(["product_id", "updated_at"])
    return p.groupBy("product_id").agg(
        F.max_by(F.struct("name", "category", "list_price", "updated_at"), "updated_at").alias("p")
    ).select("product_id", "p.name", "p.category", "p.list_price")


_ITEMS_CTE = """
items AS (SELECT DISTINCT ON (order_id, item_no) * FROM order_items),
prod AS (SELECT product_id, arg_max(name, updated_at) AS name, arg_max(category, updated_at) AS category,
                arg_max_null(list_price, updated_at) AS list_price FROM products GROUP BY product_id)
"""


def top_two_prices_per_order(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """The two highest-priced item lines of every order (ties broken by item number)."""
    priced = items(spark, tables_dir).where(F.col("price").isNotNull())
    ranked = REL.top_n_per_group(priced, ["order_id"], [F.col("price").desc(), F.col("item_no").asc()], n)
    return ranked.select("order_id", "rank", "item_no", "product_id", "price")


TOP_TWO_PRICES_PER_ORDER_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY order_id ORDER BY price DESC, item_no) AS INTEGER) AS rank
  FROM items WHERE price IS NOT NULL)
SELECT order_id, rank, item_no, product_id, price FROM r WHERE rank <= 2"""
)


def product_items_right_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue product with its item lines; products never ordered have null ones."""
    i = items(spark, tables_dir).select("product_id", "order_id", "item_no", "price", "quantity")
    p = current_products(spark, tables_dir).select("product_id", "name", "category")
    return REL.outer_join(i, p, "product_id", "right")


PRODUCT_ITEMS_RIGHT_JOIN_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """ SELECT p.product_id, i.order_id, i.item_no, i.price, i.quantity, p.name, p.category
FROM items i RIGHT JOIN prod p ON i.product_id = p.product_id"""
)


def order_product_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines and current products, keeping unmatched rows of both sides."""
    i = items(spark, tables_dir).select("product_id", "order_id", "item_no", "price", "quantity")
    p = current_products(spark, tables_dir)
    j = i.join(p, "product_id", "full")
    return j.select("product_id", "order_id", "item_no", "price", "quantity", "name", "category", "list_price")


ORDER_PRODUCT_FULL_JOIN_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """ SELECT coalesce(i.product_id, p.product_id) AS product_id, i.order_id, i.item_no, i.price, i.quantity,
  p.name, p.category, p.list_price FROM items i FULL OUTER JOIN prod p ON i.product_id = p.product_id"""
)


def order_product_lookup(spark: SparkSession, tables_dir: str, fill_name: str | None = None) -> DataFrame:
    """Each item line enriched from the catalogue; misses get ``fill_name``.

    The catalogue is a dimension: it is broadcast after its size is checked.
    """
    i = items(spark, tables_dir).select("order_id", "item_no", "product_id")
    p = current_products(spark, tables_dir).withColumn("_hit", F.lit(True))
    j = REL.lookup_join(i, p, "product_id", "left")
    name = F.when(F.col("_hit").isNotNull(), F.col("name")).otherwise(F.lit(fill_name).cast("string"))
    return j.select("order_id", "item_no", "product_id", name.alias("name"), "category", "list_price")


ORDER_PRODUCT_LOOKUP_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """ SELECT i.order_id, i.item_no, i.product_id, p.name, p.category, p.list_price
FROM items i LEFT JOIN prod p ON i.product_id = p.product_id"""
)


def order_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, units and exact decimal revenue per current product category.

    Prices are doubles; each is read through its shortest decimal text and rounded
    half up to cents before multiplying, so the sums are exact and reproducible.
    """
    i = items(spark, tables_dir).where(F.col("price").isNotNull())
    p = current_products(spark, tables_dir).select("product_id", "category")
    j = REL.lookup_join(i, p, "product_id", "left")
    cents = F.round(F.col("price").cast("string").cast("decimal(38,10)"), 2).cast("decimal(20,2)")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(F.col("quantity").cast("decimal(18,0)") * cents).cast("decimal(38,2)").alias("revenue"),
    )


ORDER_REVENUE_BY_CATEGORY_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """ SELECT p.category, count(*) AS lines, CAST(sum(i.quantity) AS BIGINT) AS units,
  CAST(sum(CAST(i.quantity AS DECIMAL(18,0)) * round(CAST(CAST(i.price AS VARCHAR) AS DECIMAL(38,10)), 2)) AS DECIMAL(38,2)) AS revenue
FROM items i LEFT JOIN prod p ON i.product_id = p.product_id WHERE i.price IS NOT NULL GROUP BY p.category"""
)


def product_units_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current product with its item lines and units; zero for products never ordered.

    Item lines are aggregated per product before the join, so a product that
    dominates the orders is one row by then.
    """
    per_product = items(spark, tables_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum("quantity").cast("bigint").alias("units")
    )
    p = current_products(spark, tables_dir).select("product_id", "name")
    j = p.join(per_product, "product_id", "left")
    return j.select(
        "product_id", "name", F.coalesce("item_lines", F.lit(0)).cast("bigint").alias("item_lines"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )


PRODUCT_UNITS_SOLD_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """ SELECT p.product_id, p.name, count(i.item_no) AS item_lines, CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units
FROM prod p LEFT JOIN items i ON i.product_id = p.product_id GROUP BY p.product_id, p.name"""
)


def category_status_cross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (category, status) combination, as a report grid.

    The grid is the product of both sides by definition; each side is reduced to its
    distinct values first.
    """
    cats = load(spark, tables_dir, "products").select("category").distinct()
    stats = load(spark, tables_dir, "order_events").select("status").distinct()
    return cats.crossJoin(stats)


CATEGORY_STATUS_CROSS_SQL = """
SELECT c.category, s.status FROM (SELECT DISTINCT category FROM products) c, (SELECT DISTINCT status FROM order_events) s
"""


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order events with exact duplicates removed and ``event_time`` read as UTC."""
    e = load(spark, tables_dir, "order_events").dropDuplicates()
    return e.withColumn("ts", parse_utc("event_time"))


def join_export_lines(lines: DataFrame) -> DataFrame:
    """Order lines beside their product's line, from one text export that mixes both (column ``line``).

    Fields are joined with commas.  A line starting with ``p`` is a product with its id
    first; any other is an order line, whose third field names the product.  Lines of
    either kind without a partner stay, with null for the other line.
    """
    field = F.split("line", ",", -1)
    joined = REL.tagged_join(lines, F.col("line").startswith("p"), F.get(field, F.lit(2)), F.get(field, F.lit(0)))
    return joined.toDF("product_id", "order_line", "product_line")


def order_outcomes(spark: SparkSession, tables_dir: str, within_minutes: int = 15) -> DataFrame:
    """Every created order with its payment, if that came within the limit."""
    return PT.follow_up_timeout(order_events(spark, tables_dir), within_minutes * 60_000)


def payment_timeouts(spark: SparkSession, tables_dir: str, within_minutes: int = 15) -> DataFrame:
    """Orders paid within the limit (outcome ``paid``) or not (``timeout``).

    Each outcome is written to a folder of its own; the result is both read back.
    """
    found = order_outcomes(spark, tables_dir, within_minutes)
    path = fresh_dir(spark, "payment_timeouts")
    found.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


PAYMENT_TIMEOUTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM order_events),
t AS (SELECT order_id, status, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts, price FROM e),
c AS (SELECT order_id, min(ts) AS create_time, arg_min_null(price, (ts, price)) AS price FROM t WHERE status = 1 GROUP BY order_id),
p AS (
  SELECT c.order_id, min(t.ts) AS pay_time FROM c JOIN t ON t.order_id = c.order_id AND t.status = 2
  WHERE t.ts >= c.create_time AND t.ts < c.create_time + INTERVAL 15 MINUTE GROUP BY c.order_id
)
SELECT c.order_id, CASE WHEN p.pay_time IS NOT NULL THEN 'paid' ELSE 'timeout' END AS outcome,
       c.create_time, p.pay_time, c.price
FROM c LEFT JOIN p ON p.order_id = c.order_id
"""


def order_halves_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair item lines with shipment events one-to-one per order, in arrival-time order."""
    left = items(spark, tables_dir).select(
        "order_id", F.col("added_at").alias("at"), F.lit(0).alias("side"), "item_no", "product_id", "price",
        F.lit(None).cast("string").alias("address"),
    )
    ships = order_events(spark, tables_dir).where(F.col("status") == 4)
    right = ships.select(
        "order_id", F.col("ts").alias("at"), F.lit(1).alias("side"), F.lit(None).cast("int").alias("item_no"),
        F.lit(None).cast("string").alias("product_id"), F.lit(None).cast("double").alias("price"), "address",
    )
    events = left.unionByName(right)
    # arrival time in ms, unknown times last
    events = events.withColumn("_ms", F.coalesce(F.unix_millis("at"), F.lit(2**63 - 1)))
    order = [F.col("_ms"), F.col("side"), F.col("item_no"), F.col("address")]
    pairs = PT.pair_alternating(events, "order_id", order, "side", time_col="_ms")
    l_first = F.col("_prev_side") == 0
    return pairs.select(
        "order_id",
        F.when(l_first, F.col("_prev_item_no")).otherwise(F.col("item_no")).alias("item_no"),
        F.when(l_first, F.col("_prev_product_id")).otherwise(F.col("product_id")).alias("product_id"),
        F.when(l_first, F.col("_prev_price")).otherwise(F.col("price")).alias("price"),
        F.when(l_first, F.col("at")).otherwise(F.col("_prev_at")).alias("ship_time"),
        F.when(l_first, F.col("address")).otherwise(F.col("_prev_address")).alias("address"),
    )


def connect_order_and_user_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and user events merged into one shape with a side tag."""
    o = load(spark, tables_dir, "order_events")
    u = load(spark, tables_dir, "user_events")
    return REL.connect(
        o,
        u,
        [F.col("order_id").alias("key"), parse_utc("event_time").alias("event_time"),
         F.concat(F.lit("status="), F.col("status").cast("string")).alias("detail")],
        [F.col("user_name").alias("key"), F.timestamp_millis("event_ms").alias("event_time"), F.col("action").alias("detail")],
        "order",
        "user",
    )


CONNECT_ORDER_AND_USER_STREAMS_SQL = """
SELECT 'order' AS side, order_id AS key, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS event_time,
       'status=' || CAST(status AS VARCHAR) AS detail FROM order_events
UNION ALL
SELECT 'user', user_name, make_timestamp(event_ms * 1000), action FROM user_events
"""


def event_union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creation events and payment events concatenated, duplicates kept."""
    e = load(spark, tables_dir, "order_events").select("order_id", "status", "event_time", "price")
    return REL.union_all(e.where(F.col("status") == 1), e.where(F.col("status") == 2))


EVENT_UNION_ALL_SQL = """
SELECT order_id, status, event_time, price FROM order_events WHERE status = 1
UNION ALL SELECT order_id, status, event_time, price FROM order_events WHERE status = 2
"""


def item_product_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines joined to current products, with each line's total."""
    i = items(spark, tables_dir)
    p = current_products(spark, tables_dir).select("product_id", "name")
    j = i.join(maybe_broadcast(p), "product_id", "inner")
    return j.select("order_id", "item_no", "product_id", "name", (F.col("price") * F.col("quantity")).alias("line_total"))


ITEM_PRODUCT_INNER_JOIN_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """ SELECT i.order_id, i.item_no, i.product_id, p.name, i.price * i.quantity AS line_total
FROM items i JOIN prod p ON i.product_id = p.product_id"""
)


ORDER_HALVES_PAIRING_SQL = """
WITH items AS (SELECT DISTINCT ON (order_id, item_no) * FROM order_items),
ships AS (SELECT DISTINCT * FROM order_events WHERE status = 4),
ev AS (
  SELECT order_id, coalesce(epoch_ms(added_at), 9223372036854775807) AS t_ms, 0 AS side, item_no, product_id, price,
         CAST(NULL AS VARCHAR) AS address
  FROM items
  UNION ALL
  SELECT order_id, coalesce(epoch_ms(try_strptime(event_time, '%Y-%m-%d %H:%M:%S')), 9223372036854775807), 1,
         NULL, NULL, NULL, address
  FROM ships
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY t_ms, side, item_no NULLS FIRST, address NULLS FIRST) AS i
  FROM ev
),
b AS (
  SELECT *, CASE WHEN lag(side) OVER (PARTITION BY order_id ORDER BY i) IS NULL
                   OR lag(side) OVER (PARTITION BY order_id ORDER BY i) = side THEN 1 ELSE 0 END AS brk
  FROM o
),
r AS (SELECT *, sum(brk) OVER (PARTITION BY order_id ORDER BY i ROWS UNBOUNDED PRECEDING) AS run FROM b),
p AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, run ORDER BY i) AS pos,
         lag(side) OVER (PARTITION BY order_id, run ORDER BY i) AS p_side,
         lag(item_no) OVER (PARTITION BY order_id, run ORDER BY i) AS p_item_no,
         lag(product_id) OVER (PARTITION BY order_id, run ORDER BY i) AS p_product_id,
         lag(price) OVER (PARTITION BY order_id, run ORDER BY i) AS p_price,
         lag(t_ms) OVER (PARTITION BY order_id, run ORDER BY i) AS p_t_ms,
         lag(address) OVER (PARTITION BY order_id, run ORDER BY i) AS p_address
  FROM r
)
SELECT order_id,
  CASE WHEN p_side = 0 THEN p_item_no ELSE item_no END AS item_no,
  CASE WHEN p_side = 0 THEN p_product_id ELSE product_id END AS product_id,
  CASE WHEN p_side = 0 THEN p_price ELSE price END AS price,
  make_timestamp(CASE WHEN p_side = 0 THEN t_ms ELSE p_t_ms END * 1000) AS ship_time,
  CASE WHEN p_side = 0 THEN address ELSE p_address END AS address
FROM p WHERE pos % 2 = 0
"""


ORDER_STEPS = {1: "created_at", 2: "paid_at", 3: "cancelled_at", 4: "shipped_at", 5: "received_at"}


def order_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every order was created, paid, cancelled, shipped and received, and what it holds."""
    latest = F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "status")))["status"]
    steps = [F.min(F.when(F.col("status") == code, F.col("ts"))).alias(name) for code, name in ORDER_STEPS.items()]
    orders = order_events(spark, tables_dir).groupBy("order_id").agg(latest.cast("int").alias("status"), *steps)
    held = items(spark, tables_dir).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_lines"), F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("amount")
    )
    return orders.join(held, "order_id", "left").fillna(0, ["item_lines", "units", "amount"])


ORDER_LIFECYCLE_SQL = (
    "WITH "
    + _ITEMS_CTE
    + """, e AS (SELECT order_id, status, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS ts FROM order_events),
o AS (SELECT order_id, arg_max(status, (ts, status)) FILTER (ts IS NOT NULL) AS status,
  min(ts) FILTER (status = 1) AS a, min(ts) FILTER (status = 2) AS b, min(ts) FILTER (status = 3) AS c,
  min(ts) FILTER (status = 4) AS d, min(ts) FILTER (status = 5) AS f FROM e GROUP BY 1),
i AS (SELECT order_id, count(*) AS n, sum(quantity) AS units, sum(price * quantity) AS amount FROM items GROUP BY 1)
SELECT o.*, coalesce(n, 0), CAST(coalesce(units, 0) AS BIGINT), coalesce(amount, 0.0) FROM o LEFT JOIN i USING (order_id)"""
)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products found in the same orders, and how much more often than by chance (``lift``)."""
    lines = load(spark, tables_dir, "order_items")
    baskets = lines.select("order_id", "product_id").dropna().distinct()
    a, b = (baskets.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in "ab":
        pairs = pairs.join(sold.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    all_orders = lines.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("together") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_a", "orders_b", "together", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id AS p FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT p, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT x.p AS a, y.p AS b, count(*) AS n FROM b x JOIN b y ON x.order_id = y.order_id AND x.p < y.p GROUP BY 1, 2)
SELECT t.a, t.b, sa.n, sb.n, t.n, t.n * (SELECT count(DISTINCT order_id) FROM order_items) / (CAST(sa.n AS DOUBLE) * sb.n)
FROM t JOIN s sa ON sa.p = t.a JOIN s sb ON sb.p = t.b
"""
