"""Order lists, order totals, carts, staff task lists and store/client lists.

Order lines are the largest table. Jobs aggregate lines per order (partial
aggregation before the shuffle) and only then meet the order table, so the
join is one row per order on both sides. Nested item lists are built per
order with a sorted collect: an order's lines are few, and the group is the
order itself, never a store or a client.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.functions.columns import line_amount, rows, zero_sum
from stallwise.plans.stats import order_amounts
from stallwise.sources.schemas import ADMIN_ID
from stallwise.sources.tables import ShopTables, shop_tables

ITEM_TYPE = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("product_code", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2))]))


def listed_lines(t: ShopTables) -> DataFrame:
    """Order lines whose product still exists (the lists show only these), with
    the product's description."""
    product = t.product.select(F.col("code").alias("product_code"), "description")
    return (t.order_items.select("item_id", "order_num", "product_code", "quantity", "price")
            .filter(F.col("order_num").isNotNull())
            .join(product, "product_code"))


def nested_items(t: ShopTables) -> DataFrame:
    """Per order: its listed lines as an array of structs sorted by item_id.

    Lines come from the product join in product order, so nesting them there would join few of them. They go to their
    orders as plain rows, which are smaller than arrays of one line."""
    item = F.struct("item_id", "product_code", "description", "quantity", "price")
    return (listed_lines(t).repartition("order_num").groupBy("order_num")
            .agg(F.array_sort(F.collect_list(item)).alias("items")))


def _with_items(orders: DataFrame, t: ShopTables) -> DataFrame:
    empty = F.lit([]).cast(ITEM_TYPE)
    return (orders.join(nested_items(t), "order_num", "left")
            .withColumn("items", F.coalesce(F.col("items"), empty)))


def order_totals(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Total of every order as its item list shows it: lines of deleted or
    unknown products are left out."""
    t = shop_tables(spark, source)
    per_order = (listed_lines(t).groupBy("order_num")
                 .agg(rows().alias("listed_lines"), F.sum(line_amount()).alias("total")))
    return (t.shop_order.select("order_num").join(per_order, "order_num", "left")
            .select("order_num", F.coalesce("listed_lines", F.lit(0)).cast("bigint").alias("listed_lines"),
                    zero_sum(F.col("total").cast("decimal(31,2)")).alias("total")))


def _client_names(t: ShopTables) -> DataFrame:
    return t.client.select("client_id", "first_name", "last_name")


def _store_names(t: ShopTables) -> DataFrame:
    return t.store.select("store_id", F.col("name").alias("store_name"))


def all_orders(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """The admin's order list: orders whose client and store both exist."""
    t = shop_tables(spark, source)
    return (t.shop_order.select("order_num", "order_date", "status", "client_id", "store_id")
            .join(_client_names(t), "client_id").join(_store_names(t), "store_id")
            .select("order_num", "order_date", "status",
                    F.concat("first_name", F.lit(" "), "last_name").alias("client_name"), "store_name"))


def orders_all(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every order, keeping those whose client or store is gone (left joins)."""
    t = shop_tables(spark, source)
    return (t.shop_order.select("order_num", "order_date", "status", "client_id", "store_id")
            .join(_client_names(t), "client_id", "left").join(_store_names(t), "store_id", "left")
            .select("order_num", "order_date", "status", "client_id", "store_id", "first_name", "last_name",
                    "store_name"))


def client_orders(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every client's order history with the store name and nested listed items."""
    t = shop_tables(spark, source)
    orders = (t.shop_order.filter(F.col("client_id").isNotNull())
              .select("order_num", "client_id", "store_id", "order_date", "status")
              .join(_store_names(t), "store_id"))
    return _with_items(orders, t).select("order_num", "client_id", "store_id", "order_date", "status",
                                         "store_name", "items")


def store_orders(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every store's order list with the client's name and nested listed items."""
    t = shop_tables(spark, source)
    orders = (t.shop_order.filter(F.col("store_id").isNotNull())
              .select("order_num", "store_id", "client_id", "order_date", "status")
              .join(_client_names(t), "client_id"))
    return _with_items(orders, t).select("order_num", "store_id", "client_id", "order_date", "status",
                                         "first_name", "last_name", "items")


def reviewable_orders(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Delivered orders of each client with the first line (smallest item_id),
    the product the client is asked to review."""
    t = shop_tables(spark, source)
    first = (t.order_items.filter(F.col("order_num").isNotNull())
             .groupBy("order_num").agg(F.min(F.struct("item_id", "product_code")).alias("first")))
    return (t.shop_order.filter((F.col("status") == "delivered") & F.col("client_id").isNotNull())
            .select("order_num", "client_id").join(first, "order_num")
            .select("order_num", "client_id", "first.item_id", "first.product_code"))


def _pending_tasks(t: ShopTables) -> DataFrame:
    pending = F.col("status") == "pending"
    orders = t.shop_order.select("order_num", "store_id", "client_id", "order_date", "status")
    kind_order = (orders.filter(pending & F.col("store_id").isNotNull())
                  .select("store_id", F.lit("order").alias("kind"), F.col("order_num").alias("id"), "client_id",
                          F.col("order_date").alias("at")))
    kind_request = (t.request.filter(pending & F.col("store_id").isNotNull())
                    .select("store_id", F.lit("request").alias("kind"), F.col("request_num").alias("id"),
                            "client_id", F.col("date_and_time").alias("at")))
    kind_refund = (t.refund.filter(pending).select("refund_id", "order_num", "request_date")
                   .join(orders.filter(F.col("store_id").isNotNull()).select("order_num", "store_id", "client_id"),
                         "order_num")
                   .select("store_id", F.lit("refund").alias("kind"), F.col("refund_id").alias("id"), "client_id",
                           F.col("request_date").alias("at")))
    return kind_order.unionByName(kind_request).unionByName(kind_refund)


def pending_only(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every order, request and refund whose status is exactly 'pending',
    whatever its client or store: (kind, id, at)."""
    t = shop_tables(spark, source)
    pending = F.col("status") == "pending"
    return (t.shop_order.filter(pending).select(F.lit("order").alias("kind"), F.col("order_num").alias("id"),
                                                F.col("order_date").alias("at"))
            .unionByName(t.request.filter(pending).select(F.lit("request").alias("kind"),
                                                          F.col("request_num").alias("id"),
                                                          F.col("date_and_time").alias("at")))
            .unionByName(t.refund.filter(pending).select(F.lit("refund").alias("kind"), F.col("refund_id").alias("id"),
                                                         F.col("request_date").alias("at"))))


def lookup(t: ShopTables, table: str, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``column`` equals one of the wanted keys (a
    one-column DataFrame): many point lookups as one semi join."""
    wanted = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
    return t[table].join(wanted, F.col(column) == F.col("_key"), "left_semi")


def employee_tasks(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Work waiting for store staff: pending orders, requests and refunds
    (status exactly 'pending') of known clients, for all stores."""
    t = shop_tables(spark, source)
    return (_pending_tasks(t).join(_client_names(t), "client_id")
            .select("store_id", "kind", "id", "client_id", "first_name", "last_name", "at"))


def task_counts(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Per store: pending orders, requests and refunds of known clients, and
    their sum; zeros for stores with none."""
    t = shop_tables(spark, source)
    tasks = _pending_tasks(t).join(t.client.select("client_id"), "client_id", "left_semi")
    counts = tasks.groupBy("store_id").agg(
        F.count(F.when(F.col("kind") == "order", 1)).alias("pending_orders"),
        F.count(F.when(F.col("kind") == "request", 1)).alias("pending_requests"),
        F.count(F.when(F.col("kind") == "refund", 1)).alias("pending_refunds"))
    cols = ["pending_orders", "pending_requests", "pending_refunds"]
    out = t.store.select("store_id").join(counts, "store_id", "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(c, F.lit(0)).cast("bigint"))
    return out.withColumn("total", sum(F.col(c) for c in cols).cast("bigint")).select("store_id", *cols, "total")


def store_requests(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every store's service requests in all statuses, with the client's name
    where known."""
    t = shop_tables(spark, source)
    return (t.request.filter(F.col("store_id").isNotNull())
            .select("request_num", "store_id", "date_and_time", "status", "problem", "client_id")
            .join(_client_names(t), "client_id", "left")
            .select("request_num", "store_id", "date_and_time", "status", "problem", "first_name", "last_name"))


def store_refunds(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every store's refunds in all statuses, found through their orders."""
    t = shop_tables(spark, source)
    orders = t.shop_order.filter(F.col("store_id").isNotNull()).select("order_num", "store_id", "client_id")
    return (t.refund.select("refund_id", "order_num", "amount", "status", "request_date", "processed_date")
            .join(orders, "order_num")
            .select("refund_id", "order_num", "store_id", "client_id", "amount", "status", "request_date",
                    "processed_date"))


def client_requests(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every client's service requests with the store's name."""
    t = shop_tables(spark, source)
    return (t.request.filter(F.col("client_id").isNotNull())
            .select("request_num", "client_id", "store_id", "date_and_time", "status")
            .join(_store_names(t), "store_id", "left")
            .select("request_num", "client_id", "store_id", "date_and_time", "status", "store_name"))


def client_reviews(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every client's reviews with the reviewed product's description."""
    t = shop_tables(spark, source)
    product = t.product.select(F.col("code").alias("product_code"), "description")
    return (t.review.filter(F.col("client_id").isNotNull())
            .select("review_id", "client_id", "product_code", "rating", "comment", "review_date")
            .join(product, "product_code", "left")
            .select("review_id", "client_id", "product_code", "rating", "comment", "review_date", "description"))


SHIPPING = "5.00"


def checkout_totals(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Each order's lines taken as a cart: subtotal, flat shipping when anything
    is bought, total."""
    t = shop_tables(spark, source)
    subtotal = zero_sum(F.col("amount").cast("decimal(31,2)"))
    shipping = F.when(F.col("subtotal") > 0, F.lit(SHIPPING)).otherwise(F.lit("0.00")).cast("decimal(3,2)")
    return (t.shop_order.select("order_num").join(order_amounts(t.order_items), "order_num", "left")
            .select("order_num", subtotal.alias("subtotal"))
            .withColumn("shipping", shipping)
            .withColumn("total", (F.col("subtotal") + F.col("shipping")).cast("decimal(32,2)")))


def cart_merge(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Cart lines of the same product merged: quantities add up (at least 1),
    the first line's price is kept, and the number of merged lines."""
    t = shop_tables(spark, source)
    return (t.order_items.filter(F.col("order_num").isNotNull() & F.col("product_code").isNotNull())
            .groupBy("order_num", "product_code")
            .agg(F.greatest(F.sum("quantity"), F.lit(1)).cast("bigint").alias("quantity"),
                 F.min_by("price", "item_id").alias("price"), rows().alias("lines")))


def item_price_drift(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Order lines sold at a price other than the product's current price."""
    t = shop_tables(spark, source)
    product = t.product.select(F.col("code").alias("product_code"), F.col("price").alias("current_price"))
    return (t.order_items.select("item_id", "order_num", "product_code", F.col("price").alias("line_price"))
            .join(product, "product_code")
            .filter(F.col("line_price") != F.col("current_price"))
            .select("item_id", "order_num", "product_code", "line_price", "current_price",
                    (F.col("line_price") - F.col("current_price")).cast("decimal(11,2)").alias("diff")))


def owned_stores(t: ShopTables) -> DataFrame:
    """(personal_id, store_id) of every owner: a person other than the admin
    with a BOSS permission row owns the store named by the id's first three
    characters."""
    bosses = t.permissions.filter(F.col("type") == "BOSS").select(F.col("personal_id").alias("id"))
    return (t.personal.select("id").filter(F.col("id") != ADMIN_ID).join(bosses, "id", "left_semi")
            .select(F.col("id").alias("personal_id"), F.left("id", F.lit(3)).alias("store_id")))


def scope_to_owner(rows_df: DataFrame, t: ShopTables, person_id: str, store_col: str = "store_id") -> DataFrame:
    """Keep only rows of stores the given person owns (a semi join); empty for
    a non-owner and for the admin."""
    stores = owned_stores(t).filter(F.col("personal_id") == person_id).select(F.col("store_id").alias("_owned"))
    return rows_df.join(stores, F.col(store_col) == F.col("_owned"), "left_semi")


def owner_scope(spark: SparkSession, source: str | ShopTables, person_id: str = "001001") -> DataFrame:
    """The orders an owner may see: those of the stores the person owns."""
    t = shop_tables(spark, source)
    return scope_to_owner(t.shop_order.select("order_num", "store_id"), t, person_id)


OPEN_STATUSES = ["pending", "processing"]


def production_backlog(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """What stores must still make: products of which open orders want more units than are available."""
    t = shop_tables(spark, source)
    waiting = t.shop_order.filter(F.col("status").isin(OPEN_STATUSES)).select("order_num", "order_date")
    # one row per order and product first, so a best seller's orders are counted without a distinct set of them
    wanted = (t.order_items.filter("product_code is not null").groupBy("order_num", F.col("product_code").alias("code"))
              .agg(F.sum("quantity").alias("units")).join(waiting, "order_num")
              .groupBy("code").agg(F.sum("units").alias("ordered"), F.count("*").alias("orders"), F.min("order_date").alias("oldest_order")))
    return (t.product.join(wanted, "code").filter("ordered > availability")
            .select("id", "code", "store_id", "availability", "ordered", (F.col("ordered") - F.col("availability")).alias("to_make"),
                    "orders", "oldest_order"))


# SQL (DuckDB dialect) stating what each query returns; the tests compare the queries with it.

_LISTED_SQL = """
SELECT i.item_id, i.order_num, i.product_code, i.quantity, i.price, p.description
FROM order_items i JOIN product p ON p.code = i.product_code WHERE i.order_num IS NOT NULL
"""

ORDER_TOTALS_SQL = f"""
SELECT o.order_num, coalesce(l.n, 0) AS listed_lines, CAST(coalesce(l.total, 0) AS DECIMAL(31,2)) AS total
FROM shop_order o LEFT JOIN (SELECT order_num, count(*) AS n, sum(price * quantity) AS total
                             FROM ({_LISTED_SQL}) x GROUP BY order_num) l ON l.order_num = o.order_num
"""

ALL_ORDERS_SQL = """
SELECT o.order_num, o.order_date, o.status, c.first_name || ' ' || c.last_name AS client_name, s.name AS store_name
FROM shop_order o JOIN client c ON c.client_id = o.client_id JOIN store s ON s.store_id = o.store_id
"""

ORDERS_ALL_SQL = """
SELECT o.order_num, o.order_date, o.status, o.client_id, o.store_id, c.first_name, c.last_name, s.name AS store_name
FROM shop_order o LEFT JOIN client c ON c.client_id = o.client_id LEFT JOIN store s ON s.store_id = o.store_id
"""

_ITEMS_SQL = f"""
SELECT order_num, list({{'item_id': item_id, 'product_code': product_code, 'description': description,
                         'quantity': quantity, 'price': price}} ORDER BY item_id) AS items
FROM ({_LISTED_SQL}) x GROUP BY order_num
"""

_NO_ITEMS = ("CAST([] AS STRUCT(item_id BIGINT, product_code VARCHAR, description VARCHAR, quantity INTEGER, "
             "price DECIMAL(10,2))[])")

CLIENT_ORDERS_SQL = f"""
SELECT o.order_num, o.client_id, o.store_id, o.order_date, o.status, s.name AS store_name,
       coalesce(i.items, {_NO_ITEMS}) AS items
FROM shop_order o JOIN store s ON s.store_id = o.store_id LEFT JOIN ({_ITEMS_SQL}) i ON i.order_num = o.order_num
WHERE o.client_id IS NOT NULL
"""

STORE_ORDERS_SQL = f"""
SELECT o.order_num, o.store_id, o.client_id, o.order_date, o.status, c.first_name, c.last_name,
       coalesce(i.items, {_NO_ITEMS}) AS items
FROM shop_order o JOIN client c ON c.client_id = o.client_id
LEFT JOIN ({_ITEMS_SQL}) i ON i.order_num = o.order_num
WHERE o.store_id IS NOT NULL
"""

REVIEWABLE_ORDERS_SQL = """
SELECT o.order_num, o.client_id, i.item_id, i.product_code
FROM shop_order o JOIN order_items i ON i.order_num = o.order_num
WHERE o.status = 'delivered' AND o.client_id IS NOT NULL
  AND i.item_id = (SELECT min(j.item_id) FROM order_items j WHERE j.order_num = o.order_num)
"""

_TASKS_SQL = """
SELECT store_id, 'order' AS kind, order_num AS id, client_id, order_date AS at FROM shop_order
WHERE status = 'pending' AND store_id IS NOT NULL
UNION ALL
SELECT store_id, 'request', request_num, client_id, date_and_time FROM request
WHERE status = 'pending' AND store_id IS NOT NULL
UNION ALL
SELECT o.store_id, 'refund', r.refund_id, o.client_id, r.request_date FROM refund r
JOIN shop_order o ON o.order_num = r.order_num WHERE r.status = 'pending' AND o.store_id IS NOT NULL
"""

PENDING_ONLY_SQL = """
SELECT 'order' AS kind, order_num AS id, order_date AS at FROM shop_order WHERE status = 'pending'
UNION ALL SELECT 'request', request_num, date_and_time FROM request WHERE status = 'pending'
UNION ALL SELECT 'refund', refund_id, request_date FROM refund WHERE status = 'pending'
"""

EMPLOYEE_TASKS_SQL = f"""
SELECT t.store_id, t.kind, t.id, t.client_id, c.first_name, c.last_name, t.at
FROM ({_TASKS_SQL}) t JOIN client c ON c.client_id = t.client_id
"""

TASK_COUNTS_SQL = f"""
WITH k AS (SELECT t.store_id, t.kind FROM ({_TASKS_SQL}) t JOIN client c ON c.client_id = t.client_id)
SELECT s.store_id,
  (SELECT count(*) FROM k WHERE k.store_id = s.store_id AND kind = 'order') AS pending_orders,
  (SELECT count(*) FROM k WHERE k.store_id = s.store_id AND kind = 'request') AS pending_requests,
  (SELECT count(*) FROM k WHERE k.store_id = s.store_id AND kind = 'refund') AS pending_refunds,
  (SELECT count(*) FROM k WHERE k.store_id = s.store_id) AS total
FROM store s
"""

STORE_REQUESTS_SQL = """
SELECT r.request_num, r.store_id, r.date_and_time, r.status, r.problem, c.first_name, c.last_name
FROM request r LEFT JOIN client c ON c.client_id = r.client_id WHERE r.store_id IS NOT NULL
"""

STORE_REFUNDS_SQL = """
SELECT r.refund_id, r.order_num, o.store_id, o.client_id, r.amount, r.status, r.request_date, r.processed_date
FROM refund r JOIN shop_order o ON o.order_num = r.order_num WHERE o.store_id IS NOT NULL
"""

CLIENT_REQUESTS_SQL = """
SELECT r.request_num, r.client_id, r.store_id, r.date_and_time, r.status, s.name AS store_name
FROM request r LEFT JOIN store s ON s.store_id = r.store_id WHERE r.client_id IS NOT NULL
"""

CLIENT_REVIEWS_SQL = """
SELECT r.review_id, r.client_id, r.product_code, r.rating, r.comment, r.review_date, p.description
FROM review r LEFT JOIN product p ON p.code = r.product_code WHERE r.client_id IS NOT NULL
"""

CHECKOUT_TOTALS_SQL = """
WITH s AS (SELECT o.order_num, CAST(coalesce(sum(i.price * i.quantity), 0) AS DECIMAL(31,2)) AS subtotal
           FROM shop_order o LEFT JOIN order_items i ON i.order_num = o.order_num GROUP BY o.order_num)
SELECT order_num, subtotal, CAST(CASE WHEN subtotal > 0 THEN 5.00 ELSE 0.00 END AS DECIMAL(3,2)) AS shipping,
       CAST(subtotal + CASE WHEN subtotal > 0 THEN 5.00 ELSE 0.00 END AS DECIMAL(32,2)) AS total
FROM s
"""

CART_MERGE_SQL = """
SELECT order_num, product_code, greatest(sum(quantity), 1) AS quantity, arg_min(price, item_id) AS price,
       count(*) AS lines
FROM order_items WHERE order_num IS NOT NULL AND product_code IS NOT NULL GROUP BY order_num, product_code
"""

ITEM_PRICE_DRIFT_SQL = """
SELECT i.item_id, i.order_num, i.product_code, i.price AS line_price, p.price AS current_price,
       CAST(i.price - p.price AS DECIMAL(11,2)) AS diff
FROM order_items i JOIN product p ON p.code = i.product_code WHERE i.price <> p.price
"""

OWNER_SCOPE_SQL = """
SELECT o.order_num, o.store_id FROM shop_order o
WHERE o.store_id = substr('001001', 1, 3) AND '001001' <> '000000'
  AND EXISTS (SELECT 1 FROM personal p WHERE p.id = '001001')
  AND EXISTS (SELECT 1 FROM permissions m WHERE m.personal_id = '001001' AND m.type = 'BOSS')
"""

PRODUCTION_BACKLOG_SQL = """
SELECT p.id, p.code, p.store_id, p.availability, sum(i.quantity) AS ordered, sum(i.quantity) - p.availability AS to_make,
  count(DISTINCT o.order_num) AS orders, min(o.order_date) AS oldest_order
FROM product p JOIN order_items i ON i.product_code = p.code JOIN shop_order o USING (order_num)
WHERE o.status IN ('pending', 'processing') GROUP BY p.id, p.code, p.store_id, p.availability HAVING sum(i.quantity) > p.availability
"""
