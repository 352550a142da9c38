"""Reports and analytics over orders, clients, reviews and the audit log.

Fact tables are reduced to their grouping key before any join (lines per
order, orders per store and day, refunds per order), so joins meet small
aggregates; ranking runs over aggregated rows per month or store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions.columns import line_amount, month_start, ratio, rows, utc_date, zero_sum
from stallwise.operators.ranking import top_n_per_group
from stallwise.operators.timejoin import earliest_within, sessions
from stallwise.plans.people import distinct_log_rows, registration_attempts
from stallwise.plans.stats import order_amounts
from stallwise.sources.tables import ShopTables, shop_tables

MONEY_SUM = "decimal(31,2)"


def admin_totals(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """The admin page's four totals as the shop's lists count them: users
    (clients + staff), stores, orders with existing client and store, products
    with existing category and store. One row; each total is a scalar
    aggregate, no join of the totals to each other."""
    t = shop_tables(spark, source)
    users = t.client.agg(rows()).scalar() + t.personal.agg(rows()).scalar()
    stores = t.store.agg(rows()).scalar()
    orders = (t.shop_order.select("client_id", "store_id")
              .join(t.client.select("client_id"), "client_id", "left_semi")
              .join(t.store.select("store_id"), "store_id", "left_semi").agg(rows()).scalar())
    products = (t.product.select("category_id", "store_id")
                .join(t.category.select("category_id"), "category_id", "left_semi")
                .join(t.store.select("store_id"), "store_id", "left_semi").agg(rows()).scalar())
    return spark.range(1).select(users.cast("bigint").alias("users"), stores.cast("bigint").alias("stores"),
                                 orders.cast("bigint").alias("orders"), products.cast("bigint").alias("products"))


def client_stats(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """For every client: orders, money spent on all their order lines, and
    orders pending / delivered (exact status text)."""
    t = shop_tables(spark, source)
    per_client = (t.shop_order.filter(F.col("client_id").isNotNull()).select("order_num", "client_id", "status")
                  .join(order_amounts(t.order_items), "order_num", "left")
                  .groupBy("client_id")
                  .agg(rows().alias("total_orders"), F.sum("amount").alias("total_spent"),
                       F.count(F.when(F.col("status") == "pending", 1)).alias("pending_orders"),
                       F.count(F.when(F.col("status") == "delivered", 1)).alias("delivered_orders")))
    out = t.client.select("client_id").join(per_client, "client_id", "left")
    return out.select("client_id",
                      F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                      zero_sum(F.col("total_spent").cast(MONEY_SUM)).alias("total_spent"),
                      F.coalesce("pending_orders", F.lit(0)).cast("bigint").alias("pending_orders"),
                      F.coalesce("delivered_orders", F.lit(0)).cast("bigint").alias("delivered_orders"))


def _daily_store_sales(t: ShopTables) -> DataFrame:
    """Orders and revenue per (store, UTC day)."""
    return (t.shop_order.filter(F.col("store_id").isNotNull()).select("order_num", "store_id", "order_date")
            .join(order_amounts(t.order_items), "order_num", "left")
            .groupBy("store_id", utc_date("order_date").alias("day"))
            .agg(rows().alias("orders"), F.sum("amount").alias("revenue")))


def _daily_store_refunds(t: ShopTables) -> DataFrame:
    """Refund count and amount per (store of the order, UTC day of request)."""
    orders = t.shop_order.filter(F.col("store_id").isNotNull()).select("order_num", "store_id")
    return (t.refund.select("order_num", "amount", "request_date").join(orders, "order_num")
            .groupBy("store_id", utc_date("request_date").alias("day"))
            .agg(rows().alias("refunds"), F.sum("amount").alias("refunded")))


def period_report(t: ShopTables, periods: DataFrame) -> DataFrame:
    """Sales of each report period: orders, revenue and refunds of the store
    between period_start and period_end (UTC dates, inclusive).

    periods: (store_id, period_start, period_end). Orders and refunds are first
    reduced to one row per store and day, then matched to the periods by store
    (equi key) and day range, so the large tables never meet the periods row
    by row."""
    p = periods.select("store_id", "period_start", "period_end")

    def in_period(daily: DataFrame, measures: list[str]) -> DataFrame:
        d = daily.select(F.col("store_id").alias("_s"), F.col("day").alias("_d"), *measures)
        return (p.join(d, (F.col("store_id") == F.col("_s")) & F.col("_d").between(F.col("period_start"),
                                                                                   F.col("period_end")))
                .groupBy("store_id", "period_start", "period_end").agg(*[F.sum(m).alias(m) for m in measures]))

    sales = in_period(_daily_store_sales(t), ["orders", "revenue"])
    refunds = in_period(_daily_store_refunds(t), ["refunds", "refunded"])
    keys = ["store_id", "period_start", "period_end"]
    return (p.join(sales, keys, "left").join(refunds, keys, "left")
            .select("store_id", "period_start", "period_end",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    zero_sum(F.col("revenue").cast(MONEY_SUM)).alias("revenue"),
                    F.coalesce("refunds", F.lit(0)).cast("bigint").alias("refunds"),
                    zero_sum(F.col("refunded").cast("decimal(20,2)"), "decimal(20,2)").alias("refunded")))


def monthly_periods(store: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """One report period per store and calendar month between two months
    ('YYYY-MM'), first to last day."""
    months = F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
                        F.expr("interval 1 month"))
    return (store.select("store_id", F.explode(months).alias("period_start"))
            .withColumn("period_end", F.last_day("period_start")))


def admin_reports(spark: SparkSession, source: str | ShopTables, date_from: str = "2025-01-01",
                  date_to: str = "2025-12-31") -> DataFrame:
    """Per day between two dates (inclusive, every day present): client
    registrations, orders (whatever their client or store) and their revenue."""
    t = shop_tables(spark, source)
    lo, hi = F.to_date(F.lit(date_from)), F.to_date(F.lit(date_to))
    days = spark.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    regs = (t.client.select(utc_date("created_at").alias("day")).filter(F.col("day").between(lo, hi))
            .groupBy("day").agg(rows().alias("registrations")))
    orders = (t.shop_order.select("order_num", utc_date("order_date").alias("day"))
              .filter(F.col("day").between(lo, hi))
              .join(order_amounts(t.order_items), "order_num", "left")
              .groupBy("day").agg(rows().alias("orders"), F.sum("amount").alias("revenue")))
    return (days.join(regs, "day", "left").join(orders, "day", "left")
            .select("day", F.coalesce("registrations", F.lit(0)).cast("bigint").alias("registrations"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    zero_sum(F.col("revenue").cast(MONEY_SUM)).alias("revenue")))


def audit_action_counts(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """How often each audited action happened per UTC day, and by how many
    distinct users."""
    t = shop_tables(spark, source)
    logs = distinct_log_rows(t.audit_log.select("log_id", "action", "user_id", "created_at"))
    return (logs.groupBy(utc_date("created_at").alias("day"), "action")
            .agg(rows().alias("n"), F.count_distinct("user_id").alias("users")))


def top_products_by_revenue(spark: SparkSession, source: str | ShopTables, n: int = 10) -> DataFrame:
    """The n products earning most in each store's orders (ties by code)."""
    t = shop_tables(spark, source)
    orders = t.shop_order.filter(F.col("store_id").isNotNull()).select("order_num", "store_id")
    per_order_product = (t.order_items.filter(F.col("product_code").isNotNull() & F.col("order_num").isNotNull())
                         .groupBy("order_num", "product_code").agg(F.sum(line_amount()).alias("amount")))
    revenue = (per_order_product.join(orders, "order_num")
               .groupBy("store_id", "product_code").agg(F.sum("amount").cast(MONEY_SUM).alias("revenue")))
    return (top_n_per_group(revenue, ["store_id"], [F.col("revenue").desc(), F.col("product_code").asc()], n)
            .select("store_id", F.col("rank").cast("int").alias("rank"), "product_code", "revenue"))


def category_sales_rollup(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Revenue by category with subtotals per top-level category and a grand
    total (a rollup). Lines are summed per product before meeting the product
    and category tables."""
    t = shop_tables(spark, source)
    per_product = (t.order_items.filter(F.col("product_code").isNotNull())
                   .groupBy("product_code").agg(F.sum(line_amount()).alias("amount"), rows().alias("n")))
    cat = t.category.select("category_id", "parent_category_id")
    parents = t.category.select(F.col("category_id").alias("parent_category_id"), F.lit(True).alias("_parent_ok"))
    top = (cat.join(parents, "parent_category_id", "left")
           .select("category_id", F.when(F.col("_parent_ok"), F.col("parent_category_id"))
                   .otherwise(F.col("category_id")).alias("top_id")))
    lines = (per_product.join(t.product.select(F.col("code").alias("product_code"), "category_id"), "product_code")
             .join(top, "category_id"))
    return (lines.rollup("top_id", "category_id")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.sum("n").cast("bigint").alias("lines"))
            .select("top_id", "category_id", "revenue", "lines"))


def store_monthly_rank(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Stores ranked by revenue within each UTC month (equal revenue, equal
    rank). The window is per month over at most one row per store."""
    t = shop_tables(spark, source)
    monthly = (t.shop_order.filter(F.col("store_id").isNotNull())
               .select("order_num", "store_id", month_start("order_date").alias("month"))
               .join(order_amounts(t.order_items), "order_num", "left")
               .groupBy("month", "store_id")
               .agg(zero_sum(F.sum("amount").cast(MONEY_SUM)).alias("revenue")))
    return monthly.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy(F.col("revenue").desc()))
                              .cast("int"))


def client_cohort_retention(spark: SparkSession, source: str | ShopTables, last_month: str = "2026-12") -> DataFrame:
    """Share of each registration-month cohort that ordered in each later month
    k = 0, 1, ... up to ``last_month``; months without activity included."""
    t = shop_tables(spark, source)
    end = F.to_date(F.lit(last_month + "-01"))
    clients = t.client.filter(F.col("created_at").isNotNull()).select(
        "client_id", month_start("created_at").alias("cohort_month"))
    sizes = clients.groupBy("cohort_month").agg(rows().alias("clients"))
    grid = (sizes.filter(F.col("cohort_month") <= end)
            .withColumn("k", F.explode(F.sequence(F.lit(0), F.months_between(end, "cohort_month").cast("int")))))
    active_months = (t.shop_order.filter(F.col("client_id").isNotNull())
                     .select("client_id", month_start("order_date").alias("order_month")).distinct())
    active = (active_months.join(clients, "client_id")
              .withColumn("k", F.months_between("order_month", "cohort_month").cast("int"))
              .filter((F.col("k") >= 0) & (F.col("order_month") <= end))
              .groupBy("cohort_month", "k").agg(rows().alias("active")))
    return (grid.join(active, ["cohort_month", "k"], "left")
            .select("cohort_month", F.col("k").cast("int").alias("k"), F.col("clients").cast("bigint").alias("clients"),
                    F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
            .withColumn("rate", ratio(F.col("active"), F.col("clients"))))


def repeat_purchase_rate(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Per store: distinct buying clients and how many ordered twice or more."""
    t = shop_tables(spark, source)
    per_client = (t.shop_order.filter(F.col("store_id").isNotNull() & F.col("client_id").isNotNull())
                  .groupBy("store_id", "client_id").agg(rows().alias("n")))
    return (per_client.groupBy("store_id")
            .agg(rows().alias("buyers"), F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_buyers"))
            .withColumn("rate", ratio(F.col("repeat_buyers"), F.col("buyers"))))


def refund_rate_by_store(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Per store: orders, orders with a refund request, cost of approved
    refunds (status exactly 'approved'), and the share of refunded orders."""
    t = shop_tables(spark, source)
    per_order = (t.refund.filter(F.col("order_num").isNotNull()).groupBy("order_num")
                 .agg(F.sum(F.when(F.col("status") == "approved", F.col("amount"))).alias("approved"))
                 .withColumn("refunded", F.lit(1)))
    per_store = (t.shop_order.filter(F.col("store_id").isNotNull()).select("order_num", "store_id")
                 .join(per_order, "order_num", "left")
                 .groupBy("store_id")
                 .agg(rows().alias("orders"), F.count("refunded").alias("refunded_orders"),
                      F.sum("approved").alias("approved_amount")))
    return (t.store.select("store_id").join(per_store, "store_id", "left")
            .select("store_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("refunded_orders", F.lit(0)).cast("bigint").alias("refunded_orders"),
                    zero_sum(F.col("approved_amount").cast("decimal(20,2)"), "decimal(20,2)").alias("approved_amount"))
            .withColumn("rate", ratio(F.col("refunded_orders"), F.col("orders"))))


def approx_distinct_clients(spark: SparkSession, source: str | ShopTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ordering clients per store (HyperLogLog++): a
    fixed-size sketch per store instead of a distinct shuffle of all pairs."""
    t = shop_tables(spark, source)
    return (t.shop_order.filter(F.col("store_id").isNotNull() & F.col("client_id").isNotNull())
            .groupBy("store_id").agg(F.approx_count_distinct("client_id", rsd).cast("bigint").alias("clients_approx")))


def order_value_quantiles(spark: SparkSession, source: str | ShopTables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of order value per store, from a
    bounded-size quantile sketch per store."""
    t = shop_tables(spark, source)
    values = (t.shop_order.filter(F.col("store_id").isNotNull()).select("order_num", "store_id")
              .join(order_amounts(t.order_items), "order_num", "left")
              .select("store_id", F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("v")))
    return (values.groupBy("store_id")
            .agg(rows().alias("orders"),
                 F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_q"))
            .select("store_id", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def product_co_purchase(spark: SparkSession, source: str | ShopTables, min_orders: int = 5) -> DataFrame:
    """Pairs of products found together in at least ``min_orders`` orders.

    A pair can only reach the threshold when both products do, so lines are
    first cut to products with at least ``min_orders`` lines. What is left is
    dealt to its orders once; pairs are formed inside each order from its
    distinct products, and counted with partial aggregation."""
    t = shop_tables(spark, source)
    lines = (t.order_items.filter(F.col("order_num").isNotNull() & F.col("product_code").isNotNull())
             .select("order_num", "product_code"))
    frequent = lines.groupBy("product_code").agg(rows().alias("n")).filter(F.col("n") >= min_orders)
    kept = lines.join(frequent.select("product_code"), "product_code", "left_semi")
    baskets = kept.repartition("order_num").groupBy("order_num").agg(F.collect_set("product_code").alias("products"))
    return (baskets.select("products", F.explode("products").alias("product_a"))
            .select("product_a", F.explode("products").alias("product_b"))
            .filter(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(rows().alias("orders"))
            .filter(F.col("orders") >= min_orders))


def client_rfm_segments(spark: SparkSession, source: str | ShopTables, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Recency (days since the last order), frequency (orders) and money spent
    per client, with a marketing segment: lapsed, loyal, new or regular."""
    t = shop_tables(spark, source)
    as_of_ts = F.to_timestamp(F.lit(as_of))
    per_client = (t.shop_order.filter(F.col("client_id").isNotNull()).select("order_num", "client_id", "order_date")
                  .join(order_amounts(t.order_items), "order_num", "left")
                  .groupBy("client_id")
                  .agg(F.max("order_date").alias("last_order"), rows().alias("frequency"),
                       F.sum("amount").alias("monetary")))
    recency = F.floor((F.unix_micros(as_of_ts) - F.unix_micros("last_order")) / F.lit(86_400_000_000)).cast("int")
    segment = (F.when(F.col("recency_days") > 365, "lapsed")
               .when((F.col("frequency") >= 5) & (F.col("recency_days") <= 90), "loyal")
               .when(F.col("frequency") == 1, "new").otherwise("regular"))
    return (per_client.select("client_id", recency.alias("recency_days"), F.col("frequency").cast("bigint"),
                              zero_sum(F.col("monetary").cast(MONEY_SUM)).alias("monetary"))
            .withColumn("segment", segment))


CONFIRM_SECONDS = 30


def normalised(c) -> F.Column:
    """Lower-cased e-mail without surrounding white space."""
    return F.lower(F.trim(c))


def registration_successes(t: ShopTables) -> DataFrame:
    """(email, created_at) of every client registration success, the e-mail
    being that of the client named by resource_id."""
    clients = t.client.select(F.col("client_id").cast("string").alias("resource_id"), "email")
    return (distinct_log_rows(t.audit_log.filter((F.col("action") == "REGISTER_SUCCESS")
                                                 & (F.col("resource_type") == "client"))
                              .select("log_id", "resource_id", "created_at"))
            .join(clients, "resource_id")
            .select(normalised(F.col("email")).alias("email"), "created_at"))


def registration_outcomes(t: ShopTables, within_seconds: int = CONFIRM_SECONDS) -> DataFrame:
    """Every registration attempt with its earliest success within the limit
    (inclusive): (log_id, email, attempt_at, confirmed, confirmed_at)."""
    attempts = registration_attempts(t.audit_log).withColumn("email", normalised(F.col("email")))
    matched = earliest_within(attempts, registration_successes(t), "email", "attempt_at", "created_at",
                              within_seconds, "log_id", "confirmed_at")
    return matched.select("log_id", "email", "attempt_at", F.col("confirmed_at").isNotNull().alias("confirmed"),
                          "confirmed_at")


def registration_funnel(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Per UTC day: registration attempts, confirmed in time, expired."""
    t = shop_tables(spark, source)
    return (registration_outcomes(t).groupBy(utc_date("attempt_at").alias("day"))
            .agg(rows().alias("attempts"), F.count(F.when(F.col("confirmed"), 1)).alias("confirmed"))
            .withColumn("expired", F.col("attempts") - F.col("confirmed")))


def client_sessions(spark: SparkSession, source: str | ShopTables, gap_minutes: int = 30) -> DataFrame:
    """Sessions of activity per user: audit rows no more than 30 minutes apart."""
    t = shop_tables(spark, source)
    logs = distinct_log_rows(t.audit_log.filter(F.col("user_id").isNotNull())
                             .select("log_id", "user_id", "created_at"))
    return sessions(logs, "user_id", "created_at", "log_id", gap_minutes)


def login_failure_bursts(spark: SparkSession, source: str | ShopTables, threshold: int = 3,
                         window: str = "10 minutes") -> DataFrame:
    """Addresses with ``threshold`` or more failed logins in one epoch-aligned
    ten-minute window."""
    t = shop_tables(spark, source)
    fails = distinct_log_rows(t.audit_log.filter((F.col("action") == "LOGIN_FAILED") & F.col("ip_address").isNotNull())
                              .select("log_id", "ip_address", "created_at"))
    return (fails.groupBy("ip_address", F.window("created_at", window).alias("w"))
            .agg(rows().alias("failures")).filter(F.col("failures") >= threshold)
            .select("ip_address", F.col("w.start").alias("window_start"), "failures"))


PRODUCT_ACTIONS = ("PRODUCT_ADDED", "PRODUCT_UPDATED", "PRODUCT_DELETED")


def change_log(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Product change history from the audit log: who added, updated or
    deleted which product and when."""
    t = shop_tables(spark, source)
    logs = distinct_log_rows(t.audit_log.filter(F.col("action").isin(*PRODUCT_ACTIONS))
                             .select("log_id", "action", "resource_id", "user_id", "created_at"))
    products = t.product.select(F.col("id").alias("_pid"), F.col("code").alias("_added_code"))
    return (logs.join(products, (F.col("action") == "PRODUCT_ADDED") & (F.col("resource_id") == F.col("_pid")), "left")
            .select("log_id",
                    F.when(F.col("action") == "PRODUCT_ADDED", F.col("_added_code"))
                    .otherwise(F.col("resource_id")).alias("code"),
                    "action", F.col("user_id").alias("changed_by"), F.col("created_at").alias("changed_at")))


# SQL (DuckDB dialect) stating what each query returns; the tests compare the queries with it.

ADMIN_TOTALS_SQL = """
SELECT (SELECT count(*) FROM client) + (SELECT count(*) FROM personal) AS users,
       (SELECT count(*) FROM store) AS stores,
       (SELECT count(*) FROM shop_order o WHERE o.client_id IN (SELECT client_id FROM client)
          AND o.store_id IN (SELECT store_id FROM store)) AS orders,
       (SELECT count(*) FROM product p WHERE p.category_id IN (SELECT category_id FROM category)
          AND p.store_id IN (SELECT store_id FROM store)) AS products
"""

_ORDER_VALUE_SQL = """
SELECT o.*, coalesce((SELECT sum(i.price * i.quantity) FROM order_items i WHERE i.order_num = o.order_num), 0)
  AS amount
FROM shop_order o
"""

CLIENT_STATS_SQL = f"""
SELECT c.client_id, count(o.order_num) AS total_orders, CAST(coalesce(sum(o.amount), 0) AS DECIMAL(31,2)) AS total_spent,
       count(*) FILTER (WHERE o.status = 'pending') AS pending_orders,
       count(*) FILTER (WHERE o.status = 'delivered') AS delivered_orders
FROM client c LEFT JOIN ({_ORDER_VALUE_SQL}) o ON o.client_id = c.client_id GROUP BY c.client_id
"""

ADMIN_REPORTS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-01-01', DATE '2025-12-31',
                                                                  INTERVAL 1 DAY) g(d))
SELECT day,
  (SELECT count(*) FROM client c WHERE CAST(c.created_at AS DATE) = days.day) AS registrations,
  (SELECT count(*) FROM shop_order o WHERE CAST(o.order_date AS DATE) = days.day) AS orders,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(31,2)) FROM ({_ORDER_VALUE_SQL}) o
   WHERE CAST(o.order_date AS DATE) = days.day) AS revenue
FROM days
"""

AUDIT_ACTION_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS day, action, count(*) AS n, count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT * FROM audit_log) a GROUP BY ALL
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (SELECT o.store_id, i.product_code, sum(i.price * i.quantity) AS revenue
           FROM order_items i JOIN shop_order o ON o.order_num = i.order_num
           WHERE i.product_code IS NOT NULL AND o.store_id IS NOT NULL GROUP BY ALL)
SELECT store_id, CAST(rk AS INT) AS rank, product_code, CAST(revenue AS DECIMAL(31,2)) AS revenue
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY revenue DESC, product_code) AS rk FROM r) x
WHERE rk <= 10
"""

CATEGORY_SALES_ROLLUP_SQL = """
WITH top AS (SELECT c.category_id, CASE WHEN p.category_id IS NOT NULL THEN c.parent_category_id
                                        ELSE c.category_id END AS top_id
             FROM category c LEFT JOIN category p ON p.category_id = c.parent_category_id),
l AS (SELECT t.top_id, t.category_id, i.price * i.quantity AS amount
      FROM order_items i JOIN product pr ON pr.code = i.product_code JOIN top t ON t.category_id = pr.category_id)
SELECT top_id, category_id, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue, count(*) AS lines
FROM l GROUP BY ROLLUP (top_id, category_id)
"""

STORE_MONTHLY_RANK_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, store_id,
                  CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
           FROM ({_ORDER_VALUE_SQL}) o WHERE store_id IS NOT NULL GROUP BY ALL)
SELECT month, store_id, revenue, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INT) AS rank FROM m
"""

CLIENT_COHORT_RETENTION_SQL = """
WITH c AS (SELECT client_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month FROM client
           WHERE created_at IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS clients FROM c GROUP BY ALL),
grid AS (SELECT cohort_month, clients, CAST(k AS INT) AS k FROM sizes,
         generate_series(0, date_diff('month', cohort_month, DATE '2026-12-01')) g(k)
         WHERE cohort_month <= DATE '2026-12-01'),
act AS (SELECT DISTINCT o.client_id, CAST(date_trunc('month', o.order_date) AS DATE) AS m FROM shop_order o
        WHERE o.client_id IS NOT NULL)
SELECT g.cohort_month, g.k, g.clients,
  (SELECT count(*) FROM act a JOIN c ON c.client_id = a.client_id
   WHERE c.cohort_month = g.cohort_month AND a.m = g.cohort_month + to_months(g.k)) AS active,
  CAST((SELECT count(*) FROM act a JOIN c ON c.client_id = a.client_id
   WHERE c.cohort_month = g.cohort_month AND a.m = g.cohort_month + to_months(g.k)) AS DOUBLE) / g.clients AS rate
FROM grid g
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH p AS (SELECT store_id, client_id, count(*) AS n FROM shop_order
           WHERE store_id IS NOT NULL AND client_id IS NOT NULL GROUP BY ALL)
SELECT store_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM p GROUP BY store_id
"""

REFUND_RATE_BY_STORE_SQL = """
SELECT s.store_id,
  (SELECT count(*) FROM shop_order o WHERE o.store_id = s.store_id) AS orders,
  (SELECT count(*) FROM shop_order o WHERE o.store_id = s.store_id
     AND EXISTS (SELECT 1 FROM refund r WHERE r.order_num = o.order_num)) AS refunded_orders,
  (SELECT CAST(coalesce(sum(r.amount), 0) AS DECIMAL(20,2)) FROM refund r JOIN shop_order o ON o.order_num = r.order_num
   WHERE o.store_id = s.store_id AND r.status = 'approved') AS approved_amount,
  coalesce(CAST((SELECT count(*) FROM shop_order o WHERE o.store_id = s.store_id
     AND EXISTS (SELECT 1 FROM refund r WHERE r.order_num = o.order_num)) AS DOUBLE)
   / nullif((SELECT count(*) FROM shop_order o WHERE o.store_id = s.store_id), 0), 0.0) AS rate
FROM store s
"""

PRODUCT_CO_PURCHASE_SQL = """
WITH b AS (SELECT DISTINCT order_num, product_code FROM order_items
           WHERE order_num IS NOT NULL AND product_code IS NOT NULL)
SELECT a.product_code AS product_a, c.product_code AS product_b, count(*) AS orders
FROM b a JOIN b c ON a.order_num = c.order_num AND a.product_code < c.product_code
GROUP BY ALL HAVING count(*) >= 5
"""

CLIENT_RFM_SEGMENTS_SQL = f"""
WITH p AS (SELECT client_id, max(order_date) AS last_order, count(*) AS frequency,
                  CAST(coalesce(sum(amount), 0) AS DECIMAL(31,2)) AS monetary
           FROM ({_ORDER_VALUE_SQL}) o WHERE client_id IS NOT NULL GROUP BY client_id),
r AS (SELECT *, CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00') - epoch_us(last_order)) / 86400000000.0)
             AS INT) AS recency_days FROM p)
SELECT client_id, recency_days, frequency, monetary,
  CASE WHEN recency_days > 365 THEN 'lapsed' WHEN frequency >= 5 AND recency_days <= 90 THEN 'loyal'
       WHEN frequency = 1 THEN 'new' ELSE 'regular' END AS segment
FROM r
"""

REGISTRATION_OUTCOMES_SQL = """
WITH a AS (
  SELECT log_id, lower(trim(CASE
      WHEN action = 'REGISTER_ATTEMPT' AND regexp_matches(details, '^Registration attempt for .* as ', 's')
        THEN regexp_extract(details, '^Registration attempt for (.*) as ', 1, 's')
      WHEN action = 'CLIENT_REGISTER_ATTEMPT' AND starts_with(details, 'Client registration attempt for ')
        THEN substr(details, length('Client registration attempt for ') + 1) END)) AS email,
    created_at AS attempt_at
  FROM (SELECT DISTINCT log_id, action, details, created_at FROM audit_log
        WHERE action IN ('REGISTER_ATTEMPT', 'CLIENT_REGISTER_ATTEMPT')) x),
s AS (SELECT lower(trim(c.email)) AS email, l.created_at
      FROM (SELECT DISTINCT log_id, resource_id, created_at FROM audit_log
            WHERE action = 'REGISTER_SUCCESS' AND resource_type = 'client') l
      JOIN client c ON CAST(c.client_id AS VARCHAR) = l.resource_id)
SELECT a.log_id, a.email, a.attempt_at,
  (SELECT min(s.created_at) FROM s WHERE s.email = a.email AND s.created_at >= a.attempt_at
     AND s.created_at <= a.attempt_at + INTERVAL 30 SECOND) AS confirmed_at
FROM a
"""

REGISTRATION_FUNNEL_SQL = f"""
SELECT CAST(attempt_at AS DATE) AS day, count(*) AS attempts, count(confirmed_at) AS confirmed,
       count(*) - count(confirmed_at) AS expired
FROM ({REGISTRATION_OUTCOMES_SQL}) r GROUP BY ALL
"""

CLIENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT log_id, user_id, created_at FROM audit_log WHERE user_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY created_at, log_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY created_at, log_id) AS sid FROM g)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events
FROM s GROUP BY user_id, sid
"""

LOGIN_FAILURE_BURSTS_SQL = """
SELECT ip_address, to_timestamp(floor(epoch(created_at) / 600) * 600) AS window_start, count(*) AS failures
FROM (SELECT DISTINCT log_id, ip_address, created_at FROM audit_log
      WHERE action = 'LOGIN_FAILED' AND ip_address IS NOT NULL) f
GROUP BY ALL HAVING count(*) >= 3
"""

CHANGE_LOG_SQL = """
SELECT a.log_id, CASE WHEN a.action = 'PRODUCT_ADDED' THEN p.code ELSE a.resource_id END AS code, a.action,
       a.user_id AS changed_by, a.created_at AS changed_at
FROM (SELECT DISTINCT log_id, action, resource_id, user_id, created_at FROM audit_log
      WHERE action IN ('PRODUCT_ADDED', 'PRODUCT_UPDATED', 'PRODUCT_DELETED')) a
LEFT JOIN product p ON a.action = 'PRODUCT_ADDED' AND p.id = a.resource_id
"""

APPROX_DISTINCT_CLIENTS_EXACT_SQL = """
SELECT store_id, count(DISTINCT client_id) AS clients FROM shop_order
WHERE store_id IS NOT NULL AND client_id IS NOT NULL GROUP BY store_id
"""

ORDER_VALUE_QUANTILES_EXACT_SQL = f"""
SELECT store_id, count(*) AS orders, quantile_disc(CAST(amount AS DOUBLE), 0.5) AS p50,
       quantile_disc(CAST(amount AS DOUBLE), 0.9) AS p90
FROM ({_ORDER_VALUE_SQL}) o WHERE store_id IS NOT NULL GROUP BY store_id
"""
