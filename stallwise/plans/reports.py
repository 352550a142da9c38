"""Figures of stored report requests.

Orders and refunds are summed once per store and day. Running totals over the
days then answer any period with two look-ups, however long it is and however
many reports overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions.columns import line_amount, utc_date
from stallwise.sources.tables import ShopTables, shop_tables

FIGURES = {"orders": "long", "revenue": "decimal(31,2)", "refunds": "long", "refunded": "decimal(20,2)"}


def daily_figures(t: ShopTables) -> DataFrame:
    """(store_id, day, orders, revenue, refunds, refunded), zero where only one side has the day."""
    orders = t.shop_order.filter("store_id is not null").select("order_num", "store_id", utc_date("order_date").alias("day"))
    amounts = t.order_items.groupBy("order_num").agg(F.sum(line_amount()).alias("revenue"))
    sold = orders.join(amounts, "order_num", "left").groupBy("store_id", "day").agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    back = (t.refund.select("order_num", "amount", utc_date("request_date").alias("day"))
            .join(orders.select("order_num", "store_id"), "order_num")
            .groupBy("store_id", "day").agg(F.count("*").alias("refunds"), F.sum("amount").alias("refunded")))
    none = [F.lit(0).cast(kind).alias(name) for name, kind in FIGURES.items()]
    return (sold.select("store_id", "day", "orders", "revenue", *none[2:]).union(back.select("store_id", "day", *none[:2], "refunds", "refunded")))


def fill_reports(reports: DataFrame, daily: DataFrame) -> DataFrame:
    """Add a store's figures between start_date and end_date, both included, to every report that names a store."""
    reports = reports.filter("store_id is not null")
    ends = F.explode(F.array("end_date", F.date_sub("start_date", 1))).alias("day")
    none = [F.lit(0).cast(kind).alias(name) for name, kind in FIGURES.items()]
    # each day asked for becomes a row of its own; a store has at most one row a day, so its window stays small
    days = daily.union(reports.select("store_id", ends).distinct().select("store_id", "day", *none))
    days = days.groupBy("store_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES])
    until = Window.partitionBy("store_id").orderBy("day")
    totals = days.select("store_id", "day", F.struct(*[F.sum(c).over(until).alias(c) for c in FIGURES]).alias("totals"))
    last = totals.select("store_id", F.col("day").alias("end_date"), F.col("totals").alias("last"))
    before = totals.select("store_id", F.date_add("day", 1).alias("start_date"), F.col("totals").alias("before"))
    figures = [F.when(F.col("end_date") >= F.col("start_date"), F.col(f"last.{c}") - F.col(f"before.{c}")).otherwise(0).cast(kind).alias(c)
               for c, kind in FIGURES.items()]
    return (reports.join(last, ["store_id", "end_date"], "left").join(before, ["store_id", "start_date"], "left")
            .select("id", "store_id", "start_date", "end_date", *[F.coalesce(f, F.lit(0)).cast(k).alias(c) for f, (c, k) in zip(figures, FIGURES.items())]))


def report_figures(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """id, store_id, start_date, end_date, orders, revenue, refunds, refunded of every stored report request."""
    t = shop_tables(spark, source)
    return fill_reports(t["report"], daily_figures(t))


# SQL (DuckDB dialect) stating what the query returns; the tests compare the query with it.

REPORT_FIGURES_SQL = """
SELECT r.id, r.store_id, r.start_date, r.end_date,
  (SELECT count(*) FROM shop_order o WHERE o.store_id = r.store_id AND CAST(o.order_date AS DATE) BETWEEN r.start_date AND r.end_date) AS orders,
  (SELECT coalesce(sum(i.price * i.quantity), 0) FROM order_items i JOIN shop_order o USING (order_num)
   WHERE o.store_id = r.store_id AND CAST(o.order_date AS DATE) BETWEEN r.start_date AND r.end_date) AS revenue,
  (SELECT count(*) FROM refund f JOIN shop_order o USING (order_num)
   WHERE o.store_id = r.store_id AND CAST(f.request_date AS DATE) BETWEEN r.start_date AND r.end_date) AS refunds,
  (SELECT coalesce(sum(f.amount), 0) FROM refund f JOIN shop_order o USING (order_num)
   WHERE o.store_id = r.store_id AND CAST(f.request_date AS DATE) BETWEEN r.start_date AND r.end_date) AS refunded
FROM report r WHERE r.store_id IS NOT NULL
"""
