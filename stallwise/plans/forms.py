"""One query per kind of submitted form: the job runs over all forms of its kind and stores the tables it changes.

Each returns one row per form: submission, accepted, reason, new_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.plans import submissions as jobs
from stallwise.session import run_folder
from stallwise.sources.tables import ShopTables, shop_tables

NOW = "2027-02-01 00:00:00"


def _forms(t: ShopTables, *kinds: str) -> DataFrame:
    return t["form"].filter(F.col("kind").isin(*kinds)).withColumn("submission_id", F.col("form_id").cast("string"))


def submitted_orders(forms: DataFrame) -> DataFrame:
    """Order forms as submissions; an order is dated when it was sent."""
    return forms.select("submission_id", "submitted_at", "client_id", "store_id", F.col("submitted_at").alias("order_date"),
                        "payment_method", "discount", "delivery_address", "items")


def create_orders(spark: SparkSession, source: str | ShopTables, out: str | None = None, now: str = NOW) -> DataFrame:
    """Order forms into orders, order lines and audit rows; new_id is the order number."""
    t = shop_tables(spark, source)
    result = jobs.insert_orders(t, submitted_orders(_forms(t, "order")), now)
    jobs.publish(result, out or run_folder(spark, "create_orders"), spark, "create_orders")
    return jobs.outcome(result, "submission_id", "order_num")


STATUS_FORMS = {"order_status": "shop_order", "request_status": "request", "refund_status": "refund"}


def set_order_status(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Status forms applied to orders, requests and refunds, the latest allowed one of each record; new_id is its status."""
    t = shop_tables(spark, source)
    table = F.create_map(*[F.lit(x) for pair in STATUS_FORMS.items() for x in pair])
    changes = _forms(t, *STATUS_FORMS).select(table[F.col("kind")].alias("table"), F.col("record_id").alias("key"), "status",
                                              F.col("submitted_at").alias("changed_at"))
    result = jobs.set_status(t, changes)
    jobs.publish(result, out or run_folder(spark, "set_order_status"), spark, "set_status")
    rows = {name: df.withColumn("submission", F.concat_ws(":", "table", "key")) for name, df in result.items() if name in ("accepted", "rejected")}
    return jobs.outcome(rows, "submission", "status")


def update_products(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Product edits applied in the order they were sent, with a change row per product; new_id is its code."""
    t = shop_tables(spark, source)
    changes = _forms(t, "product_edit").select("code", F.col("submitted_at").alias("changed_at"), F.coalesce("fields", F.array().cast("array<string>"))
                                               .alias("set_fields"), *jobs.PRODUCT_FIELDS)
    result = jobs.update_products(t, changes)
    jobs.publish(result, out or run_folder(spark, "update_products"), spark, "update_products")
    return jobs.outcome(result, "code", "code")
