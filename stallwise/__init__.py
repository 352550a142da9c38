"""stallwise: analytics and batch jobs of a multi-store handmade-goods shop on Spark.

Every job is a DataFrame plan over whole tables: one row per store, client or
product instead of one lookup per request, batch write jobs instead of
per-record inserts, table-wide quality checks instead of per-record guards, and
Structured Streaming jobs over the audit log.
"""

from stallwise.session import get_spark
from stallwise.sources.tables import ShopTables, shop_tables

__all__ = ["ShopTables", "get_spark", "shop_tables"]
