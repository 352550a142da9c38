"""Client accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.session import materialised, run_folder
from stallwise.sources.tables import ShopTables, shop_tables
from stallwise.sources.versions import TableStore

#: What moves with an account.
BELONGINGS = {"orders": "shop_order", "reviews": "review", "requests": "request"}


def duplicate_accounts(client: DataFrame) -> DataFrame:
    """(client_id, kept_id): accounts whose address, white space around it and case aside, an account with a smaller
    id has too. Addresses without '@' are no addresses and match nobody."""
    address = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+\z", ""))
    known = client.select("client_id", address.alias("address")).filter(F.contains("address", F.lit("@")))
    first = known.groupBy("address").agg(F.min("client_id").alias("kept_id"))
    return known.join(first, "address").filter("client_id <> kept_id").select("client_id", "kept_id")


def merge_duplicate_clients(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Merge accounts registered again into the first one, with their orders, reviews and service requests.
    Returns client_id, kept_id, orders, reviews, requests for every account merged away."""
    t = shop_tables(spark, source)
    merged = materialised(duplicate_accounts(t.client))
    changed = {"client": t.client.join(merged, "client_id", "left_anti").select(*t.client.columns)}
    summary = merged
    for name, table in BELONGINGS.items():
        rows = t[table]
        moved = rows.join(merged, "client_id", "left_semi").groupBy("client_id").agg(F.count("*").alias(name))
        summary = summary.join(moved, "client_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
        changed[table] = (rows.join(merged, "client_id", "left")
                          .withColumn("client_id", F.coalesce("kept_id", "client_id")).select(*rows.columns))
    summary = materialised(summary)
    TableStore(spark, out or run_folder(spark, "merge_duplicate_clients")).commit(replaced=changed)
    return summary


# SQL (DuckDB dialect) stating what the query returns; the tests compare the query with it.

MERGE_DUPLICATE_CLIENTS_SQL = """
WITH known AS (SELECT client_id, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS address FROM client WHERE email LIKE '%@%'),
merged AS (SELECT client_id, min(client_id) OVER (PARTITION BY address) AS kept_id FROM known)
SELECT client_id, kept_id, (SELECT count(*) FROM shop_order o WHERE o.client_id = m.client_id) AS orders,
  (SELECT count(*) FROM review r WHERE r.client_id = m.client_id) AS reviews,
  (SELECT count(*) FROM request q WHERE q.client_id = m.client_id) AS requests
FROM merged m WHERE client_id <> kept_id
"""
