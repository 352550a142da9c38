"""Clients' service requests and refunds: new rows with their numbers, status and audit entries.

A submission is stored or set aside with a reason, never lost. New rows are
added to the stored ones, and all tables of a job become current together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.plans.ids import assign_refund_ids, assign_request_numbers
from stallwise.plans.submissions import audit_entries, first_failure
from stallwise.session import materialised
from stallwise.sources.schemas import SCHEMAS
from stallwise.sources.tables import ShopTables
from stallwise.sources.versions import TableStore


def store_new_rows(t: ShopTables, store: TableStore, job: str, new: dict[str, DataFrame], rejected: DataFrame) -> None:
    """Add rows to the stored tables, together with the job's rejected submissions. A table that the store does not
    hold yet starts with the rows of ``t``."""
    held = {name: bool(store.versions(name)) for name in new}
    store.commit(replaced={name: t[name].unionByName(df) for name, df in new.items() if not held[name]},
                 appended={name: df for name, df in new.items() if held[name]} | {f"{job}_quarantine": rejected})


def _as_stored(df: DataFrame, table: str, **values: Column | str) -> DataFrame:
    """The columns of a table, from ``values``, else from ``df``, else null."""
    def column(field):
        value = values.get(field.name, field.name if field.name in df.columns else F.lit(None))
        return (F.col(value) if isinstance(value, str) else value).cast(field.dataType).alias(field.name)
    return df.select(*[column(f) for f in SCHEMAS[table].fields])


def create_requests(t: ShopTables, submitted: DataFrame, now: str, store: TableStore) -> DataFrame:
    """Service requests (submission_id, date_and_time, problem, client_id, store_id) into request rows.

    The client and the store must exist. Numbers continue those of the store's month. Returns one row per submission:
    submission_id, accepted, request_num, date_and_time, problem, client_id, store_id, status."""
    clients = t.client.select("client_id", F.lit(True).alias("_client"))
    stores = t.store.select("store_id", F.lit(True).alias("_store"))
    reason = first_failure([("client", F.col("_client").isNull()), ("store", F.col("_store").isNull())])
    checked = (submitted.join(clients, "client_id", "left").join(stores, "store_id", "left")
               .select(*submitted.columns, reason.alias("reason")))
    numbers = assign_request_numbers(t.request, checked.filter("reason is null"))
    decided = materialised(checked.join(numbers.withColumnRenamed("new_request_num", "request_num"), "submission_id", "left"))
    accepted = decided.filter("reason is null")
    created = F.to_timestamp(F.lit(now))
    rows = _as_stored(accepted, "request", status=F.lit("pending"), created_at=created)
    audit = audit_entries(t, accepted, F.col("client_id"), "REQUEST_CREATED", "request", "request_num", "New service request", created)
    store_new_rows(t, store, "create_requests", {"request": rows, "audit_log": audit}, decided.filter("reason is not null").drop("request_num"))
    return decided.select("submission_id", F.col("reason").isNull().alias("accepted"), "request_num", "date_and_time", "problem", "client_id",
                          "store_id", F.when(F.col("reason").isNull(), "pending").alias("status"))


def create_refunds(t: ShopTables, submitted: DataFrame, now: str, store: TableStore) -> DataFrame:
    """Refund requests (submission_id, order_num, amount, reason, request_date) into refund rows.

    The order must exist and belong to a store, which the refund takes over. Numbers run over all stores of a month.
    Returns one row per submission: submission_id, accepted, refund_id, store_id, order_num, amount, reason,
    request_date, status."""
    orders = t.shop_order.select("order_num", "store_id", "client_id", F.lit(True).alias("_order"))
    problem = first_failure([("order", F.col("_order").isNull()), ("store", F.col("store_id").isNull())])
    checked = submitted.join(orders, "order_num", "left").withColumn("problem", problem).drop("_order")
    ids = assign_refund_ids(t.refund, checked.filter("problem is null")).select("submission_id", F.col("new_refund_id").alias("refund_id"))
    decided = materialised(checked.join(ids, "submission_id", "left"))
    accepted = decided.filter("problem is null")
    created = F.to_timestamp(F.lit(now))
    rows = _as_stored(accepted, "refund", status=F.lit("pending"), processed_date=F.lit(None), created_at=created)
    audit = audit_entries(t, accepted, F.col("client_id"), "REFUND_CREATED", "refund", "refund_id", "New refund request", created)
    store_new_rows(t, store, "create_refunds", {"refund": rows, "audit_log": audit},
                   decided.filter("problem is not null").select(*submitted.columns, "problem"))
    return decided.select("submission_id", F.col("problem").isNull().alias("accepted"), "refund_id", "store_id", "order_num", "amount",
                          "reason", "request_date", F.when(F.col("problem").isNull(), "pending").alias("status"))
