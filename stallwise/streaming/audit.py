"""The audit log appended to a day-partitioned table as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stallwise.functions.columns import utc_date
from stallwise.sources.schemas import SCHEMAS
from stallwise.streaming.sources import BatchLog, run_folder, start, table_stream

AUDIT_TABLE_SCHEMA = T.StructType(SCHEMAS["audit_log"].fields + [T.StructField("day", T.DateType())])


def append_new_rows(log: BatchLog, rows: DataFrame, batch_id: int) -> None:
    """Add the rows whose log_id is not stored yet. A repeated delivery has the same time as the first, so only stored
    rows of the batch's own days are compared, however long ago these days are."""
    fresh = rows.dropDuplicates(["log_id"])
    stored = log.before(batch_id).select("day", "log_id")
    fresh = fresh.join(stored, ["day", "log_id"], "left_anti")
    # days are spread over as many tasks as their size needs, and small ones share a task
    log.write_batch(fresh.select(*AUDIT_TABLE_SCHEMA.names).hint("rebalance", "day"), batch_id, ("day",))


def start_audit_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append audit rows to Parquet at ``out``, partitioned by day, each log_id once across restarts."""
    log = BatchLog(spark, out, AUDIT_TABLE_SCHEMA)
    stream = table_stream(spark, source, "audit_log").withColumn("day", utc_date("created_at"))
    return start(stream, lambda rows, batch_id: append_new_rows(log, rows, batch_id), checkpoint, available_now=available_now)


def read_audit_table(spark: SparkSession, out: str) -> DataFrame:
    """The appended table."""
    return BatchLog(spark, out, AUDIT_TABLE_SCHEMA).read().select(*AUDIT_TABLE_SCHEMA.names)


def audit_stream(spark: SparkSession, source: str) -> DataFrame:
    """The audit table after the whole log has been read as a stream."""
    run = run_folder(spark, "audit_stream")
    start_audit_stream(spark, source, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_audit_table(spark, f"{run}/out")


