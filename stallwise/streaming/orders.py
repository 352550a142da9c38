"""Orders read as a stream: live counts per store and year, hourly rates, and order numbers given on arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallwise.plans.forms import submitted_orders
from stallwise.plans.ids import continue_order_numbers, largest_order_numbers
from stallwise.plans.submissions import order_problems
from stallwise.session import materialised
from stallwise.sources.tables import ShopTables, shop_tables
from stallwise.streaming.sources import BatchLog, run_folder, start, table_stream

COUNT_SCHEMA = "store_id string, year int, orders long"
RATE_SCHEMA = "store_id string, window_start timestamp, window_end timestamp, orders long, units long"
NUMBER_SCHEMA = "form_id long, store_id string, order_num string"
LARGEST_SCHEMA = "scope string, largest long"


def _latest(spark: SparkSession, job: str, stream: DataFrame, schema: str, *keys: str) -> DataFrame:
    """Run an aggregate over all that has arrived, each batch writing the groups it changed, and read the current rows."""
    run = run_folder(spark, job)
    log = BatchLog(spark, f"{run}/out", schema)
    start(stream, log.write_batch, f"{run}/checkpoint", "update").awaitTermination()
    return log.current(*keys)


def order_counts(spark: SparkSession, source: str) -> DataFrame:
    """Streaming count of orders per (store, UTC year), updated each
    micro-batch; the per-key state lives in the checkpoint."""
    return (table_stream(spark, source, "shop_order").filter(F.col("store_id").isNotNull())
            .groupBy("store_id", F.year("order_date").alias("year")).agg(F.count(F.lit(1)).alias("orders")))


def running_order_counts(spark: SparkSession, source: str) -> DataFrame:
    """The live order count per store and year after the whole order table was streamed."""
    return _latest(spark, "running_order_counts", order_counts(spark, source), COUNT_SCHEMA, "store_id", "year")


def hourly_rates(spark: SparkSession, source: str) -> DataFrame:
    """Streaming orders and units per store and hour of order_date. An hour's row is written again when late orders
    change it, so orders count however late they come; the state is one row per store and hour."""
    orders = table_stream(spark, source, "shop_order").filter(F.col("store_id").isNotNull())
    return (orders.groupBy("store_id", F.window("order_date", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units"))
            .select("store_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders", "units"))


def order_rate_windows(spark: SparkSession, source: str) -> DataFrame:
    """Orders and units per store per hour after the whole order table was streamed."""
    return _latest(spark, "order_rate_windows", hourly_rates(spark, source), RATE_SCHEMA, "store_id", "window_start")


class OrderNumbers:
    """Order numbers handed out batch by batch. ``given`` holds the numbers, ``largest`` the last one of every store and
    year after each batch; a retried batch starts from the batches before it and gives the same numbers again."""

    def __init__(self, t: ShopTables, out: str):
        self.t = t
        self.given = BatchLog(t.spark, f"{out}/given", NUMBER_SCHEMA)
        self.largest = BatchLog(t.spark, f"{out}/largest", LARGEST_SCHEMA)
        if self.largest.read().isEmpty():  # stored orders come before the first batch
            self.largest.write_batch(largest_order_numbers(t.shop_order), -1)

    def number_batch(self, forms: DataFrame, batch_id: int) -> None:
        """Number the orders that the shop accepts; other forms use up no number."""
        orders = submitted_orders(forms.filter("kind = 'order'").withColumn("submission_id", F.col("form_id").cast("string")))
        accepted = order_problems(self.t, orders).filter("reason is null")
        last = self.largest.before(batch_id).groupBy("scope").agg(F.max("largest").alias("largest"))
        numbered = materialised(continue_order_numbers(last, accepted))
        self.given.write_batch(numbered.select(F.col("submission_id").cast("long").alias("form_id"), F.left("scope", F.lit(3)).alias("store_id"),
                                               F.col("new_order_num").alias("order_num")), batch_id)
        self.largest.write_batch(numbered.groupBy("scope").agg(F.max("seq").alias("largest")), batch_id)


def start_order_numbers(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Give submitted orders their numbers as the forms arrive; the numbers are in ``<out>/given``."""
    numbers = OrderNumbers(shop_tables(spark, source), out)
    return start(table_stream(spark, source, "form", max_files_per_trigger), numbers.number_batch, checkpoint, available_now=available_now)


def live_order_numbers(spark: SparkSession, source: str) -> DataFrame:
    """form_id, store_id, order_num of every accepted order after all forms were streamed."""
    run = run_folder(spark, "live_order_numbers")
    start_order_numbers(spark, source, run, f"{run}/checkpoint").awaitTermination()
    return BatchLog(spark, f"{run}/given", NUMBER_SCHEMA).read().drop("batch_id")
