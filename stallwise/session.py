"""Spark session settings the shop jobs are written for."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes (a side
# that turns out small is broadcast, a skewed partition is split), and business
# time is UTC.
SHOP_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(master: str | None = None, app_name: str = "stallwise",
              shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the shop settings.

    On a cluster leave ``master`` unset so the launcher decides. ``shuffle_partitions``
    should be sized so one partition of the largest shuffle fits an executor core's
    memory (for order_items at 100 TB, thousands).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SHOP_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Business dates and months are UTC; pin the session zone to it."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables, registered
    as the context's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    When it is unset the streaming checkpoint root is used, else a folder in
    the warehouse (shared storage on a cluster, a local folder in local mode).
    """
    folder = None
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        folder = folder or spark.conf.get(key, None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stallwise"
    folder = folder.rstrip("/")
    spark.sparkContext.setCheckpointDir(f"{folder}/rdd")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialised(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder and read back, so
    that every later use sees the same rows in the same tasks' order."""
    path = run_folder(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
