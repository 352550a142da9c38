"""Streaming inputs and outputs shared by the shop's streaming jobs.

* ``table_stream``: a shop table read as a file stream with its declared schema.
* ``BatchLog``: results kept as one folder per micro-batch, written again when a batch is
  retried, so a restart neither loses nor repeats rows.
* ``run_folder``: a new folder for a job's results and checkpoint inside the
  shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stallwise.session import run_folder
from stallwise.sources.schemas import schema_of

__all__ = ["BatchLog", "run_folder", "start", "table_stream"]


def _glob(path: str) -> str:
    """The file source needs a directory or a glob; a glob that matches exactly
    this path (its last character as a one-letter class) lets a single-file
    table be streamed too."""
    return f"{path[:-1]}[{path[-1]}]"


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a shop table in arrival (modification time) order."""
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob(f"{folder.rstrip('/')}/{name}.parquet"))


def start(stream: DataFrame, write_batch, checkpoint: str, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``write_batch(rows, batch_id)`` for every micro-batch: over what has arrived so far, or every ten seconds."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


class BatchLog:
    """A table written batch by batch. ``batch_id`` tells which batch a row came with."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str):
        self.spark, self.path = spark, path.rstrip("/")
        fields = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        self.schema = T.StructType([*fields.fields, T.StructField("batch_id", T.LongType())])

    def write_batch(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """All rows written so far."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def before(self, batch_id: int) -> DataFrame:
        """Rows of earlier batches; a retried batch doesn't see its own first attempt."""
        return self.read().filter(F.col("batch_id") < batch_id)

    def current(self, *keys: str, before_all: tuple[str, ...] = ()) -> DataFrame:
        """The latest row of every key, among those with the largest values in ``before_all``."""
        columns = [c for c in self.schema.names if c != "batch_id"]
        others = [c for c in columns if c not in keys]
        latest = self.read().groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*before_all, "batch_id")).alias("_row"))
        return latest.select(*keys, "_row.*").select(*columns)
