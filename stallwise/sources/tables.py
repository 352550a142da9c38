"""Opening the shop tables by their declared schemas.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of part files).
Files are read with the declared schema, never an inferred one; a file whose
column names or types differ is refused. Reads are lazy, so Catalyst still
prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.session import ensure_utc
from stallwise.sources.schemas import REQUIRED_TABLES, SCHEMAS, schema_of


class SchemaMismatch(ValueError):
    """A table file whose columns differ from the declared schema."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> set[tuple[str, str]]:
    return {(f.name, f.dataType.simpleString()) for f in schema.fields}


def file_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema stored in the file footer; None when the path does not exist."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


# Schema checks already made: (path, modification time, length) -> matches.
# A replaced or rewritten file has another modification time and is checked again.
_CHECKED: dict[tuple[str, int, int], bool] = {}


def _file_identity(spark: SparkSession, path: str) -> tuple[str, int, int] | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    status = fs.getFileStatus(p)
    return path, int(status.getModificationTime()), int(status.getLen())


def checked_schema(spark: SparkSession, path: str, declared: T.StructType) -> bool | None:
    """Whether the table at ``path`` has the declared schema (None: missing).
    The footer is read once per file version."""
    identity = _file_identity(spark, path)
    if identity is None:
        return None
    if identity not in _CHECKED:
        found = file_schema(spark, path)
        if found is None:
            return None
        _CHECKED[identity] = schema_matches(found, declared)
    return _CHECKED[identity]


def schema_matches(found: T.StructType, declared: T.StructType) -> bool:
    """Same column names and types, column order aside."""
    return _shape(found) == _shape(declared)


class ShopTables(Mapping):
    """The shop tables by name, each a lazily read DataFrame.

    Build it from a folder (``ShopTables(spark, folder)``) or from DataFrames
    already at hand (``ShopTables.from_frames``); every job takes either.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None, check: bool = True):
        ensure_utc(spark)
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._check = check

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> ShopTables:
        return cls(spark, None, frames)

    def _read(self, name: str) -> DataFrame:
        if self.folder is None:
            raise KeyError(name)
        path = table_path(self.folder, name)
        declared = schema_of(name)
        if declared is None:
            return self.spark.read.parquet(path)
        if self._check:
            ok = checked_schema(self.spark, path, declared)
            if ok is None:
                raise FileNotFoundError(path)
            if not ok:
                found = file_schema(self.spark, path)
                raise SchemaMismatch(f"{path}: {found.simpleString()} differs from {declared.simpleString()}")
        return self.spark.read.schema(declared).parquet(path)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as err:
            raise AttributeError(name) from err

    def __iter__(self):
        return iter(self._frames if self.folder is None else REQUIRED_TABLES)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_table(self, name: str, df: DataFrame) -> ShopTables:
        """A copy where one table is replaced, e.g. by a repaired version."""
        copy = ShopTables(self.spark, self.folder, dict(self._frames), self._check)
        copy._frames[name] = df
        return copy

    def register_views(self, names: list[str] | None = None) -> None:
        """Make the tables available to SQL by name."""
        for name in names or REQUIRED_TABLES:
            self[name].createOrReplaceTempView(name)


def shop_tables(spark: SparkSession, source: str | ShopTables) -> ShopTables:
    """Accept a folder path or already-open tables."""
    if isinstance(source, ShopTables):
        return source
    return ShopTables(spark, source)


def load_shop_tables(spark: SparkSession, source: str) -> DataFrame:
    """Check the twelve required tables of a folder: present with the declared
    schema, and how many rows each holds (repeated rows counted).

    One row per required table, missing ones included (present false, rows
    null). The row counts of all present tables run as one job: a union of
    per-table ``count`` aggregates that read no columns.
    """
    ensure_utc(spark)
    present: dict[str, bool] = {}
    counts = []
    for name in REQUIRED_TABLES:
        path = table_path(source, name)
        ok = bool(checked_schema(spark, path, SCHEMAS[name]))
        present[name] = ok
        if ok:
            counts.append(spark.read.schema(SCHEMAS[name]).parquet(path)
                          .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    status = spark.createDataFrame([(n, present[n]) for n in REQUIRED_TABLES],
                                   "table string, present boolean")
    if not counts:
        return status.withColumn("rows", F.lit(None).cast("bigint"))
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    return status.join(rows, "table", "left").select("table", "present", "rows")


def missing_tables(spark: SparkSession, source: str) -> list[str]:
    """Required tables that are absent or have another schema."""
    return [r["table"] for r in load_shop_tables(spark, source).filter(~F.col("present")).collect()]
