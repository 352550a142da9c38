"""Tables delivered as text: comma-separated values with a header line, or one JSON object per line.

Files are read with the declared types, never inferred ones. A record that does
not fit them is kept as text beside the sound ones, so nothing is lost and one
broken value does not stop a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the shop's partners write their files: an empty field is null, "" is empty text, and texts may hold line breaks.
_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
FORMATS = {
    "csv": _TIMES | {"header": "true", "escape": '"', "multiLine": "true", "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false"},
    "json": _TIMES | {"ignoreNullFields": "false"},
}
RECORD = "record"
#: Stands for a quoted empty field while a file is read; the reader would take it for a missing one.
_EMPTY = "\x01empty\x01"


def write_text(df: DataFrame, path: str, kind: str) -> None:
    """Write a table as text files that :func:`read_text` reads back unchanged."""
    df.write.format(kind).options(**FORMATS[kind]).save(path)


def read_text(spark: SparkSession, path: str, kind: str, schema: T.StructType) -> DataFrame:
    """The table's columns plus ``record``: null for sound records, else the whole record as the file has it, while
    the columns hold what could be read."""
    full = T.StructType([*schema.fields, T.StructField(RECORD, T.StringType())])
    reader = spark.read.format(kind).options(**FORMATS[kind]).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", RECORD)
    if kind == "json":
        return reader.schema(full).load(path)
    read = reader.option("emptyValue", _EMPTY).schema(full).load(path)
    return read.select(*[F.when(F.col(f.name) == _EMPTY, "").otherwise(F.col(f.name)).alias(f.name)
                         if f.dataType == T.StringType() else f.name for f in full.fields])


def load_table(spark: SparkSession, path: str, kind: str, schema: T.StructType, key: str) -> DataFrame:
    """key, broken, the other columns, record. Of a broken record only its key is trusted; the rest is null."""
    read = read_text(spark, path, kind, schema)
    broken = F.col(RECORD).isNotNull()
    others = [F.when(~broken, F.col(c)).alias(c) for c in schema.names if c != key]
    return read.select(key, broken.alias("broken"), *others, RECORD)
