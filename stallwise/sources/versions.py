"""Versioned Parquet tables: the write side of the batch jobs.

Without a table format that supports MERGE, a job writes new data beside the old
and then makes it current with one commit file, ``<root>/_commits/00001``, that
lists the folders of every table. All tables that a job changes become current
together, or none does: data of a failed job is never listed. Old versions stay
readable and nothing is deleted. One job at a time may write to a root; a second
one that commits in between makes the first fail instead of overwriting it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from stallwise.sources.schemas import schema_of


class TableStore:
    """Tables under one root folder (any Hadoop file system the session can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._commits = self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        self._fs = self._commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, number: int):
        return self._jvm.org.apache.hadoop.fs.Path(self._commits, f"{number:05d}")

    def _latest(self) -> int:
        if not self._fs.exists(self._commits):
            return 0
        names = [s.getPath().getName() for s in self._fs.listStatus(self._commits)]
        return max((int(n) for n in names if n.isdigit()), default=0)

    def _state(self, number: int) -> dict[str, dict]:
        """{table: {"version": times it changed, "folders": [...], "columns": [...]}} after a commit."""
        if number == 0:
            return {}
        stream = self._fs.open(self._path(number))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def versions(self, name: str) -> list[int]:
        """Versions of a table, oldest first."""
        return list(range(1, self._state(self._latest()).get(name, {"version": 0})["version"] + 1))

    def read(self, name: str) -> DataFrame:
        state = self._state(self._latest()).get(name)
        if state is None:
            raise FileNotFoundError(f"no complete version of {name} under {self.root}")
        reader = self.spark.read
        if schema_of(name) is not None:
            reader = reader.schema(schema_of(name))
        return reader.parquet(*[f"{self.root}/{folder}" for folder in state["folders"]])

    def commit(self, replaced: dict[str, DataFrame] | None = None, appended: dict[str, DataFrame] | None = None) -> None:
        """Write tables that take the place of the stored ones, and rows to add to stored ones, and make them
        current together. Rows to add must have the stored table's columns; that is checked before anything is written."""
        at = self._latest()
        state = self._state(at)
        data = [(name, df, False) for name, df in (replaced or {}).items()]
        for name, df in (appended or {}).items():
            known = state.get(name, {}).get("columns") or getattr(schema_of(name), "names", df.columns)
            data.append((name, df.select(*[f"`{c}`" for c in known]), True))
        for name, df, add in data:
            folder = f"{name}/v{at + 1:05d}-{uuid.uuid4().hex[:8]}"
            df.write.parquet(f"{self.root}/{folder}")
            before = state.get(name, {"version": 0, "folders": []})
            state[name] = {"version": before["version"] + 1, "columns": df.columns, "folders": [*(before["folders"] if add else []), folder]}
        self._publish(at + 1, state)

    def _publish(self, number: int, state: dict) -> None:
        """The commit file appears whole, under a number that nobody has taken."""
        draft = self._jvm.org.apache.hadoop.fs.Path(self._commits, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if self._fs.exists(self._path(number)) or not self._fs.rename(draft, self._path(number)):
            raise RuntimeError(f"another job changed the tables under {self.root} meanwhile")

    def publish(self, name: str, df: DataFrame) -> None:
        """``df`` as the next version of one table."""
        self.commit(replaced={name: df})

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to one table (its first version when there is none)."""
        self.commit(appended={name: df})
