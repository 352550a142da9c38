"""Deleting rows together with everything that depends on them.

Only the keys of deleted rows travel: each foreign key that points at them is
looked up in its own table, and where that deletes rows, their keys travel on.
Tables that nothing reaches are not read further and not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.session import materialised, run_folder
from stallwise.sources.schemas import FOREIGN_KEYS, MORE_FOREIGN_KEYS
from stallwise.sources.tables import ShopTables, shop_tables
from stallwise.sources.versions import TableStore

ForeignKey = tuple[str, str, str, str, str]


def reachable_tables(table: str, foreign_keys: list[ForeignKey]) -> list[str]:
    """The table and all that its deletions can change, nearest first."""
    found, deleting = [table], [table]
    for parent in deleting:
        for child, _, of, _, action in foreign_keys:
            if of == parent:
                if child not in found:
                    found.append(child)
                if action == "CASCADE" and child not in deleting:
                    deleting.append(child)
    return found


class Deletion:
    """Keys to delete or to blank, per table and column, growing until nothing new depends on them."""

    def __init__(self, t: ShopTables, foreign_keys: list[ForeignKey]):
        self.t, self.foreign_keys = t, foreign_keys
        self.gone: dict[str, dict[str, DataFrame]] = {}
        self.blank: dict[str, dict[str, DataFrame]] = {}
        self._sizes: dict[tuple[str, str, str], int] = {}

    def marked(self, table: str) -> DataFrame:
        """The table's rows with ``_gone`` and, per key column to blank, ``_blank_<column>``."""
        df = self.t[table]
        flags = []
        for kind, keys in (("gone", self.gone), ("blank", self.blank)):
            for column, values in keys.get(table, {}).items():
                flag = f"_{kind}_{column}"
                df = df.join(values.select(F.col("value").alias(f"{flag}_key"), F.lit(True).alias(flag)), F.col(column) == F.col(f"{flag}_key"), "left")
                df = df.drop(f"{flag}_key")
                flags.append((kind, flag))
        gone = F.lit(False)
        for kind, flag in flags:
            df = df.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
            gone = gone | F.col(flag) if kind == "gone" else gone
        return df.withColumn("_gone", gone)

    def delete(self, table: str, column: str, values: DataFrame) -> None:
        """Delete the rows whose column holds one of ``values`` (a column named value), and what depends on them."""
        self.gone.setdefault(table, {})[column] = materialised(values.distinct())
        changed = [table]
        while changed:
            parent = changed.pop(0)
            for child, child_column, of, parent_column, action in self.foreign_keys:
                if of != parent:
                    continue
                # a key is gone when no remaining row has it
                keys = (self.marked(parent).filter(F.col(parent_column).isNotNull()).groupBy(F.col(parent_column).alias("value"))
                        .agg(F.bool_and("_gone").alias("all_gone")).filter("all_gone").select("value"))
                keys = materialised(keys)
                size, edge = keys.count(), (child, child_column, of)
                if size == self._sizes.get(edge, 0):
                    continue
                self._sizes[edge] = size
                (self.gone if action == "CASCADE" else self.blank).setdefault(child, {})[child_column] = keys
                if action == "CASCADE" and child not in changed:
                    changed.append(child)

    def counts(self, table: str) -> tuple[int, int]:
        """(rows deleted, rows that stay but lose a key)."""
        if table not in self.gone and table not in self.blank:
            return 0, 0
        loses = F.lit(False)
        for column in self.blank.get(table, {}):
            loses = loses | F.col(f"_blank_{column}")
        row = self.marked(table).agg(F.count_if("_gone"), F.count_if(~F.col("_gone") & loses)).first()
        return row[0], row[1]

    def result(self, table: str) -> DataFrame:
        """The table without the deleted rows and keys."""
        blank = self.blank.get(table, {})
        return self.marked(table).filter(~F.col("_gone")).select(*[
            F.when(~F.col(f"_blank_{c}"), F.col(c)).alias(c) if c in blank else F.col(c) for c in self.t[table].columns])


def delete_rows(t: ShopTables, table: str, column: str, values: DataFrame, store: TableStore,
                foreign_keys: list[ForeignKey] | None = None) -> DataFrame:
    """Delete rows by key, apply the foreign keys from table to table, and make the changed tables current together.
    Returns (table, removed, blanked) for every table that the deletion could reach."""
    foreign_keys = foreign_keys or FOREIGN_KEYS + MORE_FOREIGN_KEYS
    deletion = Deletion(t, foreign_keys)
    deletion.delete(table, column, values)
    counts = {name: deletion.counts(name) for name in reachable_tables(table, foreign_keys)}
    changed = {name: deletion.result(name) for name, (removed, blanked) in counts.items() if removed or blanked}
    if changed:
        store.commit(replaced=changed)
    return t.spark.createDataFrame([(name, *n) for name, n in counts.items()], "table string, removed long, blanked long")


def remove_stores(spark: SparkSession, source: str | ShopTables, stores: tuple[str, ...] = ("001", "007"), out: str | None = None) -> DataFrame:
    """Remove stores with their products, requests and reports, and with the pictures, colors and reviews of those
    products. Orders and their lines stay but no longer name what is gone. Returns table, removed, blanked."""
    t = shop_tables(spark, source)
    ids = spark.createDataFrame([(s,) for s in stores], "value string")
    return delete_rows(t, "store", "store_id", ids, TableStore(spark, out or run_folder(spark, "remove_stores")))
