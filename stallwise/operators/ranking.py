"""Ranking operators that stay distributed.

A window without PARTITION BY moves every row into one task, and a window
partitioned by a hot key moves that key's rows into one task. ``rank_within``
numbers rows by a range-partitioned sort instead: each task counts its rows,
the counts (one row per task and group) give every task its starting offset,
and rows add their position inside the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallwise.session import materialised


def rank_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n inside every group of ``keys`` following ``order``
    (with no keys: over the whole DataFrame). The order must be total within a
    group (end it with a unique key) so numbering is repeatable after a retry.

    Rows are range-partitioned by (keys, order), so a hot group spreads over
    several tasks instead of one window partition. Each task counts its rows
    per group; the counts (one row per task and group present in it) give each
    task's starting offset inside the group."""
    part, idx = "_rank_part", "_rank_idx"
    # sorting twice could cut the rows at other places: they are sorted and stored once, then counted and numbered from there
    ordered = materialised(df.orderBy(*[F.col(k).asc() for k in keys], *order)
                           .withColumn(part, F.spark_partition_id())
                           .withColumn(idx, F.monotonically_increasing_id()))
    counts = ordered.groupBy(part, *keys).agg(F.count(F.lit(1)).alias("_n"), F.min(idx).alias("_first"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    join_on = [part, *keys]
    offsets = counts.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(join_on)], "_first",
                            F.sum("_n").over(before).alias("_offset"))
    cond = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(join_on)]
    return (ordered.join(offsets, cond)
            .drop(*[f"_o{i}" for i in range(len(join_on))])
            .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col(idx) - F.col("_first") + 1)
                        .cast("int"))
            .drop(part, idx, "_first", "_offset"))


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number all rows 1..n in a total order without a single-task window."""
    return rank_within(df, [], order, name)


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    name: str = "rank", salt_buckets: int = 32) -> DataFrame:
    """The first n rows of every group by ``order`` (row_number: end the order
    with a unique key so ties are repeatable).

    Two phases so that a hot group never lands in one task whole: rows are
    spread over ``salt_buckets`` sub-groups by a hash, each sub-group keeps its
    own first n, and only those (at most n * salt_buckets per group) meet in
    the final ranking."""
    salt = "_topn_salt"
    spread = df.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets)))
    first = (spread.withColumn(name, F.row_number().over(Window.partitionBy(*keys, salt).orderBy(*order)))
             .filter(F.col(name) <= n).drop(name, salt))
    return (first.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .filter(F.col(name) <= n))
