"""Joins on a key plus a time range, and sessions of activity, without
per-key quadratic work and without sending a hot key to a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, width_us: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_us)).cast("bigint")


def earliest_within(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                    within_seconds: int, left_id: str, out: str) -> DataFrame:
    """For every left row, the earliest right row time t with the same key and
    left_ts <= t <= left_ts + within_seconds (null when none).

    Both sides get a time bucket as wide as the window; a left row can only
    match right rows of its own bucket or the next, so the join is on
    (key, bucket) and compares only rows close in time, even when one key holds
    a large share of all rows."""
    width = within_seconds * 1_000_000
    b = "_tbucket"
    lft = left.select(left_id, key, left_ts).withColumn(
        b, F.explode(F.array(_bucket(F.col(left_ts), width), _bucket(F.col(left_ts), width) + 1)))
    rgt = right.select(F.col(key).alias("_rkey"), F.col(right_ts).alias("_rts")).withColumn(
        "_rbucket", _bucket(F.col("_rts"), width))
    hits = (lft.join(rgt, (F.col(key) == F.col("_rkey")) & (F.col(b) == F.col("_rbucket")))
            .filter((F.col("_rts") >= F.col(left_ts))
                    & (F.col("_rts") <= F.col(left_ts) + F.make_dt_interval(secs=F.lit(within_seconds))))
            .groupBy(left_id).agg(F.min("_rts").alias(out)))
    return left.join(hits, left_id, "left")


def sessions(events: DataFrame, user: str, ts: str, tie: str, gap_minutes: int,
             chunk: str = "1 day") -> DataFrame:
    """Sessions per user: rows of a user no more than ``gap_minutes`` apart
    (ordered by ts, then ``tie``) form one session. Returns (user,
    session_start, session_end, events).

    Rows are first split into sessions inside each (user, day) chunk, so one
    window never holds more than one user's day. Chunks are then stitched: a
    day's first session continues the previous active day's last session when
    the gap is small enough; that stitching runs over one row per (user, day)."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    day = "_day"
    e = events.select(user, ts, tie).withColumn(day, F.window(ts, chunk).start)
    in_day = Window.partitionBy(user, day).orderBy(ts, tie)
    segs = (e.withColumn("_prev", F.lag(ts).over(in_day))
            .withColumn("_new", (F.col("_prev").isNull() | (F.col(ts) > F.col("_prev") + gap)).cast("int"))
            .withColumn("_seg", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(user, day, "_seg")
            .agg(F.min(ts).alias("_start"), F.max(ts).alias("_end"), F.count(F.lit(1)).alias("_events")))
    days = (segs.groupBy(user, day)
            .agg(F.max("_seg").alias("_nsegs"),
                 F.min(F.when(F.col("_seg") == 1, F.col("_start"))).alias("_first_start"),
                 F.max("_end").alias("_last_end")))
    by_day = Window.partitionBy(user).orderBy(day)
    prev_end = F.lag("_last_end").over(by_day)
    prev_nsegs = F.lag("_nsegs").over(by_day)
    prev_day = F.lag(day).over(by_day)
    joins = prev_end.isNotNull() & (F.col("_first_start") <= prev_end + gap)
    # Root of the day's first session: itself when it does not continue the
    # previous day; the previous day's last session when that day had several;
    # otherwise the same root as the previous day's (single) session.
    root_here = (F.when(~F.coalesce(joins, F.lit(False)), F.struct(F.col(day).alias("d"), F.lit(1).alias("s")))
                 .when(prev_nsegs > 1, F.struct(prev_day.alias("d"), prev_nsegs.alias("s"))))
    roots = (days.withColumn("_root_here", root_here)
             .withColumn("_root", F.last("_root_here", ignorenulls=True)
                         .over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
             .select(user, day, "_root"))
    keyed = (segs.join(roots, [user, day])
             .withColumn("_sid", F.when(F.col("_seg") == 1, F.col("_root"))
                         .otherwise(F.struct(F.col(day).alias("d"), F.col("_seg").alias("s")))))
    return (keyed.groupBy(user, "_sid")
            .agg(F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
                 F.sum("_events").cast("bigint").alias("events"))
            .drop("_sid"))
