"""Registration attempts over the audit log as a stream.

* ``registration_expiry``: every attempt is confirmed when a success for the same e-mail
  comes within 30 s (inclusive), else it expires. E-mails are dealt into groups; a stateful
  processor per group keeps the attempts and successes that can still meet: those not older than the
  group's latest event by more than rows may be late. The group's next event drops the rest. An attempt is reported when it
  arrives and again when its success does; the latest report counts, and a confirmation stays.
* ``expiry_counts``: expired attempts per 10-second window of expiry time.
* ``latest_registration_attempt``: per e-mail the newest attempt and the
  number of attempts, kept as state across micro-batches and restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stallwise.plans.analytics import CONFIRM_SECONDS, normalised
from stallwise.plans.people import ATTEMPT_ACTIONS, attempt_email
from stallwise.sources.tables import shop_tables
from stallwise.streaming.sources import BatchLog, run_folder, start, table_stream

LATE_LIMIT = "7 hours"  # rows arrive up to 6 hours late; the watermark waits a little longer

LATEST_SCHEMA = "email string, log_id long, attempt_at timestamp, attempts long"
DECISION_SCHEMA = "log_id long, email string, attempt_at timestamp, confirmed boolean, confirmed_at timestamp"

GROUPS = 1024  # of e-mails; a checkpoint can only go on with the number it began with

NONE = -(1 << 62)  # in the processor's rows and state: no confirmation, no time, or the log_id of a success
_REPORT = "log_id long, email string, attempt_us long, confirmed_us long"
_STATE = "emails array<string>, ids array<long>, times array<long>, confirmed array<long>"


def attempts_of(log: DataFrame) -> DataFrame:
    """(log_id, email, at) of the registration attempts, the e-mail trimmed and lower-cased."""
    return (log.filter(F.col("action").isin(*ATTEMPT_ACTIONS))
            .select("log_id", normalised(attempt_email(F.col("action"), F.col("details"))).alias("email"), F.col("created_at").alias("at")))


def registration_events(spark: SparkSession, source: str) -> DataFrame:
    """(email, at, log_id) as a stream: attempts, and with a null log_id the successes of clients."""
    log = table_stream(spark, source, "audit_log")
    clients = shop_tables(spark, source).client.select(F.col("client_id").cast("string").alias("resource_id"),
                                                       normalised(F.col("email")).alias("email"))
    successes = (log.filter((F.col("action") == "REGISTER_SUCCESS") & (F.col("resource_type") == "client")).join(clients, "resource_id")
                 .filter("email is not null").select("email", F.col("created_at").alias("at"), F.lit(None).cast("long").alias("log_id")))
    return attempts_of(log).select("email", "at", "log_id").union(successes)


def first_successes(email: np.ndarray, at: np.ndarray, success: np.ndarray, within: int) -> np.ndarray:
    """For every row the time of its e-mail's first success from then on, NONE when none comes within the limit."""
    order = np.lexsort((success, at, email))
    following = np.minimum.accumulate(np.where(success[order], np.arange(len(order)), len(order))[::-1])[::-1]
    after = order[np.minimum(following, len(order) - 1)]
    meets = success[after] & (email[after] == email[order]) & (at[after] <= at[order] + within)
    first = np.empty(len(order), np.int64)
    first[order] = np.where(meets, at[after], NONE)
    return first


def first_of_copies(*columns: np.ndarray) -> np.ndarray:
    """For every row whether no earlier one has the same values."""
    order = np.lexsort(columns)
    first = np.ones(len(order), bool)
    first[order[1:]] = np.any([column[order[1:]] != column[order[:-1]] for column in columns], axis=0)
    return first


def decide_attempts(within_us: int, late_us: int):
    """The processor of the events of one group of e-mails, which may come ``late_us`` after newer ones."""

    def decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:  # checkpoints of earlier versions hold timers
            state.remove()
            return
        emails, *numbers = state.get if state.exists else ([], [], [], [])
        before = len(emails)
        # Plain arrays: most groups hold few rows, for which every operation on a data frame costs more than the work itself.
        parts = [(np.array(emails, object), *(np.array(x, np.int64) for x in numbers))]
        parts += [(*(batch[c].to_numpy() for c in ("email", "log_id", "at_us")), np.full(len(batch), NONE)) for batch in batches]
        emails, ids, times, known = (np.concatenate(column) for column in zip(*parts, strict=True))
        names, arrived = pd.factorize(emails)[0], np.arange(len(ids)) >= before
        first = first_of_copies(names, ids, times)
        emails, names, ids, times, known, arrived = (column[first] for column in (emails, names, ids, times, known, arrived))
        success = ids == NONE
        confirmed = first_successes(names, times, success, within_us)
        # What is older by more than the limit can meet nothing that still counts. The watermark moves only after a
        # batch; the group's own latest event keeps a long first batch from staying as state. No timer drops the rest: a
        # call for every quiet group would cost as much as one with events, and its next event drops the same rows.
        oldest = max(state.getCurrentWatermarkMs() * 1000, int(times.max()) - late_us)
        kept = times >= oldest - within_us
        if kept.any():
            state.update(tuple(column[kept].tolist() for column in (emails, ids, times, confirmed)))
        elif state.exists:
            state.remove()
        told = ~success & (arrived | (confirmed != known))
        if told.any():
            yield pd.DataFrame({"log_id": ids[told], "email": emails[told], "attempt_us": times[told], "confirmed_us": confirmed[told]})

    return decide


def start_registration_expiry(spark: SparkSession, source: str, out: str, checkpoint: str, within_seconds: int = CONFIRM_SECONDS,
                              late_limit: str = LATE_LIMIT, available_now: bool = True) -> StreamingQuery:
    """Report attempts and their confirmations to ``out``; ``read_decisions`` gives one row per attempt."""
    late_us = pd.Timedelta(late_limit) // pd.Timedelta(microseconds=1)
    events = (registration_events(spark, source).withWatermark("at", late_limit)
              .select(F.coalesce("email", F.concat(F.lit("\n"), "log_id")).alias("email"), "at", F.coalesce("log_id", F.lit(NONE)).alias("log_id"),
                      F.coalesce(F.unix_micros("at"), F.lit(NONE)).alias("at_us"))
              .withColumn("dealt", F.pmod(F.xxhash64("email"), F.lit(GROUPS))))
    reports = (events.groupBy("dealt").applyInPandasWithState(decide_attempts(within_seconds * 1_000_000, late_us), _REPORT, _STATE, "update",
                                                              GroupStateTimeout.EventTimeTimeout))
    attempt_at, confirmed = (F.timestamp_micros(F.nullif(c, F.lit(NONE))) for c in ("attempt_us", "confirmed_us"))
    # an attempt without e-mail waits for nobody; it had a name of its own
    decisions = reports.select("log_id", F.when(~F.startswith("email", F.lit("\n")), F.col("email")).alias("email"),
                               attempt_at.alias("attempt_at"), confirmed.isNotNull().alias("confirmed"),
                               confirmed.alias("confirmed_at"))
    return start(decisions, BatchLog(spark, out, DECISION_SCHEMA).write_batch, checkpoint, "update", available_now)


def read_decisions(spark: SparkSession, out: str) -> DataFrame:
    """One row per attempt, as far as rows have arrived."""
    return BatchLog(spark, out, DECISION_SCHEMA).current("log_id", before_all=("confirmed",))


def registration_expiry(spark: SparkSession, source: str) -> DataFrame:
    """Every registration attempt of the audit log, decided by the stream: confirmed (with the success time) or expired."""
    run = run_folder(spark, "registration_expiry")
    start_registration_expiry(spark, source, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_decisions(spark, f"{run}/out")


def expiry_windows(decisions: DataFrame, within_seconds: int = CONFIRM_SECONDS, window: str = "10 seconds") -> DataFrame:
    """Expired attempts per epoch-aligned window of expiry time (attempt + limit)."""
    expiry = F.col("attempt_at") + F.make_dt_interval(secs=F.lit(within_seconds))
    return (decisions.filter("not confirmed").groupBy(F.window(expiry, window).alias("w")).agg(F.count(F.lit(1)).alias("expired"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "expired"))


def expiry_counts(spark: SparkSession, source: str) -> DataFrame:
    """Expired registration attempts per 10-second window, as the periodic cleanup would count them. The counts are
    taken when all that has arrived is decided, so each window comes once."""
    return expiry_windows(registration_expiry(spark, source))


def start_latest_attempts(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the newest attempt (by time, then larger log_id) and the number of attempts per e-mail. Attempts count once
    however late a repeated delivery comes, so their ids and one row per e-mail stay as state."""
    attempts = attempts_of(table_stream(spark, source, "audit_log")).filter("email is not null").dropDuplicates(["log_id"])
    newest = F.max_by(F.struct("log_id", F.col("at").alias("attempt_at")), F.struct("at", "log_id"))
    latest = (attempts.groupBy("email").agg(newest.alias("n"), F.count(F.lit(1)).alias("attempts"))
              .select("email", "n.log_id", "n.attempt_at", "attempts"))
    return start(latest, BatchLog(spark, out, LATEST_SCHEMA).write_batch, checkpoint, "update", available_now)


def latest_registration_attempt(spark: SparkSession, source: str) -> DataFrame:
    """Per e-mail only the newest registration attempt is valid; final state
    after the whole audit log was read as a stream."""
    run = run_folder(spark, "latest_registration_attempt")
    start_latest_attempts(spark, source, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return BatchLog(spark, f"{run}/out", LATEST_SCHEMA).current("email")
