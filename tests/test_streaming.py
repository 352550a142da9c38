import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallwise.plans import analytics, forms
from stallwise.sources.schemas import schema_of
from stallwise.sources.tables import ShopTables
from stallwise.streaming import audit, orders, registrations
from stallwise.streaming.sources import BatchLog
from tests.oracle import assert_same

AUDIT_SQL = "SELECT DISTINCT *, CAST(created_at AS DATE) AS day FROM audit_log"

EXPIRY_COUNTS_SQL = f"""
SELECT to_timestamp(floor(epoch(attempt_at + INTERVAL 30 SECOND) / 10) * 10) AS window_start,
       to_timestamp(floor(epoch(attempt_at + INTERVAL 30 SECOND) / 10) * 10 + 10) AS window_end, count(*) AS expired
FROM ({analytics.REGISTRATION_OUTCOMES_SQL}) r WHERE confirmed_at IS NULL GROUP BY ALL
"""

LATEST_SQL = f"""
SELECT email, arg_max(log_id, (attempt_at, log_id)) AS log_id, max(attempt_at) AS attempt_at, count(*) AS attempts
FROM ({analytics.REGISTRATION_OUTCOMES_SQL}) r WHERE email IS NOT NULL GROUP BY email
"""

RUNNING_SQL = """
SELECT store_id, CAST(year(order_date) AS INT) AS year, count(*) AS orders FROM shop_order
WHERE store_id IS NOT NULL GROUP BY ALL
"""

RATES_SQL = """
SELECT store_id, date_trunc('hour', order_date) AS window_start, date_trunc('hour', order_date) + INTERVAL 1 HOUR
       AS window_end, count(*) AS orders, sum(quantity) AS units
FROM shop_order WHERE store_id IS NOT NULL GROUP BY ALL
"""


@pytest.mark.parametrize("fn,sql", [
    (audit.audit_stream, AUDIT_SQL),
    (registrations.expiry_counts, EXPIRY_COUNTS_SQL),
    (registrations.latest_registration_attempt, LATEST_SQL),
    (orders.running_order_counts, RUNNING_SQL),
    (orders.order_rate_windows, RATES_SQL),
], ids=["audit_stream", "expiry_counts", "latest_registration_attempt", "running_order_counts",
        "order_rate_windows"])
def test_stream_equals_batch(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_registration_expiry_equals_batch(spark, sf001, odd):
    for folder in (sf001, odd):
        df = registrations.registration_expiry(spark, folder).drop("confirmed")
        assert_same(df, folder, analytics.REGISTRATION_OUTCOMES_SQL)


class _State:
    """Stands in for the state of one group."""

    exists, hasTimedOut, get = False, False, None

    def getCurrentWatermarkMs(self):
        return 0

    def update(self, value):
        self.exists, self.get = True, value

    def setTimeoutTimestamp(self, at):
        assert at > 0


def test_many_emails_are_decided_in_one_call():
    """Made-up events of 50 e-mails in two deliveries: the last report of every attempt names its first success."""
    rng = random.Random(3)
    rows = [(f"u{rng.randrange(50)}@example.com", i if i % 3 else registrations.NONE, rng.randrange(1000)) for i in range(1, 900)]
    state, decide, last = _State(), registrations.decide_attempts(30, 1000), {}
    for part in (rows[:500], rows[400:]):
        reports = list(decide((0,), iter([pd.DataFrame(part, columns=["email", "log_id", "at_us"])]), state))
        assert len(reports) == 1
        last |= {r.log_id: (r.email, r.attempt_us, r.confirmed_us) for r in reports[0].itertuples()}
    successes = [(e, at) for e, i, at in rows if i == registrations.NONE]
    assert last == {i: (e, at, min((s for x, s in successes if x == e and at <= s <= at + 30), default=registrations.NONE))
                    for e, i, at in rows if i != registrations.NONE}


def test_a_long_first_delivery_does_not_stay_as_state():
    """Made-up attempts over a long time: only those that a late success can still meet are kept."""
    rows = pd.DataFrame([("a@example.com", i, 100 * i) for i in range(1000)], columns=["email", "log_id", "at_us"])
    state = _State()
    reports = list(registrations.decide_attempts(30, 1000)((0,), iter([rows]), state))
    assert len(reports[0]) == 1000
    assert state.get[1] == list(range(989, 1000))


def test_a_quiet_group_is_not_called_again():
    """A made-up attempt: its group sets no timer, and its next event, much later, replaces what was kept."""
    class Untimed(_State):
        def setTimeoutTimestamp(self, at):
            raise AssertionError("a timer calls every group once more")

    state, decide = Untimed(), registrations.decide_attempts(30, 1000)
    for at in (5, 9000):
        rows = pd.DataFrame([("a@example.com", at, at)], columns=["email", "log_id", "at_us"])
        assert [len(x) for x in decide((0,), iter([rows]), state)] == [1]
        assert state.get == (["a@example.com"], [at], [at], [registrations.NONE])


def test_odd_registration_rows_are_reported_once(spark, scratch):
    """Made-up log rows: copies, no e-mail, no time, a success at the same moment and one of an unknown client."""
    second = lambda n: pd.Timestamp(2025, 1, 1, 12, 0, n).to_pydatetime()
    attempt = lambda i, email, at: (i, "CLIENT_REGISTER_ATTEMPT", "client", None, email and f"Client registration attempt for {email}", at)
    log = [attempt(1, "a@example.com", second(0)), attempt(1, "a@example.com", second(0)), attempt(2, None, second(1)),
           attempt(3, "a@example.com", None), attempt(4, " A@example.com", second(9)), attempt(5, "b@example.com", second(9)),
           (6, "REGISTER_SUCCESS", "client", "7", None, second(9)), (7, "REGISTER_SUCCESS", "client", "8", None, second(10))]
    columns = "log_id long, action string, resource_type string, resource_id string, details string, created_at timestamp"
    empty = {name: spark.createDataFrame([], schema_of(name)) for name in ("audit_log", "client")}
    for name, rows in (("audit_log", spark.createDataFrame(log, columns)),
                       ("client", spark.createDataFrame([(7, "a@example.com")], "client_id long, email string"))):
        empty[name].unionByName(rows, allowMissingColumns=True).coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    found = sorted(tuple(r) for r in registrations.registration_expiry(spark, scratch).collect())
    assert found == [(1, "a@example.com", second(0), True, second(9)), (2, None, second(1), False, None), (3, "a@example.com", None, False, None),
                     (4, "a@example.com", second(9), True, second(9)), (5, "b@example.com", second(9), False, None)]


def delivered_in_two_parts(spark, folder, scratch, name, time, run, newer_first=False, tables=()):
    """Run a streaming job over one half of a table, then, restarted, over both."""
    t = ShopTables(spark, folder)
    for other in tables:
        t[other].coalesce(1).write.parquet(f"{scratch}/in/{other}.parquet")
    early = F.col(time) < F.lit("2025-01-01" if name != "form" else "2027-01-01").cast("timestamp")
    for half in ([~early, early] if newer_first else [early, ~early]):
        t[name].filter(half).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{name}.parquet")
        run(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()


@pytest.mark.parametrize("newer_first", [False, True])
def test_audit_stream_survives_restart_and_late_rows(spark, sf001, scratch, newer_first):
    delivered_in_two_parts(spark, sf001, scratch, "audit_log", "created_at", audit.start_audit_stream, newer_first)
    assert_same(audit.read_audit_table(spark, f"{scratch}/out"), sf001, AUDIT_SQL)


@pytest.mark.parametrize("newer_first", [False, True])
def test_latest_attempts_survive_restart_and_late_rows(spark, sf001, scratch, newer_first):
    delivered_in_two_parts(spark, sf001, scratch, "audit_log", "created_at", registrations.start_latest_attempts, newer_first)
    log = BatchLog(spark, f"{scratch}/out", registrations.LATEST_SCHEMA)
    assert_same(log.current("email"), sf001, LATEST_SQL)


def test_registration_expiry_survives_restart(spark, sf001, scratch):
    delivered_in_two_parts(spark, sf001, scratch, "audit_log", "created_at", registrations.start_registration_expiry, tables=["client"])
    decisions = registrations.read_decisions(spark, f"{scratch}/out")
    assert_same(decisions.drop("confirmed"), sf001, analytics.REGISTRATION_OUTCOMES_SQL)
    assert_same(registrations.expiry_windows(decisions), sf001, EXPIRY_COUNTS_SQL)


def test_order_numbers_go_on_after_a_restart(spark, sf001, scratch):
    """As one batch or in two, a store's orders of a year get the same numbers, and no stored one."""
    t = ShopTables(spark, sf001)
    delivered_in_two_parts(spark, sf001, scratch, "form", "submitted_at", orders.start_order_numbers, True, ["shop_order", "client", "store", "product"])
    given = BatchLog(spark, f"{scratch}/out/given", orders.NUMBER_SCHEMA).read()
    at_once = forms.create_orders(spark, sf001).filter("accepted")
    numbers = {r.order_num for r in given.collect()}
    assert numbers == {r.new_id for r in at_once.collect()} and len(numbers) == given.count()
    assert given.select("batch_id").distinct().count() == 2
    assert t.shop_order.filter(F.col("order_num").isin(*numbers)).count() == 0
    assert {r.form_id for r in given.collect()} == {int(r.submission) for r in at_once.collect()}
