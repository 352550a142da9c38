import datetime as dt

import pytest
from pyspark.sql import functions as F

from stallwise.operators.ranking import global_rank, rank_within
from stallwise.plans import ids
from tests.oracle import assert_same


@pytest.mark.parametrize("fn,sql", [(ids.sequence_counts, ids.SEQUENCE_COUNTS_SQL),
                                    (ids.max_codes, ids.MAX_CODES_SQL)], ids=["sequence_counts", "max_codes"])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_rank_within_matches_row_number_with_a_hot_group(spark):
    # One group holds most rows, as a best-selling store would.
    rows = [("hot" if i % 3 else f"g{i % 7}", i * 7919 % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(6)
    got = {r["id"]: r["rank"] for r in rank_within(df, ["g"], [F.col("v").asc(), F.col("id").asc()]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == want


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(500)], "id int, v int").repartition(5)
    got = sorted((r["rank"], r["v"], r["id"]) for r in global_rank(df, [F.col("v").asc(), F.col("id").asc()]).collect())
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == sorted((v, i) for i, v in [(i, (i * 37) % 101) for i in range(500)])


def _brute_product_numbers(largest, n):
    out, x = [], largest
    while len(out) < n:
        x += 1
        if x % 10000:
            out.append(x)
    return out


@pytest.mark.parametrize("largest", [0, 1, 9998, 9999, 10000, 10001, 19999, 20000, 123456])
def test_nth_product_number_skips_multiples_of_10000(spark, largest):
    df = spark.range(1, 25).select(F.col("id").alias("n"))
    numbers = df.select("n", ids.nth_product_number(F.lit(largest).cast("bigint"), F.col("n"))).collect()
    got = [r[1] for r in sorted(numbers)]
    assert got == _brute_product_numbers(largest, 24)


def test_assign_product_codes_edges(spark):
    existing = spark.createDataFrame([("001", "0019998"), ("001", "001x"), ("002", "00212345678"), ("003", "003")],
                                     "store_id string, code string")
    t0 = dt.datetime(2026, 12, 2)
    new = spark.createDataFrame([("a", "001", t0), ("b", "001", t0), ("c", "001", t0 + dt.timedelta(1)),
                                 ("d", "002", t0), ("e", "004", t0), ("f", "003", t0)],
                                "submission_id string, store_id string, created_at timestamp")
    got = {r[0]: r[2] for r in ids.assign_product_codes(existing, new).collect()}
    assert got == {"a": "0019999", "b": "00110001", "c": "00110002", "d": "00212345679", "e": "0040001",
                   "f": "0030001"}


def test_assign_order_numbers_continue_and_never_cut(spark):
    existing = spark.createDataFrame([("001", dt.datetime(2026, 1, 1))] * 3 + [("002", dt.datetime(2025, 5, 1))],
                                     "store_id string, order_date timestamp")
    new = spark.createDataFrame([("s2", "001", dt.datetime(2026, 12, 5)), ("s1", "001", dt.datetime(2026, 12, 5)),
                                 ("s3", "002", dt.datetime(2026, 12, 6)), ("s4", "003", dt.datetime(2027, 1, 1))],
                                "submission_id string, store_id string, order_date timestamp")
    got = {r[0]: r[2] for r in ids.assign_order_numbers(existing, new).collect()}
    assert got == {"s1": "00102600004", "s2": "00102600005", "s3": "00202600001", "s4": "00302700001"}


def test_assign_employee_ids_fill_gaps_and_reject_full_store(spark):
    personal = spark.createDataFrame([("001001",), ("001003",)] + [(f"002{i:03d}",) for i in range(1, 1000)],
                                     "id string")
    regs = spark.createDataFrame([("001", 1), ("001", 2), ("002", 1), ("005", 1)], "store_id string, registration int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in ids.assign_employee_ids(personal, regs).collect()}
    assert got == {("001", 1): ("001002", False), ("001", 2): ("001004", False), ("002", 1): (None, True),
                   ("005", 1): ("005001", False)}


def test_assign_store_ids_reject_beyond_999(spark):
    store = spark.createDataFrame([("997",), ("010",)], "store_id string")
    regs = spark.createDataFrame([(1,), (2,), (3,)], "registration int")
    got = sorted(tuple(r) for r in ids.assign_store_ids(store, regs).collect())
    assert got == [(1, "998", False), (2, "999", False), (3, None, True)]
