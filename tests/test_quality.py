import pytest

from stallwise.plans import quality
from tests.oracle import assert_same

CASES = [
    (quality.required_fields_check, quality.REQUIRED_FIELDS_CHECK_SQL),
    (quality.email_format_check, quality.EMAIL_FORMAT_CHECK_SQL),
    (quality.ssn_format_check, quality.SSN_FORMAT_CHECK_SQL),
    (quality.unique_keys_check, quality.UNIQUE_KEYS_CHECK_SQL),
    (quality.orphan_keys_check, quality.ORPHAN_KEYS_CHECK_SQL),
    (quality.rating_range_check, quality.RATING_RANGE_CHECK_SQL),
    (quality.not_null_check, quality.NOT_NULL_CHECK_SQL),
    (quality.founding_date_check, quality.FOUNDING_DATE_CHECK_SQL),
    (quality.order_consistency_check, quality.ORDER_CONSISTENCY_CHECK_SQL),
    (quality.status_values_check, quality.STATUS_VALUES_CHECK_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_email_pattern_edges(spark):
    from pyspark.sql import functions as F
    # Made-up addresses for the test.
    values = ["a.b@shop.example", "a@b.c", "a@b.co\n", "a@b.co ", " a@b.co", "A+x@B-c.Org", "no-at.example", None]
    df = spark.createDataFrame([(v,) for v in values], "e string")
    got = [r[0] for r in df.select(quality.email_valid(F.col("e"))).collect()]
    assert got == [True, False, False, False, False, True, False, False]


def test_password_policy(spark):
    # Made-up passwords for the test.
    rows = [(1, "Abcdef1!", "Abcdef1!"), (2, "abcdef1!", "abcdef1!"), (3, "Abcdef1!", "Abcdef1?"),
            (4, "Abc1!", "Abc1!"), (5, "Abcdefg1!#", "Abcdefg1!#"), (6, None, None), (7, "Abcdef1!\n", "Abcdef1!\n")]
    df = spark.createDataFrame(rows, "submission_id int, password string, confirm_password string")
    got = {r["submission_id"]: r["reason"] for r in quality.password_policy_check(df).collect()}
    assert got == {1: None, 2: "policy", 3: "confirmation", 4: "policy", 5: "policy", 6: "missing", 7: "policy"}
