import math

import pytest

from stallwise.plans import analytics
from stallwise.sources.schemas import schema_of
from stallwise.sources.tables import shop_tables
from tests.oracle import assert_same, duck_rows

CASES = [
    (analytics.admin_totals, analytics.ADMIN_TOTALS_SQL),
    (analytics.client_stats, analytics.CLIENT_STATS_SQL),
    (analytics.admin_reports, analytics.ADMIN_REPORTS_SQL),
    (analytics.audit_action_counts, analytics.AUDIT_ACTION_COUNTS_SQL),
    (analytics.top_products_by_revenue, analytics.TOP_PRODUCTS_BY_REVENUE_SQL),
    (analytics.category_sales_rollup, analytics.CATEGORY_SALES_ROLLUP_SQL),
    (analytics.store_monthly_rank, analytics.STORE_MONTHLY_RANK_SQL),
    (analytics.client_cohort_retention, analytics.CLIENT_COHORT_RETENTION_SQL),
    (analytics.repeat_purchase_rate, analytics.REPEAT_PURCHASE_RATE_SQL),
    (analytics.refund_rate_by_store, analytics.REFUND_RATE_BY_STORE_SQL),
    (analytics.product_co_purchase, analytics.PRODUCT_CO_PURCHASE_SQL),
    (analytics.client_rfm_segments, analytics.CLIENT_RFM_SEGMENTS_SQL),
    (analytics.registration_funnel, analytics.REGISTRATION_FUNNEL_SQL),
    (analytics.client_sessions, analytics.CLIENT_SESSIONS_SQL),
    (analytics.login_failure_bursts, analytics.LOGIN_FAILURE_BURSTS_SQL),
    (analytics.change_log, analytics.CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_co_purchase_counts_orders_not_lines(spark, scratch):
    """Made-up lines: repeated ones count once, those without order or product not at all."""
    lines = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"), ("2", "a"), ("2", "c"), ("3", "c"), ("3", "c"), ("3", "a"), ("3", None),
             (None, "a"), (None, "b"), (None, "c"), ("4", "a"), ("5", "d"), ("5", "d"), ("5", "a"), ("", "b"), ("", "")]
    (spark.createDataFrame([], schema_of("order_items"))
     .unionByName(spark.createDataFrame(lines, "order_num string, product_code string"), allowMissingColumns=True)
     .write.parquet(f"{scratch}/order_items.parquet"))
    pairs = {n: sorted(tuple(r) for r in analytics.product_co_purchase(spark, scratch, n).collect()) for n in (1, 2, 3)}
    assert pairs == {1: [("", "b", 1), ("a", "b", 2), ("a", "c", 2), ("a", "d", 1), ("b", "c", 1)], 2: [("a", "b", 2), ("a", "c", 2)], 3: []}


def test_registration_outcomes(spark, sf001, odd):
    for folder in (sf001, odd):
        df = analytics.registration_outcomes(shop_tables(spark, folder)).drop("confirmed")
        assert_same(df, folder, analytics.REGISTRATION_OUTCOMES_SQL)


def test_approx_distinct_within_tolerance(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r[0]: r[1] for r in analytics.approx_distinct_clients(spark, folder).collect()}
        want = dict(duck_rows(folder, analytics.APPROX_DISTINCT_CLIENTS_EXACT_SQL))
        assert got.keys() == want.keys()
        for k, exact in want.items():
            assert abs(got[k] - exact) <= max(0.05 * exact, 2), (k, got[k], exact)


def test_order_value_quantiles_within_one_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r[0]: tuple(r[1:]) for r in analytics.order_value_quantiles(spark, folder).collect()}
        want = {r[0]: tuple(r[1:]) for r in duck_rows(folder, analytics.ORDER_VALUE_QUANTILES_EXACT_SQL)}
        assert got.keys() == want.keys()
        for k, (n, p50, p90) in want.items():
            assert got[k][0] == n
            assert math.isclose(got[k][1], p50, rel_tol=0.01, abs_tol=1e-9), (k, got[k], p50)
            assert math.isclose(got[k][2], p90, rel_tol=0.01, abs_tol=1e-9), (k, got[k], p90)
