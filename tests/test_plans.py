import re

import pytest

from stallwise.operators import ranking
from stallwise.plans import analytics, catalog, orders, people, quality, writes

BATCH_QUERIES = [catalog.product_catalog, catalog.catalog_page, catalog.related_products,
                 catalog.product_detail, orders.order_totals, orders.client_orders, orders.employee_tasks,
                 orders.task_counts, people.login_identity, people.email_conflicts, quality.orphan_keys_check,
                 quality.order_consistency_check, analytics.admin_reports, analytics.top_products_by_revenue, analytics.client_sessions,
                 analytics.registration_funnel, analytics.product_co_purchase, writes.apply_foreign_keys,
                 writes.ensure_general_category]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BATCH_QUERIES, ids=[f.__name__ for f in BATCH_QUERIES])
def test_no_nested_loop_cartesian_or_python(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(orders.employee_tasks(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(status,pending\)", plan), plan


def test_ranking_moves_only_per_task_counts_to_one_partition(spark, sf001, monkeypatch):
    sorts, store = [], ranking.materialised
    monkeypatch.setattr(ranking, "materialised", lambda df: sorts.append(_plan(df)) or store(df))
    lines = _plan(catalog.catalog_page(spark, sf001)).split("\n")
    assert sorts and all("rangepartitioning" in plan for plan in sorts)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line and i > 0 and "Window [" in lines[i - 1]:
            assert "_rank_part" in lines[i - 1], lines[i - 1]


def test_order_lines_reach_their_orders_as_plain_rows(spark, sf001):
    lines = _plan(orders.store_orders(spark, sf001)).split("\n")
    below = [lines[i + 1] for i, line in enumerate(lines) if "partial_collect_list" in line]
    assert len(below) == 1 and "Exchange hashpartitioning(order_num" in below[0], below


def test_co_purchase_moves_order_lines_once_by_product_and_once_by_order(spark, sf001):
    plan = _plan(analytics.product_co_purchase(spark, sf001))
    assert plan.count("FileScan") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(order_num", plan)) == 1
