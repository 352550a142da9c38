import pytest

from stallwise.plans import orders
from tests.oracle import assert_same

CASES = [
    (orders.order_totals, orders.ORDER_TOTALS_SQL),
    (orders.all_orders, orders.ALL_ORDERS_SQL),
    (orders.orders_all, orders.ORDERS_ALL_SQL),
    (orders.reviewable_orders, orders.REVIEWABLE_ORDERS_SQL),
    (orders.employee_tasks, orders.EMPLOYEE_TASKS_SQL),
    (orders.task_counts, orders.TASK_COUNTS_SQL),
    (orders.store_requests, orders.STORE_REQUESTS_SQL),
    (orders.store_refunds, orders.STORE_REFUNDS_SQL),
    (orders.client_requests, orders.CLIENT_REQUESTS_SQL),
    (orders.client_reviews, orders.CLIENT_REVIEWS_SQL),
    (orders.checkout_totals, orders.CHECKOUT_TOTALS_SQL),
    (orders.cart_merge, orders.CART_MERGE_SQL),
    (orders.item_price_drift, orders.ITEM_PRICE_DRIFT_SQL),
    (orders.owner_scope, orders.OWNER_SCOPE_SQL),
    (orders.pending_only, orders.PENDING_ONLY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


@pytest.mark.parametrize("fn,sql", [(orders.client_orders, orders.CLIENT_ORDERS_SQL),
                                    (orders.store_orders, orders.STORE_ORDERS_SQL)])
def test_nested_items(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        df = fn(spark, folder)
        assert df.schema["items"].dataType == orders.ITEM_TYPE
        assert_same(df, folder, sql)


def test_owner_scope_non_owner_is_empty(spark, sf001):
    assert orders.owner_scope(spark, sf001, "001002").count() == 0
    assert orders.owner_scope(spark, sf001, "000000").count() == 0


def test_lookup_many_keys_at_once(spark, sf001):
    from stallwise.sources.tables import ShopTables
    t = ShopTables(spark, sf001)
    keys = spark.createDataFrame([("c1@example.com",), ("nobody@example.com",), (None,)], "email string")
    emails = [r["email"] for r in t.client.select("email").limit(3).collect()]
    keys = keys.unionByName(spark.createDataFrame([(e,) for e in emails], "email string"))
    got = orders.lookup(t, "client", "email", keys)
    assert sorted(r["email"] for r in got.collect()) == sorted(emails)
