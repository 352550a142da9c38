import pytest

from stallwise.plans import quality, writes
from stallwise.sources.schemas import REQUIRED_TABLES
from stallwise.sources.tables import ShopTables
from stallwise.sources.versions import TableStore
from tests.oracle import assert_same

CASES = [
    (writes.ensure_general_category, writes.ENSURE_GENERAL_CATEGORY_SQL),
    (writes.delete_products, writes.DELETE_PRODUCTS_SQL),
    (writes.apply_foreign_keys, writes.APPLY_FOREIGN_KEYS_SQL),
    (writes.review_intake, writes.REVIEW_INTAKE_SQL),
    (writes.refund_intake, writes.REFUND_INTAKE_SQL),
    (writes.set_employee_status, writes.SET_EMPLOYEE_STATUS_SQL),
    (writes.store_rating_refresh, writes.STORE_RATING_REFRESH_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def _published(spark, source, root):
    store = TableStore(spark, root)
    frames = {}
    for name in REQUIRED_TABLES:
        frames[name] = store.read(name) if store.versions(name) else ShopTables(spark, source)[name]
    return ShopTables.from_frames(spark, frames)


def test_apply_foreign_keys_leaves_no_orphans(spark, odd, scratch):
    summary = {r["fk"]: r["rows"] for r in writes.apply_foreign_keys(spark, odd, out=scratch).collect()}
    assert sum(summary.values()) > 0
    repaired = _published(spark, odd, scratch)
    assert quality.orphan_keys_check(spark, repaired).count() == 0
    again = writes.apply_foreign_keys(spark, repaired)
    assert {r["rows"] for r in again.collect()} == {0}


def test_delete_products_writes_new_versions(spark, sf001, scratch):
    summary = writes.delete_products(spark, sf001, out=scratch)
    gone = {r["code"] for r in summary.collect()}
    assert gone
    store = TableStore(spark, scratch)
    assert store.versions("product") == [1]
    product, review = store.read("product"), store.read("review")
    assert product.filter(product.code.isin(*gone)).count() == 0
    assert review.filter(review.product_code.isin(*gone)).count() == 0
    items = store.read("order_items")
    assert items.count() == ShopTables(spark, sf001).order_items.count()
    assert items.filter(items.product_code.isin(*gone)).count() == 0
    assert store.read("change").count() == len(gone)


def test_versions_are_kept_and_latest_wins(spark, sf001, scratch):
    store = TableStore(spark, scratch)
    writes.ensure_general_category(spark, sf001, out=scratch)
    writes.ensure_general_category(spark, sf001, out=scratch)
    assert store.versions("category") == [1, 2]
    assert store.read("category").filter("category_id = 1").collect()[0]["name"] == "General"


def test_review_intake_quarantines_rejected(spark, odd, scratch):
    result = writes.review_intake(spark, odd, out=scratch)
    store = TableStore(spark, scratch)
    accepted = result.filter("accepted").count()
    assert store.read("review").count() == accepted
    assert store.read("review_quarantine").count() == result.count() - accepted


def test_set_employee_status_rewrites_permissions(spark, sf001, scratch):
    result = {r["personal_id"]: r["type"] for r in writes.set_employee_status(spark, sf001, out=scratch).collect()}
    perms = TableStore(spark, scratch).read("permissions").collect()
    assert len(perms) == ShopTables(spark, sf001).permissions.count()
    for p in perms:
        if p["personal_id"] in result:
            assert p["type"] == result[p["personal_id"]]


def test_seed_roles_adds_only_missing(spark):
    roles = spark.createDataFrame([(1, "admin"), (9, "guest")], "role_id int, name string")
    got = sorted(tuple(r) for r in writes.seed_roles(roles).collect())
    assert got == [(1, "admin"), (2, "store_owner"), (3, "store_employee"), (4, "client"), (9, "guest")]
