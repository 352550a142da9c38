import pytest

from stallwise.plans import quality, removal, reports
from stallwise.sources.schemas import FOREIGN_KEYS, REQUIRED_TABLES
from stallwise.sources.tables import ShopTables
from stallwise.sources.versions import TableStore
from tests.oracle import assert_same, duck

REMOVE_STORES_SQL = """
WITH gone AS (SELECT code FROM product GROUP BY code HAVING bool_and(coalesce(store_id IN ('001', '007'), false))),
named AS (SELECT code FROM gone)
SELECT 'store' AS "table", count(*) AS removed, 0 AS blanked FROM store WHERE store_id IN ('001', '007')
UNION ALL SELECT 'product', count(*), 0 FROM product WHERE store_id IN ('001', '007')
UNION ALL SELECT 'request', count(*), 0 FROM request WHERE store_id IN ('001', '007')
UNION ALL SELECT 'report', count(*), 0 FROM report WHERE store_id IN ('001', '007')
UNION ALL SELECT 'image', count(*), 0 FROM image WHERE product_code IN (FROM named)
UNION ALL SELECT 'color', count(*), 0 FROM color WHERE product_code IN (FROM named)
UNION ALL SELECT 'review', count(*), 0 FROM review WHERE product_code IN (FROM named)
UNION ALL SELECT 'shop_order', 0, count(*) FROM shop_order WHERE store_id IN ('001', '007')
UNION ALL SELECT 'order_items', 0, count(*) FROM order_items WHERE product_code IN (FROM named)
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_remove_stores_matches_sql(spark, data_dir, folder, scratch):
    path = f"{data_dir}/{folder}"
    assert_same(removal.remove_stores(spark, path, out=scratch), path, REMOVE_STORES_SQL)
    store, old = TableStore(spark, scratch), duck(path)
    assert store.read("product").filter("store_id in ('001', '007')").count() == 0
    assert store.read("order_items").count() == old.execute("SELECT count(*) FROM order_items").fetchall()[0][0]
    assert store.versions("client") == []


def test_removing_nothing_writes_nothing(spark, sf001, scratch):
    found = removal.remove_stores(spark, sf001, stores=("nowhere",), out=scratch)
    assert {(r.removed, r.blanked) for r in found.collect()} == {(0, 0)} and found.count() == 9
    assert TableStore(spark, scratch).versions("store") == []


def test_deletion_equals_whole_table_repair(spark, sf001, scratch):
    """Starting from sound tables, travelling keys leave what a repair of all tables leaves."""
    from stallwise.plans.writes import apply_foreign_keys
    apply_foreign_keys(spark, sf001, out=f"{scratch}/sound")
    sound = TableStore(spark, f"{scratch}/sound")
    names = [n for n in REQUIRED_TABLES if n != "audit_log"]
    t = ShopTables.from_frames(spark, {n: sound.read(n) if sound.versions(n) else ShopTables(spark, sf001)[n] for n in names})
    ids = spark.createDataFrame([("003",)], "value string")
    changed = TableStore(spark, f"{scratch}/new")
    removal.delete_rows(t, "store", "store_id", ids, changed, FOREIGN_KEYS)
    travelled = ShopTables.from_frames(spark, {n: changed.read(n) if changed.versions(n) else t[n] for n in names})
    assert quality.orphan_keys_check(spark, travelled).count() == 0
    apply_foreign_keys(spark, t.with_table("store", t.store.filter("store_id <> '003'")), out=f"{scratch}/whole")
    whole = TableStore(spark, f"{scratch}/whole")
    for name in names:
        if whole.versions(name):
            a, b = travelled[name], whole.read(name)
            assert a.count() == b.count() and a.exceptAll(b).count() == 0, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_figures_match_direct_sums(spark, data_dir, folder):
    assert_same(reports.report_figures(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", reports.REPORT_FIGURES_SQL)


def test_failed_commit_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    store.commit(replaced={"a": spark.range(3), "b": spark.range(2)})
    broken = spark.range(5).selectExpr("id", "raise_error('made to fail') as x").selectExpr("id", "cast(x as string) as x")
    with pytest.raises(Exception):
        store.commit(replaced={"a": spark.range(9), "b": broken})
    with pytest.raises(Exception):
        store.commit(appended={"a": spark.range(9), "b": spark.range(1).selectExpr("id as other")})
    assert (store.read("a").count(), store.read("b").count(), store.versions("a")) == (3, 2, [1])
    store.append("b", spark.range(1))
    assert (store.read("b").count(), store.versions("b")) == (3, [1, 2])
