import pytest
from pyspark.sql import functions as F

from stallwise.plans import catalog, clients, forms, orders, service
from stallwise.sources import text_files
from stallwise.sources.tables import ShopTables
from stallwise.sources.versions import TableStore
from tests.oracle import assert_same


@pytest.mark.parametrize("fn,sql", [
    (catalog.product_gallery, catalog.PRODUCT_GALLERY_SQL),
    (orders.production_backlog, orders.PRODUCTION_BACKLOG_SQL),
    (clients.merge_duplicate_clients, clients.MERGE_DUPLICATE_CLIENTS_SQL),
], ids=["gallery", "backlog", "merge"])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_merged_accounts_lose_nothing(spark, odd, scratch):
    merged = {r.client_id for r in clients.merge_duplicate_clients(spark, odd, out=scratch).collect()}
    store, t = TableStore(spark, scratch), ShopTables(spark, odd)
    assert merged and clients.duplicate_accounts(store.read("client")).count() == 0
    for table in clients.BELONGINGS.values():
        assert store.read(table).count() == t[table].count()
        assert store.read(table).filter(F.col("client_id").isin(*merged)).count() == 0


def test_order_forms_join_the_stored_tables(spark, sf001, scratch):
    t, store = ShopTables(spark, sf001), TableStore(spark, scratch)
    tables = ("shop_order", "order_items", "audit_log")
    store.commit(replaced={name: t[name] for name in tables})
    outcome = forms.create_orders(spark, sf001, out=scratch).cache()
    accepted = outcome.filter("accepted").count()
    new = store.read("shop_order").join(t.shop_order, "order_num", "left_anti")
    lines = store.read("order_items").join(new, "order_num", "left_semi")
    assert 0 < accepted == new.count() < outcome.count()
    assert store.read("shop_order").count() == t.shop_order.count() + accepted
    sent = t["form"].join(outcome.filter("accepted").select(F.col("submission").cast("long").alias("form_id")), "form_id")
    assert lines.count() == sent.select(F.explode("items")).count()
    assert new.agg(F.sum("quantity")).first()[0] == lines.agg(F.sum("quantity")).first()[0]
    logs = store.read("audit_log").filter("created_at = '2027-02-01'")
    assert logs.count() == accepted and logs.filter("log_id is null").count() == 0
    assert store.read("create_orders_quarantine").count() == outcome.count() - accepted


def test_status_forms_change_only_their_records(spark, sf001, scratch):
    outcome = forms.set_order_status(spark, sf001, out=scratch)
    new, old = TableStore(spark, scratch).read("shop_order"), ShopTables(spark, sf001).shop_order
    wanted = {r.submission.split(":")[1]: r.new_id for r in outcome.filter("accepted and submission like 'shop_order:%'").collect()}
    changed = {r.order_num: r.status for r in new.exceptAll(old).collect()}
    assert changed and changed.items() <= wanted.items() and new.count() == old.count()


def test_product_edits_write_the_new_table(spark, sf001, scratch):
    outcome = forms.update_products(spark, sf001, out=scratch)
    store, old = TableStore(spark, scratch), ShopTables(spark, sf001).product
    edited = {r.new_id for r in outcome.filter("accepted").collect()}
    changed = store.read("product").exceptAll(old)
    assert 0 < changed.count() and {r.code for r in changed.collect()} <= edited
    assert store.read("product").count() == old.count() and store.read("change").count() == len(edited)


def test_requests_and_refunds_continue_the_stored_ones(spark, sf001, scratch):
    t, store = ShopTables(spark, sf001), TableStore(spark, scratch)
    client = t.client.first().client_id
    asked = spark.sql(f"""select * from values ('a', timestamp'2031-05-02 10:00:00', 'broken clasp', {client}L, '001'),
        ('b', timestamp'2031-05-01 10:00:00', 'too small', {client}L, '001'), ('c', timestamp'2031-05-01', 'who?', -5L, '001')
        as t(submission_id, date_and_time, problem, client_id, store_id)""")  # made up for the test
    got = {r.submission_id: (r.accepted, r.request_num, r.status) for r in service.create_requests(t, asked, "2031-06-01", store).collect()}
    assert got == {"a": (True, f"00105031{client}02", "pending"), "b": (True, f"00105031{client}01", "pending"), "c": (False, None, None)}
    assert store.read("request").count() == t.request.count() + 2
    order = t.shop_order.filter("store_id = '002'").first().order_num
    back = spark.sql(f"""select * from values ('x', '{order}', 5.00BD, 'torn', timestamp'2031-05-02'), ('y', 'none', 5.00BD, 'torn', timestamp'2031-05-02')
        as t(submission_id, order_num, amount, reason, request_date)""")
    got = {r.submission_id: (r.accepted, r.refund_id, r.store_id) for r in service.create_refunds(t, back, "2031-06-01", store).collect()}
    assert got == {"x": (True, "0020503101", "002"), "y": (False, None, None)}
    logs = store.read("audit_log").filter("created_at = '2031-06-01'")
    assert {r.action: r["count"] for r in logs.groupBy("action").count().collect()} == {"REQUEST_CREATED": 2, "REFUND_CREATED": 1}
    assert store.read("create_requests_quarantine").count() == store.read("create_refunds_quarantine").count() == 1


@pytest.mark.parametrize("kind", ["csv", "json"])
def test_text_files_keep_every_value(spark, scratch, kind):
    rows = [(1, 'a,"b"\\n'), (2, ""), (3, None), (4, " two\nlines\r\nand spaces "), (5, "é\\"), (6, '"'), (7, "null")]
    df = spark.createDataFrame([(i, t, i) for i, t in rows], "id int, text string, n int")
    text_files.write_text(df.withColumn("n", F.col("n").cast("string") if kind == "csv" else F.col("n")), f"{scratch}/{kind}", kind)
    with open(f"{scratch}/{kind}/more.{kind}", "w") as more:  # a deliberately broken record
        more.write("id,text,n\n8,ok,many\n" if kind == "csv" else '{"id": 8, "text": "ok", "n": "many"}\n')
    got = {r.id: (r.text, r.n, r.broken, r.record) for r in text_files.load_table(spark, f"{scratch}/{kind}", kind, df.schema, "id").collect()}
    assert got.pop(8)[:3] == (None, None, True)
    assert got == {i: (t, i, False, None) for i, t in rows}
