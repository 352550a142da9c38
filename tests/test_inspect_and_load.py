import shutil

from pyspark.sql import functions as F

from stallwise.plans import inspect
from stallwise.sources.schemas import REQUIRED_TABLES
from stallwise.sources.tables import SchemaMismatch, ShopTables, load_shop_tables


def test_load_shop_tables_counts_every_table(spark, sf001):
    got = {r["table"]: (r["present"], r["rows"]) for r in load_shop_tables(spark, sf001).collect()}
    assert set(got) == set(REQUIRED_TABLES)
    t = ShopTables(spark, sf001)
    for name in REQUIRED_TABLES:
        assert got[name] == (True, t[name].count())


def test_load_shop_tables_refuses_missing_and_retyped(spark, sf001, scratch):
    for name in REQUIRED_TABLES:
        if name not in ("store", "review"):
            shutil.copy(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    t = ShopTables(spark, sf001)
    t.review.withColumn("rating", F.col("rating").cast("string")).write.parquet(f"{scratch}/review.parquet")
    got = {r["table"]: (r["present"], r["rows"]) for r in load_shop_tables(spark, scratch).collect()}
    assert got["store"] == (False, None)
    assert got["review"] == (False, None)
    assert got["client"] == (True, t.client.count())
    try:
        ShopTables(spark, scratch).review.count()
        raise AssertionError("a retyped table must be refused")
    except SchemaMismatch:
        pass


def test_inspect_tables_defaults(spark, odd):
    df = inspect.inspect_tables(spark, odd)
    t = ShopTables(spark, odd)
    assert df.count() == sum(t[n].count() for n in REQUIRED_TABLES)
    cat = {r["key"]: r["shown"] for r in df.filter("table = 'category'").collect()}
    roots = [k for k, v in cat.items() if v["parent_category_id"] == "None"]
    assert roots and all(v["name"] != "" for v in cat.values())
    weights = [r["shown"]["weight"] for r in df.filter("table = 'product'").collect()]
    assert "0.00" in weights or all(w is not None for w in weights)


def test_listings_shorten_descriptions_and_addresses_only(spark, odd):
    t = ShopTables(spark, odd)
    listed = inspect.inspect_tables(spark, odd)
    for table, name, key, limit in [("product", "description", "id", 50), ("shop_order", "delivery_address", "order_num", 30), ("review", "comment", "review_id", None)]:
        wanted = []
        for r in t[table].select(key, name).collect():
            text = r[name] or "N/A"
            cut = limit and r[name] and (len(text) > limit or limit == 30)
            wanted.append((r[key], text[:limit] + "..." if cut else text))
        found = [(r.key, r.shown[name]) for r in listed.filter(F.col("table") == table).collect()]
        assert sorted(found, key=str) == sorted(wanted, key=str)
