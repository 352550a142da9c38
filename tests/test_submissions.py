import datetime as dt
import decimal
import json

from pyspark.sql import types as T


from stallwise.plans import submissions as jobs
from stallwise.sources.schemas import SCHEMAS
from stallwise.sources.tables import ShopTables

T0 = dt.datetime(2026, 12, 5, 10, 0, tzinfo=dt.timezone.utc)
NOW = "2027-01-01 00:00:00"


def _value(field, v):
    if v is not None and isinstance(field.dataType, T.DecimalType):
        return decimal.Decimal(str(v))
    return v


def frame(spark, table, rows):
    fields = SCHEMAS[table].fields
    return spark.createDataFrame([tuple(_value(f, r.get(f.name)) for f in fields) for r in rows], SCHEMAS[table])


def shop(spark, **tables):
    frames = {name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS}
    return ShopTables.from_frames(spark, frames)


def base(spark):
    # Made-up shop rows for the tests.
    return shop(
        spark,
        store=[{"store_id": "001", "name": "A", "store_email": "a@s.example"},
               {"store_id": "002", "name": "B", "store_email": "b@s.example"}],
        client=[{"client_id": 10, "first_name": "Ann", "last_name": "Lee", "email": "ann@c.example"}],
        category=[{"category_id": 1, "name": "General"}, {"category_id": 5, "name": "Mugs"}],
        product=[{"id": "P1", "code": "0010001", "price": 2, "store_id": "001", "category_id": 5},
                 {"id": "P2", "code": "0019999", "price": 3, "store_id": "001", "category_id": 5}],
        shop_order=[{"order_num": "00102600001", "client_id": 10, "store_id": "001",
                     "order_date": dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), "quantity": 1}],
        order_items=[{"item_id": 7, "order_num": "00102600001", "product_code": "0010001", "quantity": 1, "price": 2}],
        personal=[{"id": "001001", "first_name": "O", "last_name": "W", "ssn": "1" * 13, "email": "o@s.example"},
                  {"id": "001002", "first_name": " e ", "last_name": "E", "ssn": "2" * 13, "email": "e@s.example"},
                  {"id": "000000", "first_name": "Admin", "last_name": "User", "ssn": "9" * 13,
                   "email": "admin@s.example"}],
        permissions=[{"permission_id": 1, "personal_id": "001001", "type": "BOSS"},
                     {"permission_id": 2, "personal_id": "001002", "type": "EMPLOYEE"}],
    )


def body(**kw):
    return json.dumps(kw)


def test_create_orders_all_or_nothing_and_defaults(spark):
    t = base(spark)
    bodies = spark.createDataFrame([
        ("s1", T0, body(client_id=10, store_id="001", order_date="2026-12-05T10:00:00Z", payment_method="",
                        items=[{"product_code": "0010001", "quantity": 2, "price": 2.0},
                               {"product_code": "0019999", "quantity": 1, "price": 3.0}])),
        ("s2", T0, body(client_id=10, store_id="001", order_date="2026-12-05T11:00:00Z",
                        items=[{"product_code": "0010001", "quantity": 1, "price": 2.0},
                               {"product_code": "9990000", "quantity": 1, "price": 3.0}])),
        ("s3", T0, body(client_id=99, store_id="001", order_date="2026-12-05T11:00:00Z",
                        items=[{"product_code": "0010001", "quantity": 1, "price": 2.0}])),
        ("s4", T0, body(client_id=10, store_id="001", order_date="2026-12-05T12:00:00Z", items=[])),
    ], "submission_id string, submitted_at timestamp, body string")
    result = jobs.create_orders(t, bodies, NOW)
    assert {r["submission_id"]: r["reason"] for r in result["rejected"].collect()} == {
        "s2": "item", "s3": "client"}
    order = result["shop_order"].orderBy("order_num").collect()
    assert [(o["order_num"], o["quantity"], o["payment_method"], o["delivery_address"], o["status"]) for o in order] == [
        ("00102600002", 3, "credit card", "Not specified", "pending"), ("00102600003", 0, "credit card", "Not specified", "pending")]
    items = sorted((r["item_id"], r["product_code"]) for r in result["order_items"].collect())
    assert items == [(8, "0010001"), (9, "0019999")]
    assert result["audit_log"].count() == 2


def test_insert_products_defaults_general_category_and_codes(spark):
    t = base(spark)
    forms = spark.createDataFrame([
        ("n1", "P9", "", None, 0, None, None, None, None, "001", T0, ["a.png", "b.png"], ["red"]),
        ("n2", "P10", "Cup", 5.0, 3, None, "1x2x3", 4, 5, "001", T0 + dt.timedelta(1), None, None),
        ("n3", "P11", "X", 1.0, 1, None, None, None, 5, None, T0, None, None),
    ], "submission_id string, id string, description string, price double, availability int, weight double, "
       "dimensions string, production_time int, category_id bigint, store_id string, created_at timestamp, "
       "images array<string>, colors array<string>")
    result = jobs.insert_products(t, forms, NOW)
    rows = {r["id"]: r for r in result["product"].collect()}
    assert rows["P9"]["code"] == "00110001" and rows["P10"]["code"] == "00110002"
    assert rows["P9"]["description"] == "No description" and rows["P9"]["dimensions"] == "0x0x0"
    assert rows["P9"]["category_id"] == 1 and rows["P10"]["category_id"] == 5
    assert rows["P9"]["production_time"] == 1
    assert {r["submission_id"]: r["reason"] for r in result["rejected"].collect()} == {"n3": "missing"}
    images = sorted((r["image_url"], r["is_primary"]) for r in result["image"].collect())
    assert images == [("a.png", True), ("b.png", False)]
    assert result["change"].count() == 2


def test_update_products_only_submitted_fields_and_explicit_null(spark):
    t = base(spark)
    changes = spark.createDataFrame([
        ("0010001", T0, ["price"], None, 9.5, None, None, None, None, None),
        ("0010001", T0 + dt.timedelta(1), ["description", "weight"], "New", None, None, None, None, None, None),
        ("0019999", T0, ["category_id"], None, None, None, None, None, None, None),
        ("nope", T0, ["price"], None, 1.0, None, None, None, None, None),
    ], "code string, changed_at timestamp, set_fields array<string>, description string, price double, "
       "availability int, weight double, dimensions string, production_time int, category_id bigint")
    result = jobs.update_products(t, changes)
    rows = {r["code"]: r for r in result["product"].collect()}
    assert float(rows["0010001"]["price"]) == 9.5 and rows["0010001"]["description"] == "New"
    assert rows["0010001"]["category_id"] == 5
    assert rows["0019999"]["category_id"] is None and float(rows["0019999"]["price"]) == 3
    logs = {r["product_code"]: r["changes"] for r in result["change"].collect()}
    assert logs == {"0010001": "Product updated: description, price, weight",
                    "0019999": "Product updated: category_id"}
    assert result["rejected"].count() == 1


def test_set_status_latest_allowed_change(spark):
    t = base(spark)
    changes = spark.createDataFrame([
        ("shop_order", "00102600001", "shipping", T0), ("shop_order", "00102600001", "delivered", T0 + dt.timedelta(1)),
        ("shop_order", "00102600001", "Delivered", T0 + dt.timedelta(2)), ("refund", "R1", "approved", T0),
    ], "table string, key string, status string, changed_at timestamp")
    result = jobs.set_status(t, changes)
    assert [r["status"] for r in result["shop_order"].collect()] == ["delivered"]
    assert sorted(r["reason"] for r in result["rejected"].collect()) == ["status", "unknown key"]


def test_register_clients_split_names_and_conflicts(spark):
    t = base(spark)
    regs = spark.createDataFrame([
        ("r1", T0, "Maya Stone", None, None, "maya@c.example", "1 St", "Town", "123", "NL", True, "client"),
        ("r2", T0, None, "Bo", "", "ANN@c.example ", None, None, None, None, None, "client"),
        ("r3", T0 + dt.timedelta(1), "Maya Two", None, None, "Maya@c.example", None, None, None, None, None, "client"),
        ("r4", T0, "Al", None, None, "al@c.example", "1 St", None, "1", "NL", None, "client"),
    ], "submission_id string, submitted_at timestamp, username string, first_name string, last_name string, "
       "email string, address string, city string, postcode string, country string, is_default boolean, "
       "user_type string")
    result = jobs.register_clients(t, regs, NOW)
    assert {r["submission_id"]: r["reason"] for r in result["rejected"].collect()} == {
        "r2": "email taken", "r3": "email taken"}
    clients = {r["email"]: (r["client_id"], r["first_name"], r["last_name"]) for r in result["client"].collect()}
    assert clients == {"maya@c.example": (11, "Maya", "Stone"), "al@c.example": (12, "Al", "")}
    assert [r["client_id"] for r in result["delivery_address"].collect()] == [11]


def test_register_employees_fill_gaps(spark):
    t = base(spark)
    regs = spark.createDataFrame([
        ("e1", T0, "001", "New", "One", "3" * 13, "n1@s.example", dt.date(2026, 12, 1)),
        ("e2", T0, "001", "New", "Two", "4" * 13, "n2@s.example", dt.date(2026, 12, 1)),
        ("e3", T0, "001", "Dup", "Ssn", "1" * 13, "n3@s.example", dt.date(2026, 12, 1)),
    ], "submission_id string, submitted_at timestamp, store_id string, first_name string, last_name string, "
       "ssn string, email string, date_of_hire date")
    result = jobs.register_employees(t, regs, NOW)
    assert sorted(r["id"] for r in result["accepted"].collect()) == ["001003", "001004"]
    assert {r["submission_id"]: r["reason"] for r in result["rejected"].collect()} == {"e3": "ssn taken"}
    assert sorted(r["permission_id"] for r in result["permissions"].collect()) == [3, 4]


def test_delete_employees_refuses_owners_and_admin(spark):
    t = base(spark)
    deletes = spark.createDataFrame([("001001",), ("001002",), ("000000",), ("777777",)], "personal_id string")
    result = jobs.delete_employees(t, deletes)
    assert [r["personal_id"] for r in result["accepted"].collect()] == ["001002"]
    assert {r["personal_id"]: r["reason"] for r in result["rejected"].collect()} == {
        "001001": "owner", "000000": "owner", "777777": "unknown employee"}
    assert sorted(r["id"] for r in result["personal"].collect()) == ["000000", "001001"]
    assert [r["personal_id"] for r in result["permissions"].collect()] == ["001001"]


def test_create_categories_trim_and_parent(spark):
    t = base(spark)
    subs = spark.createDataFrame([("c1", "  Bowls ", None, 5, T0), ("c2", "   ", None, None, T0),
                                  ("c3", "Lamps", None, 77, T0), ("c4", "Rings", "r", None, T0)],
                                 "submission_id string, name string, description string, parent_category_id bigint, "
                                 "submitted_at timestamp")
    result = jobs.create_categories(t, subs)
    assert sorted((r["category_id"], r["name"]) for r in result["category"].collect()) == [(6, "Bowls"), (7, "Rings")]
    assert {r["submission_id"]: r["reason"] for r in result["rejected"].collect()} == {"c2": "name", "c3": "parent"}
