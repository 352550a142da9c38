"""Declared schemas and key constraints of the twelve shop tables.

One source for the loader (schemas are never inferred), the quality checks
(NOT NULL, unique and foreign key lists) and the foreign key repair job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS, D = T.TimestampType(), T.DateType()
MONEY = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "category": _struct(("category_id", L), ("name", S), ("description", S), ("parent_category_id", L)),
    "store": _struct(("store_id", S), ("name", S), ("date_of_founding", D), ("physical_address", S),
                     ("store_email", S), ("rating", T.DecimalType(3, 2))),
    "personal": _struct(("id", S), ("first_name", S), ("last_name", S), ("ssn", S), ("email", S),
                        ("created_at", TS)),
    "permissions": _struct(("permission_id", L), ("personal_id", S), ("type", S), ("authorisation", S),
                           ("created_at", TS)),
    "client": _struct(("client_id", L), ("first_name", S), ("last_name", S), ("email", S), ("created_at", TS)),
    "product": _struct(("id", S), ("code", S), ("description", S), ("price", MONEY), ("availability", I),
                       ("weight", MONEY), ("dimensions", S), ("production_time", I), ("category_id", L),
                       ("store_id", S), ("created_at", TS)),
    "shop_order": _struct(("order_num", S), ("client_id", L), ("order_date", TS), ("quantity", I),
                          ("payment_method", S), ("discount", MONEY), ("delivery_address", S),
                          ("store_id", S), ("status", S), ("created_at", TS)),
    "order_items": _struct(("item_id", L), ("order_num", S), ("product_code", S), ("quantity", I),
                           ("price", MONEY), ("created_at", TS)),
    "review": _struct(("review_id", S), ("client_id", L), ("product_code", S), ("rating", I), ("comment", S),
                      ("review_date", TS), ("created_at", TS)),
    "request": _struct(("request_num", S), ("date_and_time", TS), ("problem", S), ("client_id", L),
                       ("store_id", S), ("status", S), ("created_at", TS)),
    "refund": _struct(("refund_id", S), ("order_num", S), ("amount", MONEY), ("reason", S), ("status", S),
                      ("request_date", TS), ("processed_date", TS), ("created_at", TS)),
    "audit_log": _struct(("log_id", L), ("user_id", S), ("action", S), ("resource_type", S),
                         ("resource_id", S), ("details", S), ("ip_address", S), ("created_at", TS)),
}

REQUIRED_TABLES: list[str] = list(SCHEMAS)

_REGISTRATION = (("first_name", S), ("last_name", S), ("ssn", S), ("email", S), ("store_id", S), ("date_of_hire", D), ("store_name", S),
                 ("store_address", S), ("store_email", S), ("date_of_founding", D), ("signature", S), ("address", S), ("city", S),
                 ("postcode", S), ("country", S), ("password", S), ("confirm_password", S))
_ORDER = (("client_id", L), ("payment_method", S), ("discount", MONEY), ("delivery_address", S),
          ("items", T.ArrayType(_struct(("product_code", S), ("quantity", I), ("price", MONEY)))))
_PRODUCT = (("description", S), ("price", MONEY), ("availability", I), ("weight", MONEY), ("dimensions", S), ("production_time", I),
            ("category_id", L), ("images", T.ArrayType(S)), ("colors", T.ArrayType(S)), ("code", S), ("fields", T.ArrayType(S)))

#: Tables that only some jobs need. ``form`` holds submitted forms of every kind, each filling its own columns.
MORE_SCHEMAS: dict[str, T.StructType] = {
    "image": _struct(("image_id", L), ("product_code", S), ("image_url", S), ("is_primary", T.BooleanType()), ("created_at", TS)),
    "color": _struct(("color_id", L), ("product_code", S), ("name", S), ("hex_code", S), ("created_at", TS)),
    "report": _struct(("id", S), ("store_id", S), ("period", S), ("start_date", D), ("end_date", D), ("type", S), ("generated_by", S),
                      ("generated_at", TS), ("created_at", TS)),
    "form": _struct(("form_id", L), ("kind", S), ("submitted_by", S), ("submitted_at", TS), *_REGISTRATION, *_ORDER, *_PRODUCT,
                    ("record_id", S), ("status", S)),
}


def schema_of(table: str) -> T.StructType | None:
    return SCHEMAS.get(table) or MORE_SCHEMAS.get(table)


# Primary key of each table (its first column).
PRIMARY_KEYS: dict[str, str] = {t: s.fields[0].name for t, s in SCHEMAS.items()}

# Columns the shop declares PRIMARY KEY or UNIQUE, in declaration order.
UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("category", "category_id"), ("store", "store_id"), ("store", "store_email"),
    ("personal", "id"), ("personal", "ssn"), ("personal", "email"),
    ("permissions", "permission_id"), ("client", "client_id"), ("client", "email"),
    ("product", "id"), ("product", "code"), ("shop_order", "order_num"),
    ("order_items", "item_id"), ("review", "review_id"), ("request", "request_num"),
    ("refund", "refund_id"), ("audit_log", "log_id"),
]

# Columns the shop declares NOT NULL (keys aside).
NOT_NULL_COLUMNS: list[tuple[str, str]] = [
    ("category", "name"),
    ("store", "name"), ("store", "date_of_founding"), ("store", "physical_address"), ("store", "store_email"),
    ("personal", "first_name"), ("personal", "last_name"), ("personal", "ssn"), ("personal", "email"),
    ("permissions", "type"),
    ("client", "first_name"), ("client", "last_name"), ("client", "email"),
    ("product", "code"), ("product", "description"), ("product", "price"), ("product", "availability"),
    ("shop_order", "order_date"), ("shop_order", "quantity"), ("shop_order", "payment_method"),
    ("shop_order", "delivery_address"),
    ("order_items", "quantity"), ("order_items", "price"),
    ("review", "rating"), ("review", "review_date"),
    ("request", "date_and_time"), ("request", "problem"),
    ("refund", "amount"), ("refund", "reason"), ("refund", "request_date"),
    ("audit_log", "action"),
]

# Foreign keys: (child table, child column, parent table, parent column, action on parent delete).
FOREIGN_KEYS: list[tuple[str, str, str, str, str]] = [
    ("category", "parent_category_id", "category", "category_id", "SET NULL"),
    ("product", "category_id", "category", "category_id", "SET NULL"),
    ("product", "store_id", "store", "store_id", "CASCADE"),
    ("permissions", "personal_id", "personal", "id", "CASCADE"),
    ("shop_order", "client_id", "client", "client_id", "SET NULL"),
    ("shop_order", "store_id", "store", "store_id", "SET NULL"),
    ("order_items", "order_num", "shop_order", "order_num", "CASCADE"),
    ("order_items", "product_code", "product", "code", "SET NULL"),
    ("review", "client_id", "client", "client_id", "SET NULL"),
    ("review", "product_code", "product", "code", "CASCADE"),
    ("request", "client_id", "client", "client_id", "SET NULL"),
    ("request", "store_id", "store", "store_id", "CASCADE"),
    ("refund", "order_num", "shop_order", "order_num", "CASCADE"),
]

# The same for the tables that only some jobs need.
MORE_FOREIGN_KEYS: list[tuple[str, str, str, str, str]] = [
    ("image", "product_code", "product", "code", "CASCADE"),
    ("color", "product_code", "product", "code", "CASCADE"),
    ("report", "store_id", "store", "store_id", "CASCADE"),
]

# Allowed status values, exact text.
ORDER_STATUSES = ["pending", "processing", "shipping", "delivered", "canceled"]
REQUEST_STATUSES = ["pending", "in_progress", "resolved", "closed"]
REFUND_STATUSES = ["pending", "approved", "rejected"]

ADMIN_ID = "000000"
