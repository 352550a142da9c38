"""Batch jobs over submitted records: orders, products, product changes,
status changes, categories, registrations, report requests and employee
changes.

The shop handled one request at a time: validate, count existing rows for an
id, insert, log. Here a whole batch of submissions is one plan: validation is
a chain of column rules (the first failing rule is the reason), ids come from
``stallwise.plans.ids`` for the whole batch, and every job returns
``{"accepted": ..., "rejected": ..., <new rows per table>}`` as DataFrames.
``publish`` writes them: inserted rows as tables of new rows (to be appended),
changed tables as complete new versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.functions.columns import EMAIL_PATTERN, SSN_PATTERN, blank, or_default
from stallwise.operators.ranking import global_rank, rank_within
from stallwise.plans.ids import assign_employee_ids, assign_product_codes, assign_store_ids, continue_order_numbers, largest_order_numbers
from stallwise.plans.orders import owned_stores
from stallwise.session import materialised
from stallwise.sources.schemas import ADMIN_ID, ORDER_STATUSES, REFUND_STATUSES, REQUEST_STATUSES
from stallwise.sources.tables import ShopTables
from stallwise.sources.versions import TableStore

GENERAL_CATEGORY_ID = 1

ORDER_BODY = T.StructType([
    T.StructField("client_id", T.LongType()), T.StructField("store_id", T.StringType()),
    T.StructField("order_date", T.TimestampType()), T.StructField("payment_method", T.StringType()),
    T.StructField("discount", T.DecimalType(10, 2)), T.StructField("delivery_address", T.StringType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("product_code", T.StringType()), T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2))])))])

# Product fields a change may set, in the order the change log lists them.
PRODUCT_FIELDS = ["description", "price", "availability", "weight", "dimensions", "production_time", "category_id"]

# Defaults of a new product for values that are null, '' or 0 (the shop's `x || default`).
PRODUCT_DEFAULTS = {"description": "No description", "price": 0, "availability": 0, "weight": 0,
                    "dimensions": "0x0x0", "production_time": 1}

ALLOWED = {"shop_order": ("order_num", ORDER_STATUSES), "request": ("request_num", REQUEST_STATUSES),
           "refund": ("refund_id", REFUND_STATUSES)}


def first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition (a failure) holds; null when all pass."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def _split(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return checked.filter(F.col("reason").isNull()).drop("reason"), checked.filter(F.col("reason").isNotNull())


def _next_ids(df: DataFrame, existing_max: Column, order: list[Column], name: str) -> DataFrame:
    """Ids after the largest existing one, in ``order`` (a total order)."""
    return global_rank(df, order, "_n").withColumn(name, (existing_max + F.col("_n")).cast("bigint")).drop("_n")


def _max_of(df: DataFrame, column: str) -> Column:
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def _taken_emails(t: ShopTables) -> DataFrame:
    """Every e-mail on file (clients, staff, stores), lower-cased."""
    return (t.client.select(F.lower(F.trim("email")).alias("email"))
            .unionByName(t.personal.select(F.lower(F.trim("email")).alias("email")))
            .unionByName(t.store.select(F.lower(F.trim("store_email")).alias("email")))
            .filter(F.col("email").isNotNull()).distinct().withColumn("_taken", F.lit(True)))


def _first_in_batch(df: DataFrame, key: Column, order: list[Column], flag: str) -> DataFrame:
    """Flag rows whose ``key`` already came earlier in the same batch. The
    group is one key's submissions (a repeated e-mail), so a window per key
    stays small."""
    w = Window.partitionBy("_dupkey").orderBy(*order)
    return (df.withColumn("_dupkey", key).withColumn("_k", F.row_number().over(w))
            .withColumn(flag, F.col("_k") > 1).drop("_k", "_dupkey"))


def audit_entries(t: ShopTables, rows: DataFrame, user: Column, action: str, resource: str, key: str, details: str,
                  created: Column) -> DataFrame:
    """One audit row per row of ``rows``, all columns filled, numbered after the stored ones in ``key`` order."""
    numbered = _next_ids(rows, _max_of(t.audit_log, "log_id"), [F.col(key)], "log_id")
    return numbered.select("log_id", user.cast("string").alias("user_id"), F.lit(action).alias("action"), F.lit(resource).alias("resource_type"),
                           F.col(key).alias("resource_id"), F.lit(details).alias("details"), F.lit(None).cast("string").alias("ip_address"),
                           created.alias("created_at"))


def order_problems(t: ShopTables, orders: DataFrame) -> DataFrame:
    """Add ``reason``, null for orders the shop accepts: client and store exist, and every line has a quantity, a price
    and, when it names a product, a known one. Orders without lines and quantities of 0 are accepted."""
    named = (orders.select("submission_id", F.explode("items").alias("i"))
             .select("submission_id", F.col("i.product_code").alias("code"), (F.col("i.quantity").isNull() | F.col("i.price").isNull()).alias("gap")))
    known = t.product.select("code", F.lit(True).alias("_known")).distinct()
    bad = (named.join(known, "code", "left")
           .groupBy("submission_id").agg(F.bool_or(F.col("gap") | (F.col("code").isNotNull() & F.col("_known").isNull())).alias("_bad")))
    clients = t.client.select("client_id", F.lit(True).alias("_client"))
    stores = t.store.select("store_id", F.lit(True).alias("_store"))
    reason = first_failure([("missing", F.col("client_id").isNull() | blank("store_id") | F.col("order_date").isNull()),
                            ("client", F.col("_client").isNull()), ("store", F.col("_store").isNull()), ("item", F.col("_bad"))])
    return (orders.join(bad, "submission_id", "left").join(clients, "client_id", "left").join(stores, "store_id", "left")
            .withColumn("reason", reason).drop("_bad", "_client", "_store"))


def create_orders(t: ShopTables, bodies: DataFrame, now: str) -> dict[str, DataFrame]:
    """Submitted order bodies (submission_id, submitted_at, body JSON) into orders and order lines, see :func:`insert_orders`."""
    parsed = bodies.select("submission_id", "submitted_at", F.from_json("body", ORDER_BODY).alias("b"))
    return insert_orders(t, parsed.select("submission_id", "submitted_at", "b.*"), now)


def insert_orders(t: ShopTables, submitted: DataFrame, now: str) -> dict[str, DataFrame]:
    """Submitted orders (submission_id and the fields of an order body) into orders and order lines. An order is
    rejected as a whole when any line fails. Accepted orders get numbers continuing their store and year, quantity =
    sum of line quantities, defaults for empty payment method, discount and address, status 'pending', and an
    ORDER_CREATED audit row."""
    accepted, rejected = _split(materialised(order_problems(t, submitted)))
    numbers = continue_order_numbers(largest_order_numbers(t.shop_order), accepted)
    created = F.to_timestamp(F.lit(now))
    orders = materialised(
        accepted.join(numbers.select("submission_id", F.col("new_order_num").alias("order_num")), "submission_id")
        .select("submission_id", "order_num", "client_id", "order_date",
                F.aggregate(F.coalesce("items", F.array().cast(submitted.schema["items"].dataType)), F.lit(0),
                            lambda acc, x: acc + x.quantity).alias("quantity"),
                or_default("payment_method", "credit card").alias("payment_method"),
                F.coalesce("discount", F.lit(0).cast("decimal(10,2)")).alias("discount"),
                or_default("delivery_address", "Not specified").alias("delivery_address"),
                "store_id", F.lit("pending").alias("status"), created.alias("created_at")))
    lines = (accepted.select("submission_id", F.posexplode("items").alias("line", "item"))
             .join(orders.select("submission_id", "order_num"), "submission_id")
             .select("order_num", "line", "item.product_code", "item.quantity", "item.price"))
    items = (_next_ids(lines, _max_of(t.order_items, "item_id"), [F.col("order_num"), F.col("line")], "item_id")
             .select("item_id", "order_num", "product_code", "quantity", "price", created.alias("created_at")))
    audit = audit_entries(t, orders, F.col("client_id"), "ORDER_CREATED", "order", "order_num", "New order created", created)
    return {"accepted": orders, "rejected": rejected.select("submission_id", "reason"),
            "shop_order": orders.drop("submission_id"), "order_items": items, "audit_log": audit}


def insert_products(t: ShopTables, submitted: DataFrame, now: str) -> dict[str, DataFrame]:
    """Submitted products into product rows: empty values take the shop's
    defaults, a missing or unknown category becomes General, codes continue
    the store's numbers, images and colors become rows (the first image is the
    primary one), and each product gets a 'Product created' change row."""
    stores = t.store.select("store_id", F.lit(True).alias("_store"))
    categories = t.category.select("category_id", F.lit(True).alias("_cat"))
    checked = (submitted.join(stores, "store_id", "left").join(categories, "category_id", "left")
               .withColumn("reason", first_failure([("missing", blank("store_id")), ("store", F.col("_store").isNull())]))
               .withColumn("category_id", F.when(F.col("_cat").isNotNull(), F.col("category_id"))
                           .otherwise(F.lit(GENERAL_CATEGORY_ID).cast("bigint")))
               .drop("_store", "_cat"))
    accepted, rejected = _split(checked)
    codes = assign_product_codes(t.product.select("store_id", "code"),
                                 accepted.select("submission_id", "store_id", "created_at"))
    created = F.to_timestamp(F.lit(now))
    product = (accepted.join(codes.select("submission_id", F.col("new_code").alias("code")), "submission_id")
               .select("submission_id", "id", "code",
                       *[or_default(c, d).cast(dt).alias(c) for c, d, dt in [
                           ("description", PRODUCT_DEFAULTS["description"], "string"),
                           ("price", PRODUCT_DEFAULTS["price"], "decimal(10,2)"),
                           ("availability", PRODUCT_DEFAULTS["availability"], "int"),
                           ("weight", PRODUCT_DEFAULTS["weight"], "decimal(10,2)"),
                           ("dimensions", PRODUCT_DEFAULTS["dimensions"], "string"),
                           ("production_time", PRODUCT_DEFAULTS["production_time"], "int")]],
                       "category_id", "store_id", created.alias("created_at"), "images", "colors"))
    images = product.select("code", F.posexplode("images").alias("pos", "image_url")).select(
        F.col("code").alias("product_code"), "image_url", (F.col("pos") == 0).alias("is_primary"))
    colors = product.select(F.col("code").alias("product_code"), F.explode("colors").alias("name"))
    change = product.select(created.alias("date_and_time"), F.col("code").alias("product_code"),
                            F.lit("Product created").alias("changes"))
    return {"accepted": product.select("submission_id", "code"), "rejected": rejected.select("submission_id", "reason"),
            "product": product.drop("submission_id", "images", "colors"), "image": images, "color": colors,
            "change": change}


def update_products(t: ShopTables, changes: DataFrame) -> dict[str, DataFrame]:
    """Partial product updates: (code, changed_at, set_fields, <fields>). Only
    the fields listed in set_fields change, an explicit null writes null, and
    several changes of one product apply in time order (the latest setter of
    a field wins). One change row per product lists the changed fields."""
    known = t.product.select("code", F.lit(True).alias("_known"))
    checked = (changes.join(known, "code", "left")
               .withColumn("reason", first_failure([("unknown product", F.col("_known").isNull())])).drop("_known"))
    accepted, rejected = _split(checked)
    latest = [F.max_by(F.struct(F.col(f).alias("v")), F.when(F.array_contains("set_fields", f), F.col("changed_at")))
              .alias(f"_set_{f}") for f in PRODUCT_FIELDS]
    merged = accepted.groupBy("code").agg(F.max("changed_at").alias("changed_at"), *latest)
    product = t.product.join(merged, "code", "left")
    for f in PRODUCT_FIELDS:
        product = product.withColumn(f, F.when(F.col(f"_set_{f}").isNotNull(), F.col(f"_set_{f}.v"))
                                     .otherwise(F.col(f)))
    changed = F.concat_ws(", ", *[F.when(F.col(f"_set_{f}").isNotNull(), F.lit(f)) for f in PRODUCT_FIELDS])
    change = (merged.select(F.col("changed_at").alias("date_and_time"), F.col("code").alias("product_code"),
                            F.concat(F.lit("Product updated: "), changed).alias("changes")))
    columns = t.product.columns
    return {"accepted": merged.select("code", "changed_at"), "rejected": rejected.select("code", "changed_at", "reason"),
            "product": product.select(*columns), "change": change}


def set_status(t: ShopTables, changes: DataFrame) -> dict[str, DataFrame]:
    """Status changes (table, key, status, changed_at) of orders, requests and
    refunds: values outside the table's allowed list and unknown keys are
    rejected; per key the latest allowed change is applied."""
    out = {}
    accepted_all, rejected_all = [], []
    for table, (key, allowed) in ALLOWED.items():
        keys = t[table].select(F.col(key).alias("key"), F.lit(True).alias("_known"))
        mine = changes.filter(F.col("table") == table).join(keys, "key", "left")
        checked = mine.withColumn("reason", first_failure([
            ("unknown key", F.col("_known").isNull()), ("status", ~F.col("status").isin(*allowed))])).drop("_known")
        ok, bad = _split(checked)
        latest = ok.groupBy("key").agg(F.max_by("status", F.struct("changed_at", "status")).alias("_new"),
                                       F.max("changed_at").alias("changed_at"))
        out[table] = (t[table].join(latest.select(F.col("key").alias(key), "_new"), key, "left")
                      .withColumn("status", F.coalesce("_new", "status")).select(*t[table].columns))
        accepted_all.append(latest.select(F.lit(table).alias("table"), "key", F.col("_new").alias("status"),
                                          "changed_at"))
        rejected_all.append(bad.select("table", "key", "status", "changed_at", "reason"))
    out["accepted"] = accepted_all[0].unionByName(accepted_all[1]).unionByName(accepted_all[2])
    out["rejected"] = rejected_all[0].unionByName(rejected_all[1]).unionByName(rejected_all[2])
    return out


def create_categories(t: ShopTables, submitted: DataFrame) -> dict[str, DataFrame]:
    """Submitted categories (submission_id, name, description,
    parent_category_id, submitted_at): the trimmed name is required, a given
    parent must exist; ids continue after the largest."""
    parents = t.category.select(F.col("category_id").alias("parent_category_id"), F.lit(True).alias("_parent"))
    checked = (submitted.withColumn("name", F.trim("name")).join(parents, "parent_category_id", "left")
               .withColumn("reason", first_failure([
                   ("name", blank("name")),
                   ("parent", F.col("parent_category_id").isNotNull() & F.col("_parent").isNull())]))
               .drop("_parent"))
    accepted, rejected = _split(checked)
    rows = _next_ids(accepted, _max_of(t.category, "category_id"),
                     [F.col("submitted_at"), F.col("submission_id")], "category_id")
    category = rows.select("category_id", "name", "description", "parent_category_id")
    return {"accepted": rows.select("submission_id", "category_id"),
            "rejected": rejected.select("submission_id", "reason"), "category": category}


def register_clients(t: ShopTables, regs: DataFrame, now: str) -> dict[str, DataFrame]:
    """Client registrations (submission_id, submitted_at, username, first_name,
    last_name, email, address, city, postcode, country, is_default,
    user_type): missing names come from the user name ('first last'); the
    e-mail must match the pattern and be free (also within the batch, first
    come first served). Clients get ids after the largest; an address row is
    written only when all four address parts are given; other user types
    become user rows."""
    parts = F.split(F.trim(F.coalesce("username", F.lit(""))), " ")
    regs = (regs.withColumn("first_name", F.when(blank("first_name"), F.get(parts, 0)).otherwise(F.col("first_name")))
            .withColumn("last_name", F.when(blank("last_name"), F.get(parts, 1)).otherwise(F.col("last_name")))
            .withColumn("_email", F.lower(F.trim("email"))))
    regs = _first_in_batch(regs, F.col("_email"), [F.col("submitted_at"), F.col("submission_id")], "_again")
    checked = (regs.join(_taken_emails(t).withColumnRenamed("email", "_email"), "_email", "left")
               .withColumn("reason", first_failure([
                   ("missing", blank("email") | blank("first_name")),
                   ("email format", ~F.trim("email").rlike(EMAIL_PATTERN)),
                   ("email taken", F.col("_taken").isNotNull() | F.col("_again"))]))
               .drop("_taken", "_again", "_email"))
    accepted, rejected = _split(checked)
    is_client = F.coalesce(F.col("user_type"), F.lit("client")) == "client"
    clients = _next_ids(accepted.filter(is_client), _max_of(t.client, "client_id"),
                        [F.col("submitted_at"), F.col("submission_id")], "client_id")
    created = F.to_timestamp(F.lit(now))
    client = clients.select("client_id", "first_name", F.coalesce("last_name", F.lit("")).alias("last_name"),
                            F.trim("email").alias("email"), created.alias("created_at"))
    full_address = ~(blank("address") | blank("city") | blank("postcode") | blank("country"))
    address = clients.filter(full_address).select("client_id", "address", "city", "postcode", "country",
                                                  F.coalesce("is_default", F.lit(False)).alias("is_default"))
    users = accepted.filter(~is_client).select("submission_id", F.coalesce("username", F.trim("email")).alias("username"),
                                               F.trim("email").alias("email"), "user_type")
    return {"accepted": clients.select("submission_id", "client_id"),
            "rejected": rejected.select("submission_id", "reason"),
            "client": client, "delivery_address": address, "users": users}


def _staff_rules() -> list[tuple[str, Column]]:
    return [("missing", blank("first_name") | blank("last_name") | blank("ssn") | blank("email")),
            ("email format", ~F.col("email").rlike(EMAIL_PATTERN)),
            ("ssn format", ~F.col("ssn").rlike(SSN_PATTERN)),
            ("email taken", F.col("_taken").isNotNull() | F.col("_again")),
            ("ssn taken", F.col("_ssn_taken").isNotNull())]


def _staff_candidates(t: ShopTables, regs: DataFrame) -> DataFrame:
    ssns = t.personal.select("ssn").distinct().withColumn("_ssn_taken", F.lit(True))
    regs = _first_in_batch(regs.withColumn("_email", F.lower(F.trim("email"))), F.col("_email"),
                           [F.col("submitted_at"), F.col("submission_id")], "_again")
    return (regs.join(_taken_emails(t).withColumnRenamed("email", "_email"), "_email", "left")
            .join(ssns, "ssn", "left"))


def register_stores(t: ShopTables, regs: DataFrame, now: str) -> dict[str, DataFrame]:
    """Store registrations (submission_id, submitted_at, store_name,
    store_address, store_email, founding_date, first_name, last_name, ssn,
    email, signature): checked, given the next store ids (beyond 999
    rejected) and turned into store, owner (store id + '001'), boss,
    permission (BOSS / full_access) and user (store_owner) rows."""
    today = F.to_date(F.to_timestamp(F.lit(now)))
    store_mails = t.store.select(F.lower(F.trim("store_email")).alias("_store_email")).distinct() \
        .withColumn("_store_taken", F.lit(True))
    cand = (_staff_candidates(t, regs).withColumn("_store_email", F.lower(F.trim("store_email")))
            .join(store_mails, "_store_email", "left"))
    checked = cand.withColumn("reason", first_failure(
        [("missing", blank("store_name") | blank("store_address") | blank("store_email") | F.col("founding_date").isNull()
          | blank("signature"))]
        + _staff_rules()
        + [("store email", ~F.col("store_email").rlike(EMAIL_PATTERN) | F.col("_store_taken").isNotNull()),
           ("founding date", F.col("founding_date") > today)]))
    accepted, rejected = _split(checked)
    ranked = global_rank(accepted, [F.col("submitted_at"), F.col("submission_id")], "registration")
    ids = assign_store_ids(t.store.select("store_id"), ranked.select("registration"))
    placed = ranked.join(ids, "registration")
    full = placed.filter(F.col("rejected")).select("submission_id", F.lit("store limit").alias("reason"))
    ok = placed.filter(~F.col("rejected")).withColumn("owner_id", F.concat("store_id", F.lit("001")))
    created = F.to_timestamp(F.lit(now))
    perms = _next_ids(ok.select("owner_id", "submitted_at", "submission_id"), _max_of(t.permissions, "permission_id"),
                      [F.col("submitted_at"), F.col("submission_id")], "permission_id")
    return {
        "accepted": ok.select("submission_id", "store_id", "owner_id"),
        "rejected": rejected.select("submission_id", "reason").unionByName(full),
        "store": ok.select("store_id", F.trim("store_name").alias("name"), F.col("founding_date").alias("date_of_founding"),
                           F.col("store_address").alias("physical_address"), F.trim("store_email").alias("store_email"),
                           F.lit(0).cast("decimal(3,2)").alias("rating")),
        "personal": ok.select(F.col("owner_id").alias("id"), "first_name", "last_name", "ssn", F.trim("email").alias("email"),
                              created.alias("created_at")),
        "boss": ok.select(F.col("owner_id").alias("boss_id"), "signature"),
        "permissions": perms.select("permission_id", F.col("owner_id").alias("personal_id"), F.lit("BOSS").alias("type"),
                                    F.lit("full_access").alias("authorisation"), created.alias("created_at")),
        "users": ok.select(F.col("owner_id").alias("id"), F.concat_ws(" ", "first_name", "last_name").alias("username"),
                           F.trim("email").alias("email"), F.lit("store_owner").alias("user_type"),
                           F.lit(1).alias("force_password_change")),
    }


def register_employees(t: ShopTables, regs: DataFrame, now: str) -> dict[str, DataFrame]:
    """Employee registrations (submission_id, submitted_at, store_id,
    first_name, last_name, ssn, email, date_of_hire): checked, given the
    lowest free staff numbers of their store (a full store rejects them) and
    turned into staff, employee, permission (EMPLOYEE / limited_access) and
    user (store_employee) rows."""
    stores = t.store.select("store_id", F.lit(True).alias("_store"))
    cand = _staff_candidates(t, regs).join(stores, "store_id", "left")
    checked = cand.withColumn("reason", first_failure(
        [("store", F.col("_store").isNull())] + _staff_rules() + [("missing", F.col("date_of_hire").isNull())]))
    accepted, rejected = _split(checked)
    ranked = rank_within(accepted, ["store_id"], [F.col("submitted_at"), F.col("submission_id")], "registration")
    ids = assign_employee_ids(t.personal.select("id"), ranked.select("store_id", "registration"))
    placed = ranked.join(ids, ["store_id", "registration"])
    full = placed.filter(F.col("store_full")).select("submission_id", F.lit("store full").alias("reason"))
    ok = placed.filter(~F.col("store_full"))
    created = F.to_timestamp(F.lit(now))
    perms = _next_ids(ok.select("new_id", "submitted_at", "submission_id"), _max_of(t.permissions, "permission_id"),
                      [F.col("submitted_at"), F.col("submission_id")], "permission_id")
    return {
        "accepted": ok.select("submission_id", "store_id", F.col("new_id").alias("id")),
        "rejected": rejected.select("submission_id", "reason").unionByName(full),
        "personal": ok.select(F.col("new_id").alias("id"), "first_name", "last_name", "ssn", F.trim("email").alias("email"),
                              created.alias("created_at")),
        "employees": ok.select(F.col("new_id").alias("employee_id"), "date_of_hire"),
        "works_in_store": ok.select(F.col("new_id").alias("personal_id"), "store_id"),
        "permissions": perms.select("permission_id", F.col("new_id").alias("personal_id"), F.lit("EMPLOYEE").alias("type"),
                                    F.lit("limited_access").alias("authorisation"), created.alias("created_at")),
        "users": ok.select(F.col("new_id").alias("id"), F.concat_ws(" ", "first_name", "last_name").alias("username"),
                           F.trim("email").alias("email"), F.lit("store_employee").alias("user_type"),
                           F.lit(1).alias("force_password_change")),
    }


def report_rows(requests: DataFrame) -> DataFrame:
    """Report rows of report requests."""
    return requests.select(F.concat(F.lit("RPT_"), F.col("submission_id")).alias("id"), "store_id", "period",
                           "start_date", "end_date", "type", F.col("requester").alias("generated_by"),
                           F.col("requested_at").alias("generated_at"))


def register_reports(t: ShopTables, requests: DataFrame) -> dict[str, DataFrame]:
    """Report requests (submission_id, requester, store_id, period, type,
    start_date, end_date, requested_at): every field is required and the
    requester must own the store; accepted requests become report rows."""
    owned = owned_stores(t).select(F.col("personal_id").alias("requester"), "store_id", F.lit(True).alias("_owns"))
    checked = (requests.join(owned, ["requester", "store_id"], "left")
               .withColumn("reason", first_failure([
                   ("missing", blank("requester") | blank("store_id") | blank("period") | blank("type")
                    | F.col("start_date").isNull() | F.col("end_date").isNull()),
                   ("dates", F.col("end_date") < F.col("start_date")),
                   ("not owner", F.col("_owns").isNull())]))
               .drop("_owns"))
    accepted, rejected = _split(checked)
    report = report_rows(accepted)
    return {"accepted": accepted.select("submission_id", F.concat(F.lit("RPT_"), F.col("submission_id")).alias("id"),
                                        "store_id"),
            "rejected": rejected.select("submission_id", "reason"), "report": report}


def update_employees(t: ShopTables, changes: DataFrame) -> dict[str, DataFrame]:
    """Employee detail changes (personal_id, changed_at, first_name,
    last_name, email): only non-empty values change, the latest change of a
    field wins, the e-mail must match the pattern; the user row's e-mail and
    name ('first last') follow."""
    known = t.personal.select(F.col("id").alias("personal_id"), F.lit(True).alias("_known"))
    checked = (changes.join(known, "personal_id", "left")
               .withColumn("reason", first_failure([
                   ("unknown employee", F.col("_known").isNull()),
                   ("email format", ~blank(F.trim("email")) & ~F.trim("email").rlike(EMAIL_PATTERN))]))
               .drop("_known"))
    accepted, rejected = _split(checked)

    def latest(c: str) -> Column:
        value = F.nullif(F.trim(c), F.lit(""))
        return F.max_by(value, F.when(value.isNotNull(), F.col("changed_at"))).alias(f"_new_{c}")

    merged = accepted.groupBy("personal_id").agg(*[latest(c) for c in ("first_name", "last_name", "email")])
    personal = t.personal.join(merged.withColumnRenamed("personal_id", "id"), "id", "left")
    for c in ("first_name", "last_name", "email"):
        personal = personal.withColumn(c, F.coalesce(f"_new_{c}", c))
    personal = personal.select(*t.personal.columns)
    users = (personal.join(merged.select(F.col("personal_id").alias("id")), "id", "left_semi")
             .select("id", F.concat_ws(" ", "first_name", "last_name").alias("username"), "email"))
    return {"accepted": merged.select("personal_id"), "rejected": rejected.select("personal_id", "changed_at", "reason"),
            "personal": personal, "users": users}


def store_reports(report: DataFrame, t: ShopTables) -> DataFrame:
    """Each store's stored report requests, newest first (position 1 is the
    newest; ties by id), with the name of the person who asked."""
    people = t.personal.select(F.col("id").alias("generated_by"),
                               F.concat_ws(" ", "first_name", "last_name").alias("requested_by"))
    listed = report.join(people, "generated_by", "left")
    return (rank_within(listed, ["store_id"], [F.col("generated_at").desc(), F.col("id").asc()], "position")
            .select("store_id", "position", "id", "period", "type", "start_date", "end_date", "generated_by",
                    "requested_by", "generated_at"))


def delete_employees(t: ShopTables, deletes: DataFrame) -> dict[str, DataFrame]:
    """Delete employees (personal_id): owners (a BOSS permission row) and the
    admin are refused; the others lose their staff row, permission rows and,
    where those tables exist, assignment, employee and user rows."""
    bosses = (t.permissions.filter(F.col("type") == "BOSS").select(F.col("personal_id"), F.lit(True).alias("_boss"))
              .distinct())
    known = t.personal.select(F.col("id").alias("personal_id"), F.lit(True).alias("_known"))
    checked = (deletes.select("personal_id").distinct().join(known, "personal_id", "left").join(bosses, "personal_id", "left")
               .withColumn("reason", first_failure([
                   ("unknown employee", F.col("_known").isNull()),
                   ("owner", F.col("_boss").isNotNull() | (F.col("personal_id") == ADMIN_ID))]))
               .drop("_known", "_boss"))
    accepted, rejected = _split(checked)
    gone = accepted.select("personal_id")
    removed_perms = t.permissions.join(gone, "personal_id", "left_semi").groupBy("personal_id").agg(
        F.count(F.lit(1)).alias("permissions_removed"))
    return {"accepted": gone.join(removed_perms, "personal_id", "left")
            .select("personal_id", F.coalesce("permissions_removed", F.lit(0)).cast("bigint").alias("permissions_removed")),
            "rejected": rejected.select("personal_id", "reason"),
            "personal": t.personal.join(gone.withColumnRenamed("personal_id", "id"), "id", "left_anti"),
            "permissions": t.permissions.join(gone, "personal_id", "left_anti")}


#: Jobs that return some of their tables complete; all other tables hold new rows.
COMPLETE_TABLES = {
    "update_products": ("product",), "set_status": ("shop_order", "request", "refund"), "update_employees": ("personal",),
    "delete_employees": ("personal", "permissions"),
}


def publish(result: dict[str, DataFrame], out: str, spark, job: str, replaced: tuple[str, ...] | None = None) -> None:
    """Make every table of a job's result current under ``out``, all of them together or none.

    Tables hold new rows, which are added to the stored ones; complete ones (``replaced``, by default those that
    ``COMPLETE_TABLES`` names for the job) take their place. Rejected submissions are added to ``<job>_quarantine``."""
    replaced = COMPLETE_TABLES.get(job, ()) if replaced is None else replaced
    tables = {f"{job}_quarantine" if name == "rejected" else name: df for name, df in result.items() if name != "accepted"}
    TableStore(spark, out).commit({n: df for n, df in tables.items() if n in replaced}, {n: df for n, df in tables.items() if n not in replaced})


def outcome(result: dict[str, DataFrame], key: str, new_id: str | None = None) -> DataFrame:
    """One row per submission: (key, accepted, reason, new_id) as text."""
    acc = result["accepted"].select(F.col(key).cast("string").alias("submission"), F.lit(True).alias("accepted"),
                                    F.lit(None).cast("string").alias("reason"),
                                    (F.col(new_id).cast("string") if new_id else F.lit(None).cast("string"))
                                    .alias("new_id"))
    rej = result["rejected"].select(F.col(key).cast("string").alias("submission"), F.lit(False).alias("accepted"),
                                    "reason", F.lit(None).cast("string").alias("new_id"))
    return acc.unionByName(rej)
