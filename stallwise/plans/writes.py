"""Batch write jobs: table in, table out.

Each job computes the new table versions from whole tables, publishes them
with ``TableStore`` (old versions stay intact until the new ones are complete)
and returns a summary. They go to ``out``, or to a new folder of the run in the
shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.columns import rows
from stallwise.plans.people import distinct_log_rows
from stallwise.sources.schemas import FOREIGN_KEYS, SCHEMAS
from stallwise.sources.tables import ShopTables, shop_tables
from stallwise.session import materialised, run_folder
from stallwise.sources.versions import TableStore

GENERAL_CATEGORY_ID = 1

def _conform(df: DataFrame, table: str) -> DataFrame:
    """Columns and types of the declared schema, in declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def ensure_general_category(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Category 1 is the default category named 'General': renamed when it
    exists, created (with description 'Default category') when it does not."""
    t = shop_tables(spark, source)
    cat = t.category
    renamed = cat.withColumn("name", F.when(F.col("category_id") == GENERAL_CATEGORY_ID, F.lit("General"))
                             .otherwise(F.col("name")))
    present = cat.filter(F.col("category_id") == GENERAL_CATEGORY_ID).agg(F.count(F.lit(1))).scalar()
    missing = (spark.range(1).select(F.lit(GENERAL_CATEGORY_ID).cast("bigint").alias("category_id"),
                                     F.lit("General").alias("name"), F.lit("Default category").alias("description"),
                                     F.lit(None).cast("bigint").alias("parent_category_id"))
               .filter(present == 0))
    result = _conform(renamed.unionByName(missing), "category")
    store = TableStore(spark, out or run_folder(spark, "ensure_general_category"))
    store.publish("category", result)
    return store.read("category")


# The shop's five standard roles: (role_id, name).
STANDARD_ROLES = [(1, "admin"), (2, "store_owner"), (3, "store_employee"), (4, "client"), (5, "guest")]


def seed_roles(roles: DataFrame) -> DataFrame:
    """The roles table with every standard role present: roles already there
    (by name) are kept as they are, missing ones are added with their ids."""
    spark = roles.sparkSession
    standard = spark.createDataFrame(STANDARD_ROLES, "role_id int, name string")
    missing = standard.join(roles.select("name"), "name", "left_anti")
    return roles.select("role_id", "name").unionByName(missing.select("role_id", "name"))


def deleted_product_codes(t: ShopTables) -> DataFrame:
    """Codes named by product-deletion log entries that match an existing product."""
    named = (t.audit_log.filter(F.col("action") == "PRODUCT_DELETED")
             .select(F.col("resource_id").alias("code")).filter(F.col("code").isNotNull()).distinct())
    return named.join(t.product.select("code"), "code", "left_semi")


def delete_products(spark: SparkSession, source: str | ShopTables, out: str | None = None,
                    deleted_at: str = "2027-01-01 00:00:00") -> DataFrame:
    """Delete the products named by deletion log entries and apply the foreign
    keys: their reviews are removed (CASCADE), order lines keep their row but
    lose the product code (SET NULL). Returns per deleted code how many reviews
    were removed and lines unlinked; also writes new product,
    review and order_items versions and one 'Product deleted' change row each."""
    t = shop_tables(spark, source)
    gone = deleted_product_codes(t)
    reviews = (t.review.join(gone.select(F.col("code").alias("product_code")), "product_code", "left_semi")
               .groupBy(F.col("product_code").alias("code")).agg(rows().alias("reviews_removed")))
    items = (t.order_items.join(gone.select(F.col("code").alias("product_code")), "product_code", "left_semi")
             .groupBy(F.col("product_code").alias("code")).agg(rows().alias("items_unlinked")))
    summary = (gone.join(reviews, "code", "left").join(items, "code", "left")
               .select("code", F.coalesce("reviews_removed", F.lit(0)).cast("bigint").alias("reviews_removed"),
                       F.coalesce("items_unlinked", F.lit(0)).cast("bigint").alias("items_unlinked")))
    store = TableStore(spark, out or run_folder(spark, "delete_products"))
    flagged = gone.select(F.col("code").alias("_gone"))
    store.commit(replaced={
        "product": t.product.join(gone, "code", "left_anti"),
        "review": t.review.join(flagged, F.col("product_code") == F.col("_gone"), "left_anti"),
        "order_items": _conform(t.order_items.join(flagged, F.col("product_code") == F.col("_gone"), "left")
                                .withColumn("product_code", F.when(F.col("_gone").isNull(), F.col("product_code"))), "order_items"),
        "change": gone.select(F.to_timestamp(F.lit(deleted_at)).alias("date_and_time"), F.col("code").alias("product_code"),
                              F.lit("Product deleted").alias("changes"))})
    return summary


def _fk_step(child: DataFrame, column: str, parent_keys: DataFrame, action: str) -> tuple[DataFrame, DataFrame]:
    """One foreign key rule: (repaired child, number of rows it changed).
    The child meets the distinct parent keys once (a left join that cannot
    multiply rows) and every row is flagged as orphan or not."""
    keys = (parent_keys.select(F.col(parent_keys.columns[0]).alias("_parent")).distinct()
            .withColumn("_found", F.lit(True)))
    flagged = (child.join(keys, F.col(column) == F.col("_parent"), "left")
               .withColumn("_orphan", F.col(column).isNotNull() & F.col("_found").isNull())
               .drop("_parent", "_found"))
    changed = flagged.agg(F.count(F.when(F.col("_orphan"), 1)).alias("rows"))
    if action == "CASCADE":
        repaired = flagged.filter(~F.col("_orphan"))
    else:
        repaired = flagged.withColumn(column, F.when(F.col("_orphan"), F.lit(None)).otherwise(F.col(column)))
    return repaired.drop("_orphan"), changed


def apply_foreign_keys(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Repair every table against its foreign keys, rule by rule in dependency
    order, each rule seeing the parents as earlier rules left them: CASCADE
    deletes orphan rows, SET NULL blanks orphan keys. Returns one row per rule
    with the number of rows deleted or blanked. Every changed
    table is published once, as a new version, when all rules have been applied."""
    t = shop_tables(spark, source)
    current = {name: t[name] for name in {fk[0] for fk in FOREIGN_KEYS} | {fk[2] for fk in FOREIGN_KEYS}}
    store = TableStore(spark, out or run_folder(spark, "apply_foreign_keys"))
    counts = []
    for child, column, parent, parent_column, action in FOREIGN_KEYS:
        repaired, changed = _fk_step(current[child], column, current[parent].select(parent_column), action)
        counts.append(changed.select(F.lit(f"{child}.{column}").alias("fk"), F.lit(action).alias("action"),
                                     F.col("rows").cast("bigint").alias("rows")))
        counts[-1] = spark.createDataFrame(counts[-1].collect(), counts[-1].schema)  # one row
        current[child] = materialised(_conform(repaired, child))
    store.commit(replaced={child: current[child] for child in sorted({fk[0] for fk in FOREIGN_KEYS})})
    return reduce(lambda a, b: a.unionByName(b), counts)


def review_intake(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Validate reviews as submissions: rating 1..5 and a known product are
    required; a missing comment becomes ''. Accepted reviews are
    written to the review table and rejected ones, with their reason, to a
    quarantine table."""
    t = shop_tables(spark, source)
    known = t.product.select(F.col("code").alias("_code"), F.lit(True).alias("_known")).distinct()
    checked = (t.review.join(known, F.col("product_code") == F.col("_code"), "left")
               .withColumn("reason", F.when(~F.col("rating").between(1, 5) | F.col("rating").isNull(), "rating")
                           .when(F.col("_known").isNull(), "product"))
               .withColumn("comment", F.coalesce("comment", F.lit("")))
               .drop("_code", "_known"))
    store = TableStore(spark, out or run_folder(spark, "review_intake"))
    store.publish("review", _conform(checked.filter(F.col("reason").isNull()), "review"))
    store.publish("review_quarantine", checked.filter(F.col("reason").isNotNull()))
    return checked.select("review_id", F.col("reason").isNull().alias("accepted"), "reason", "comment")


def refund_intake(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Validate refunds as submissions: the order must exist, and the refund
    takes its store from the order. Rejected refunds go to a
    quarantine table and accepted ones to the refund table."""
    t = shop_tables(spark, source)
    orders = t.shop_order.select(F.col("order_num").alias("_order"), "store_id", F.lit(True).alias("_found"))
    checked = (t.refund.join(orders, F.col("order_num") == F.col("_order"), "left")
               .withColumn("accepted", F.col("_found").isNotNull()).drop("_order", "_found"))
    store = TableStore(spark, out or run_folder(spark, "refund_intake"))
    store.publish("refund", _conform(checked.filter("accepted"), "refund"))
    store.publish("refund_quarantine", checked.filter(~F.col("accepted")).drop("accepted")
                  .withColumn("reason", F.lit("unknown order")))
    return checked.select("refund_id", "accepted", "store_id")


STATUS_PREFIX = "Employee status updated to: "

# Employee status -> (permission type, authorisation); any other status gives
# the plain employee pair.
STATUS_PERMISSIONS = {"promoted": ("MANAGER", "extended_access"), "suspended": ("SUSPENDED", "no_access")}
DEFAULT_PERMISSION = ("EMPLOYEE", "limited_access")


def latest_employee_status(t: ShopTables) -> DataFrame:
    """Latest status change per existing employee (by time, then larger log_id)
    with the permission type and authorisation it gives."""
    events = distinct_log_rows(t.audit_log.filter(F.col("action") == "EMPLOYEE_STATUS_UPDATED")
                               .select("log_id", "resource_id", "details", "created_at"))
    status = F.when(F.col("details").startswith(STATUS_PREFIX),
                    F.trim(F.substring("details", len(STATUS_PREFIX) + 1, 1 << 30)))
    latest = (events.filter(F.col("resource_id").isNotNull())
              .groupBy(F.col("resource_id").alias("personal_id"))
              .agg(F.max_by(status, F.struct("created_at", "log_id")).alias("status")))
    ptype, auth = F.lit(DEFAULT_PERMISSION[0]), F.lit(DEFAULT_PERMISSION[1])
    for s, (pt, au) in STATUS_PERMISSIONS.items():
        ptype = F.when(F.col("status") == s, F.lit(pt)).otherwise(ptype)
        auth = F.when(F.col("status") == s, F.lit(au)).otherwise(auth)
    return (latest.join(t.personal.select(F.col("id").alias("personal_id")), "personal_id", "left_semi")
            .select("personal_id", "status", ptype.alias("type"), auth.alias("authorisation")))


def set_employee_status(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Apply each employee's latest status change from the audit log to their
    permission type and authorisation. Every permission row of
    those persons is rewritten in a new permissions version."""
    t = shop_tables(spark, source)
    result = latest_employee_status(t)
    new = result.select("personal_id", F.col("type").alias("_type"), F.col("authorisation").alias("_auth"))
    perms = (t.permissions.join(new, "personal_id", "left")
             .withColumn("type", F.coalesce("_type", "type"))
             .withColumn("authorisation", F.when(F.col("_type").isNotNull(), F.col("_auth"))
                         .otherwise(F.col("authorisation"))))
    TableStore(spark, out or run_folder(spark, "set_employee_status")).publish("permissions", _conform(perms, "permissions"))
    return result


def store_rating_refresh(spark: SparkSession, source: str | ShopTables, out: str | None = None) -> DataFrame:
    """Every store's rating recomputed from the valid (1..5) ratings of its
    products' reviews, rounded half up to two decimals (exactly, in integer
    arithmetic); 0.00 when none. A new store version carries it."""
    t = shop_tables(spark, source)
    per_product = (t.review.filter(F.col("rating").between(1, 5) & F.col("product_code").isNotNull())
                   .groupBy("product_code").agg(F.sum("rating").alias("s"), rows().alias("n")))
    per_store = (per_product.join(t.product.select(F.col("code").alias("product_code"), "store_id")
                                  .filter(F.col("store_id").isNotNull()), "product_code")
                 .groupBy("store_id").agg(F.sum("s").alias("s"), F.sum("n").alias("n")))
    hundredths = F.floor((F.col("s") * 200 + F.col("n")) / (F.col("n") * 2))
    rating = F.coalesce((hundredths.cast("decimal(20,0)") / 100).cast("decimal(3,2)"), F.lit(0).cast("decimal(3,2)"))
    result = (t.store.select("store_id").join(per_store, "store_id", "left")
              .select("store_id", rating.alias("rating")))
    stores = t.store.drop("rating").join(result, "store_id", "left")
    TableStore(spark, out or run_folder(spark, "store_rating_refresh")).publish("store", _conform(stores, "store"))
    return result


# SQL (DuckDB dialect) stating what each query returns; the tests compare the queries with it.

ENSURE_GENERAL_CATEGORY_SQL = """
SELECT category_id, CASE WHEN category_id = 1 THEN 'General' ELSE name END AS name, description, parent_category_id
FROM category
UNION ALL
SELECT 1, 'General', 'Default category', NULL WHERE NOT EXISTS (SELECT 1 FROM category WHERE category_id = 1)
"""

DELETE_PRODUCTS_SQL = """
WITH g AS (SELECT DISTINCT resource_id AS code FROM audit_log
           WHERE action = 'PRODUCT_DELETED' AND resource_id IN (SELECT code FROM product))
SELECT g.code, (SELECT count(*) FROM review r WHERE r.product_code = g.code) AS reviews_removed,
       (SELECT count(*) FROM order_items i WHERE i.product_code = g.code) AS items_unlinked
FROM g
"""

REVIEW_INTAKE_SQL = """
SELECT review_id, reason IS NULL AS accepted, reason, coalesce(comment, '') AS comment
FROM (SELECT r.*, CASE WHEN r.rating IS NULL OR r.rating NOT BETWEEN 1 AND 5 THEN 'rating'
                       WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.code = r.product_code) THEN 'product' END AS reason
      FROM review r) x
"""

REFUND_INTAKE_SQL = """
SELECT r.refund_id, o.order_num IS NOT NULL AS accepted, o.store_id
FROM refund r LEFT JOIN shop_order o ON o.order_num = r.order_num
"""

SET_EMPLOYEE_STATUS_SQL = """
WITH e AS (SELECT DISTINCT log_id, resource_id, details, created_at FROM audit_log
           WHERE action = 'EMPLOYEE_STATUS_UPDATED' AND resource_id IS NOT NULL),
l AS (SELECT resource_id AS personal_id,
             arg_max(CASE WHEN starts_with(details, 'Employee status updated to: ')
                          THEN trim(substr(details, 29)) END, (created_at, log_id)) AS status
      FROM e GROUP BY resource_id)
SELECT personal_id, status,
  CASE status WHEN 'promoted' THEN 'MANAGER' WHEN 'suspended' THEN 'SUSPENDED' ELSE 'EMPLOYEE' END AS type,
  CASE status WHEN 'promoted' THEN 'extended_access' WHEN 'suspended' THEN 'no_access' ELSE 'limited_access' END
    AS authorisation
FROM l WHERE personal_id IN (SELECT id FROM personal)
"""

STORE_RATING_REFRESH_SQL = """
WITH s AS (SELECT p.store_id, sum(r.rating) AS s, count(*) AS n FROM review r JOIN product p ON p.code = r.product_code
           WHERE r.rating BETWEEN 1 AND 5 AND p.store_id IS NOT NULL GROUP BY p.store_id)
SELECT st.store_id, CAST(coalesce(round(CAST(s.s AS DECIMAL(38,10)) / s.n, 2), 0) AS DECIMAL(3,2)) AS rating
FROM store st LEFT JOIN s ON s.store_id = st.store_id
"""

APPLY_FOREIGN_KEYS_SQL = """
WITH c1 AS (SELECT * REPLACE (CASE WHEN parent_category_id IN (SELECT category_id FROM category)
                                   THEN parent_category_id END AS parent_category_id) FROM category),
p1 AS (SELECT * REPLACE (CASE WHEN category_id IN (SELECT category_id FROM c1) THEN category_id END AS category_id)
       FROM product),
p2 AS (SELECT * FROM p1 WHERE store_id IS NULL OR store_id IN (SELECT store_id FROM store)),
m1 AS (SELECT * FROM permissions WHERE personal_id IS NULL OR personal_id IN (SELECT id FROM personal)),
o1 AS (SELECT * REPLACE (CASE WHEN client_id IN (SELECT client_id FROM client) THEN client_id END AS client_id)
       FROM shop_order),
o2 AS (SELECT * REPLACE (CASE WHEN store_id IN (SELECT store_id FROM store) THEN store_id END AS store_id) FROM o1),
i1 AS (SELECT * FROM order_items WHERE order_num IS NULL OR order_num IN (SELECT order_num FROM o2)),
i2 AS (SELECT * REPLACE (CASE WHEN product_code IN (SELECT code FROM p2) THEN product_code END AS product_code)
       FROM i1),
r1 AS (SELECT * REPLACE (CASE WHEN client_id IN (SELECT client_id FROM client) THEN client_id END AS client_id)
       FROM review),
r2 AS (SELECT * FROM r1 WHERE product_code IS NULL OR product_code IN (SELECT code FROM p2)),
q1 AS (SELECT * REPLACE (CASE WHEN client_id IN (SELECT client_id FROM client) THEN client_id END AS client_id)
       FROM request),
q2 AS (SELECT * FROM q1 WHERE store_id IS NULL OR store_id IN (SELECT store_id FROM store)),
f1 AS (SELECT * FROM refund WHERE order_num IS NULL OR order_num IN (SELECT order_num FROM o2))
SELECT 'category.parent_category_id' AS fk, 'SET NULL' AS action,
       (SELECT count(parent_category_id) FROM category) - (SELECT count(parent_category_id) FROM c1) AS rows
UNION ALL SELECT 'product.category_id', 'SET NULL', (SELECT count(category_id) FROM product) - (SELECT count(category_id) FROM p1)
UNION ALL SELECT 'product.store_id', 'CASCADE', (SELECT count(*) FROM p1) - (SELECT count(*) FROM p2)
UNION ALL SELECT 'permissions.personal_id', 'CASCADE', (SELECT count(*) FROM permissions) - (SELECT count(*) FROM m1)
UNION ALL SELECT 'shop_order.client_id', 'SET NULL', (SELECT count(client_id) FROM shop_order) - (SELECT count(client_id) FROM o1)
UNION ALL SELECT 'shop_order.store_id', 'SET NULL', (SELECT count(store_id) FROM o1) - (SELECT count(store_id) FROM o2)
UNION ALL SELECT 'order_items.order_num', 'CASCADE', (SELECT count(*) FROM order_items) - (SELECT count(*) FROM i1)
UNION ALL SELECT 'order_items.product_code', 'SET NULL', (SELECT count(product_code) FROM i1) - (SELECT count(product_code) FROM i2)
UNION ALL SELECT 'review.client_id', 'SET NULL', (SELECT count(client_id) FROM review) - (SELECT count(client_id) FROM r1)
UNION ALL SELECT 'review.product_code', 'CASCADE', (SELECT count(*) FROM r1) - (SELECT count(*) FROM r2)
UNION ALL SELECT 'request.client_id', 'SET NULL', (SELECT count(client_id) FROM request) - (SELECT count(client_id) FROM q1)
UNION ALL SELECT 'request.store_id', 'CASCADE', (SELECT count(*) FROM q1) - (SELECT count(*) FROM q2)
UNION ALL SELECT 'refund.order_num', 'CASCADE', (SELECT count(*) FROM refund) - (SELECT count(*) FROM f1)
"""
