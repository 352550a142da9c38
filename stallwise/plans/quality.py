"""Table-wide data-quality checks.

The shop validated one record at a time as it arrived; here every rule runs
over whole tables and returns the failing rows with a reason. Large tables are
aggregated to distinct values before any join (orphans, duplicates), and each
table is scanned once for all its NOT NULL columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.functions.columns import EMAIL_PATTERN, PASSWORD_PATTERN, SSN_PATTERN, blank, rows
from stallwise.sources.schemas import (
    FOREIGN_KEYS,
    NOT_NULL_COLUMNS,
    ORDER_STATUSES,
    REFUND_STATUSES,
    REQUEST_STATUSES,
    UNIQUE_COLUMNS,
)
from stallwise.sources.tables import ShopTables, shop_tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Required fields per record type, in the order the shop checked them.
REQUIRED_FIELDS: dict[str, tuple[str, list[str]]] = {
    "client": ("client_id", ["first_name", "last_name", "email"]),
    "personal": ("id", ["first_name", "last_name", "ssn", "email"]),
    "store": ("store_id", ["name", "date_of_founding", "physical_address", "store_email"]),
    "product": ("id", ["code", "price", "store_id"]),
}


def first_missing(fields: list[str]) -> Column:
    """Name of the first field that is null or exactly ''; null when none."""
    expr = F.lit(None).cast("string")
    for f in reversed(fields):
        expr = F.when(blank(f), F.lit(f)).otherwise(expr)
    return expr


def required_fields_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Records missing a required field ('' counts as missing), with the first
    missing field."""
    t = shop_tables(spark, source)
    out = []
    for table, (key, fields) in REQUIRED_FIELDS.items():
        out.append(t[table].select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                                   first_missing(fields).alias("field"))
                   .filter(F.col("field").isNotNull()))
    return _union(out)


def email_valid(c: Column) -> Column:
    """The shop's address pattern over the whole value; null is not valid."""
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def email_format_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """E-mail addresses of clients, staff and stores failing the pattern."""
    t = shop_tables(spark, source)
    specs = [("client", "client_id", "email"), ("personal", "id", "email"), ("store", "store_id", "store_email")]
    return _union([t[table].select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                                   F.col(c).alias("email"))
                   .filter(~email_valid(F.col("email"))) for table, key, c in specs])


def ssn_format_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Staff whose national id number is not exactly thirteen ASCII digits."""
    t = shop_tables(spark, source)
    return t.personal.select("id", "ssn").filter(~F.coalesce(F.col("ssn").rlike(SSN_PATTERN), F.lit(False)))


def unique_keys_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Values found in two or more rows of a primary key or UNIQUE column."""
    t = shop_tables(spark, source)
    return _union([t[table].select(F.col(c).cast("string").alias("value")).filter(F.col("value").isNotNull())
                   .groupBy("value").agg(rows().alias("rows")).filter(F.col("rows") > 1)
                   .select(F.lit(f"{table}.{c}").alias("col"), "value", "rows")
                   for table, c in UNIQUE_COLUMNS])


def orphan_keys_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Foreign key values naming no parent row, with how many child rows hold
    each. The child side is reduced to distinct values before the anti join."""
    t = shop_tables(spark, source)
    out = []
    for child, c, parent, pc, _action in FOREIGN_KEYS:
        values = (t[child].filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).agg(rows().alias("rows")))
        keys = t[parent].select(F.col(pc).alias("v"))
        out.append(values.join(keys, "v", "left_anti")
                   .select(F.lit(f"{child}.{c}").alias("fk"), F.col("v").cast("string").alias("value"), "rows"))
    return _union(out)


def rating_range_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Reviews whose rating lies outside 1 to 5."""
    t = shop_tables(spark, source)
    return t.review.select("review_id", "rating").filter((F.col("rating") < 1) | (F.col("rating") > 5))


def not_null_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Null count of every NOT NULL column (zero included); one scan per table."""
    t = shop_tables(spark, source)
    by_table: dict[str, list[str]] = {}
    for table, c in NOT_NULL_COLUMNS:
        by_table.setdefault(table, []).append(c)
    out = []
    for table, cols in by_table.items():
        counts = t[table].agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        pairs = ", ".join(f"'{table}.{c}', `{c}`" for c in cols)
        out.append(counts.selectExpr(f"stack({len(cols)}, {pairs}) AS (col, nulls)"))
    return _union(out).select("col", F.col("nulls").cast("bigint").alias("nulls"))


def founding_date_check(spark: SparkSession, source: str | ShopTables, as_of: str = "2027-01-01") -> DataFrame:
    """Stores whose founding date lies after ``as_of``."""
    t = shop_tables(spark, source)
    return t.store.select("store_id", "date_of_founding").filter(F.col("date_of_founding") > F.to_date(F.lit(as_of)))


def order_consistency_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Orders whose stored quantity differs from the sum of their lines, and
    orders holding a product of another store."""
    t = shop_tables(spark, source)
    orders = t.shop_order.select("order_num", "quantity", "store_id")
    sums = (t.order_items.filter(F.col("order_num").isNotNull())
            .groupBy("order_num").agg(F.sum("quantity").alias("line_sum")))
    quantity_rule = (orders.join(sums, "order_num", "left")
                     .withColumn("line_sum", F.coalesce("line_sum", F.lit(0)).cast("bigint"))
                     .filter(~F.col("quantity").eqNullSafe(F.col("line_sum")))
                     .select("order_num", F.lit("quantity").alias("rule"), "quantity", "line_sum"))
    product_store = t.product.filter(F.col("store_id").isNotNull()).select(
        F.col("code").alias("product_code"), F.col("store_id").alias("product_store"))
    line_stores = (t.order_items.filter(F.col("order_num").isNotNull()).select("order_num", "product_code")
                   .join(product_store, "product_code").select("order_num", "product_store").distinct())
    store_rule = (orders.filter(F.col("store_id").isNotNull())
                  .join(line_stores, "order_num")
                  .filter(F.col("product_store") != F.col("store_id"))
                  .select("order_num", "quantity").distinct()
                  .select("order_num", F.lit("store").alias("rule"), "quantity",
                          F.lit(None).cast("bigint").alias("line_sum")))
    return quantity_rule.unionByName(store_rule)


ALLOWED_STATUSES = {
    "shop_order": ("order_num", ORDER_STATUSES),
    "request": ("request_num", REQUEST_STATUSES),
    "refund": ("refund_id", REFUND_STATUSES),
}


def status_values_check(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Orders, requests and refunds whose status is not an allowed value
    (exact text; null is not allowed)."""
    t = shop_tables(spark, source)
    return _union([t[table].select(F.lit(table).alias("table"), F.col(key).alias("key"), "status")
                   .filter(~F.coalesce(F.col("status").isin(*allowed), F.lit(False)))
                   for table, (key, allowed) in ALLOWED_STATUSES.items()])


def password_policy_check(submissions: DataFrame, key: str = "submission_id") -> DataFrame:
    """Check submitted passwords against the policy (8+ characters with lower,
    upper, digit and one of @$!%*?&, nothing else) and the confirmation.
    Input columns: ``key``, password, confirm_password. Only the outcome is
    returned; the password never leaves this function."""
    pw, confirm = F.col("password"), F.col("confirm_password")
    reason = (F.when(blank(pw), "missing")
              .when(~pw.rlike(PASSWORD_PATTERN), "policy")
              .when(~pw.eqNullSafe(confirm), "confirmation"))
    return submissions.select(key, reason.alias("reason")).withColumn("ok", F.col("reason").isNull())


# SQL (DuckDB dialect) stating what each query returns; the tests compare the queries with it.

REQUIRED_FIELDS_CHECK_SQL = """
SELECT * FROM (
  SELECT 'client' AS "table", CAST(client_id AS VARCHAR) AS key,
    CASE WHEN coalesce(first_name, '') = '' THEN 'first_name' WHEN coalesce(last_name, '') = '' THEN 'last_name'
         WHEN coalesce(email, '') = '' THEN 'email' END AS field FROM client
  UNION ALL
  SELECT 'personal', id,
    CASE WHEN coalesce(first_name, '') = '' THEN 'first_name' WHEN coalesce(last_name, '') = '' THEN 'last_name'
         WHEN coalesce(ssn, '') = '' THEN 'ssn' WHEN coalesce(email, '') = '' THEN 'email' END FROM personal
  UNION ALL
  SELECT 'store', store_id,
    CASE WHEN coalesce(name, '') = '' THEN 'name' WHEN date_of_founding IS NULL THEN 'date_of_founding'
         WHEN coalesce(physical_address, '') = '' THEN 'physical_address'
         WHEN coalesce(store_email, '') = '' THEN 'store_email' END FROM store
  UNION ALL
  SELECT 'product', id,
    CASE WHEN coalesce(code, '') = '' THEN 'code' WHEN price IS NULL THEN 'price'
         WHEN coalesce(store_id, '') = '' THEN 'store_id' END FROM product
) x WHERE field IS NOT NULL
"""

_EMAIL_RE = "^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}$"

EMAIL_FORMAT_CHECK_SQL = f"""
SELECT * FROM (
  SELECT 'client' AS "table", CAST(client_id AS VARCHAR) AS key, email FROM client
  UNION ALL SELECT 'personal', id, email FROM personal
  UNION ALL SELECT 'store', store_id, store_email FROM store
) x WHERE email IS NULL OR NOT regexp_full_match(email, '{_EMAIL_RE}')
"""

SSN_FORMAT_CHECK_SQL = """
SELECT id, ssn FROM personal WHERE ssn IS NULL OR NOT regexp_full_match(ssn, '[0-9]{13}')
"""

UNIQUE_KEYS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS col, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in UNIQUE_COLUMNS)

ORPHAN_KEYS_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ch}.{c}' AS fk, CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM {ch} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) GROUP BY {c}"
    for ch, c, p, pc, _a in FOREIGN_KEYS)

RATING_RANGE_CHECK_SQL = "SELECT review_id, rating FROM review WHERE rating < 1 OR rating > 5"

NOT_NULL_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}.{c}' AS col, count(*) - count({c}) AS nulls FROM {t}" for t, c in NOT_NULL_COLUMNS)

FOUNDING_DATE_CHECK_SQL = "SELECT store_id, date_of_founding FROM store WHERE date_of_founding > DATE '2027-01-01'"

ORDER_CONSISTENCY_CHECK_SQL = """
SELECT o.order_num, 'quantity' AS rule, o.quantity, coalesce(s.line_sum, 0) AS line_sum
FROM shop_order o LEFT JOIN (SELECT order_num, sum(quantity) AS line_sum FROM order_items GROUP BY order_num) s
  ON s.order_num = o.order_num
WHERE o.quantity IS DISTINCT FROM coalesce(s.line_sum, 0)
UNION ALL
SELECT DISTINCT o.order_num, 'store', o.quantity, CAST(NULL AS BIGINT)
FROM shop_order o JOIN order_items i ON i.order_num = o.order_num JOIN product p ON p.code = i.product_code
WHERE o.store_id IS NOT NULL AND p.store_id IS NOT NULL AND p.store_id <> o.store_id
"""

STATUS_VALUES_CHECK_SQL = """
SELECT 'shop_order' AS "table", order_num AS key, status FROM shop_order
WHERE status IS NULL OR status NOT IN ('pending', 'processing', 'shipping', 'delivered', 'canceled')
UNION ALL SELECT 'request', request_num, status FROM request
WHERE status IS NULL OR status NOT IN ('pending', 'in_progress', 'resolved', 'closed')
UNION ALL SELECT 'refund', refund_id, status FROM refund
WHERE status IS NULL OR status NOT IN ('pending', 'approved', 'rejected')
"""
