"""Shop ids for batches of new rows, and the counts behind them.

The shop numbered one record at a time by counting what existed ("count + 1"),
so two requests could get the same number. Here a whole batch is numbered at
once: the existing count (or largest number) per scope comes from one
aggregate, and new rows add their rank inside the scope. Ranks come from
``rank_within``, which never sends a hot store's batch to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions.columns import code_number, last_digits, rows, zero_pad
from stallwise.operators.ranking import rank_within
from stallwise.sources.tables import ShopTables, shop_tables

PRODUCT_NUMBER_SKIP = 10000  # product numbers that are multiples of this are never used
MAX_STORE_NUMBER = 999
MAX_STAFF_NUMBER = 999


def _continue_count(existing: DataFrame, new: DataFrame, scope: list[str], order: list[str]) -> DataFrame:
    """seq = rows of ``existing`` in the scope + rank of the new row in it."""
    counts = (existing.groupBy(*scope).agg(rows().alias("_existing"))
              .select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(scope)], "_existing"))
    ranked = rank_within(new, scope, [F.col(c).asc() for c in order], "_rank")
    cond = [F.col(c).eqNullSafe(F.col(f"_s{i}")) for i, c in enumerate(scope)]
    return (ranked.join(counts, cond, "left")
            .drop(*[f"_s{i}" for i in range(len(scope))])
            .withColumn("seq", F.coalesce("_existing", F.lit(0)) + F.col("_rank"))
            .drop("_existing", "_rank"))


def assign_order_numbers(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Order numbers for new orders: store + last three digits of the year +
    running number per store and year (5 digits at least, never cut).

    existing: (store_id, order_date); new: (submission_id, store_id, order_date).
    Returns (submission_id, store_id, new_order_num)."""
    e = existing.select("store_id", F.year("order_date").alias("year"))
    n = new.select("submission_id", "store_id", "order_date", F.year("order_date").alias("year"))
    return (_continue_count(e, n, ["store_id", "year"], ["order_date", "submission_id"])
            .select("submission_id", "store_id",
                    F.concat("store_id", last_digits("year", 3), zero_pad("seq", 5)).alias("new_order_num")))


def largest_order_numbers(order_num: DataFrame) -> DataFrame:
    """(scope, largest): the largest running number among all stored order numbers with one beginning (store and year).
    Orders count even when their store is gone, so a number is never given twice."""
    return (order_num.groupBy(F.left("order_num", F.lit(6)).alias("scope")).agg(F.max(code_number("order_num", 7)).alias("largest")))


def order_scope(store_id: str = "store_id", date: str = "order_date") -> F.Column:
    """How the numbers of a store's orders of one year begin."""
    return F.concat(F.col(store_id), last_digits(F.year(date), 3))


def continue_order_numbers(largest: DataFrame, new: DataFrame) -> DataFrame:
    """(submission_id, scope, seq, new_order_num) for new orders (submission_id, store_id, order_date), numbered by date
    after the ``largest`` (scope, largest) of their store and year."""
    ranked = rank_within(new.select("submission_id", "order_date", order_scope().alias("scope")), ["scope"],
                         [F.asc("order_date"), F.asc("submission_id")], "_rank")
    numbered = ranked.join(largest, "scope", "left").withColumn("seq", F.coalesce("largest", F.lit(0)) + F.col("_rank"))
    return numbered.select("submission_id", "scope", "seq", F.concat("scope", zero_pad("seq", 5)).alias("new_order_num"))


def assign_request_numbers(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Request numbers: store + month (2) + last three digits of the year +
    client id + running number per store and month (2 digits at least).

    existing: (store_id, date_and_time); new: (submission_id, store_id,
    client_id, date_and_time). Returns (submission_id, new_request_num)."""
    def scoped(df: DataFrame) -> DataFrame:
        return df.withColumn("year", F.year("date_and_time")).withColumn("month", F.month("date_and_time"))
    e = scoped(existing.select("store_id", "date_and_time")).drop("date_and_time")
    n = scoped(new.select("submission_id", "store_id", "client_id", "date_and_time"))
    seq = _continue_count(e, n, ["store_id", "year", "month"], ["date_and_time", "submission_id"])
    return seq.select("submission_id", F.concat("store_id", zero_pad("month", 2), last_digits("year", 3),
                                                F.col("client_id").cast("string"), zero_pad("seq", 2))
                      .alias("new_request_num"))


def assign_refund_ids(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Refund ids: the order's store + month (2) + last three digits of the
    year + a running number over all stores in that month (2 digits at least).

    existing: (request_date); new: (submission_id, store_id, request_date).
    Returns (submission_id, store_id, new_refund_id)."""
    def scoped(df: DataFrame) -> DataFrame:
        return df.withColumn("year", F.year("request_date")).withColumn("month", F.month("request_date"))
    e = scoped(existing.select("request_date")).drop("request_date")
    n = scoped(new.select("submission_id", "store_id", "request_date"))
    seq = _continue_count(e, n, ["year", "month"], ["request_date", "submission_id"])
    return seq.select("submission_id", "store_id",
                      F.concat("store_id", zero_pad("month", 2), last_digits("year", 3), zero_pad("seq", 2))
                      .alias("new_refund_id"))


def nth_product_number(largest, n):
    """The n-th product number after ``largest`` that is not a multiple of
    10000: count the usable numbers up to ``largest``, add n, and map the
    count back to a number (every 9999 usable numbers skip one)."""
    usable = largest - F.floor(largest / PRODUCT_NUMBER_SKIP)
    k = usable + n
    return (k + F.floor((k - 1) / (PRODUCT_NUMBER_SKIP - 1))).cast("bigint")


def store_max_numbers(product: DataFrame) -> DataFrame:
    """Largest product number per store (leading digits of the code from the
    fourth character, 0 when none)."""
    return (product.filter(F.col("store_id").isNotNull())
            .groupBy("store_id").agg(F.max(code_number("code")).cast("bigint").alias("max_number")))


def assign_product_codes(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Product codes for new products: store id + the next numbers after the
    store's largest, skipping multiples of 10000 (4 digits at least).

    existing: (store_id, code); new: (submission_id, store_id, created_at).
    Returns (submission_id, store_id, new_code)."""
    largest = store_max_numbers(existing)
    ranked = rank_within(new.select("submission_id", "store_id", "created_at"), ["store_id"],
                         [F.col("created_at").asc(), F.col("submission_id").asc()], "_n")
    number = nth_product_number(F.coalesce(F.col("max_number"), F.lit(0)).cast("bigint"), F.col("_n"))
    return (ranked.join(largest, "store_id", "left")
            .select("submission_id", "store_id", F.concat("store_id", zero_pad(number, 4)).alias("new_code")))


def assign_store_ids(store: DataFrame, registrations: DataFrame) -> DataFrame:
    """Store ids for registrations numbered 1..k in arrival order: the largest
    existing id + r, three digits; above 999 the registration is rejected.

    registrations: (registration). Returns (registration, store_id, rejected)."""
    largest = store.agg(F.coalesce(F.max(F.col("store_id").try_cast("int")), F.lit(0))).scalar()
    number = largest + F.col("registration")
    ok = number <= MAX_STORE_NUMBER
    return registrations.select(F.col("registration").cast("int").alias("registration"),
                                F.when(ok, zero_pad(number, 3)).alias("store_id"), (~ok).alias("rejected"))


def assign_employee_ids(personal: DataFrame, registrations: DataFrame) -> DataFrame:
    """Staff ids for new employees: store id + the lowest free numbers
    001..999 of that store (gaps are filled); when the store has fewer free
    numbers than new employees the rest are rejected (store_full).

    registrations: (store_id, registration) with registration = 1, 2, ... per
    store. Returns (store_id, registration, new_id, store_full). The free
    numbers of a store are at most 999 rows."""
    stores = registrations.select("store_id").distinct()
    used = (personal.select(F.left("id", F.lit(3)).alias("store_id"), F.right("id", F.lit(3)).try_cast("int")
                            .alias("number"))
            .join(stores, "store_id", "left_semi").filter(F.col("number").isNotNull()).distinct())
    free = (stores.select("store_id", F.explode(F.sequence(F.lit(1), F.lit(MAX_STAFF_NUMBER))).alias("number"))
            .join(used, ["store_id", "number"], "left_anti"))
    # At most 999 free numbers per store: a plain window per store is bounded.
    free_ranked = free.withColumn("registration", F.row_number().over(Window.partitionBy("store_id").orderBy("number")))
    return (registrations.select("store_id", F.col("registration").cast("int").alias("registration"))
            .join(free_ranked, ["store_id", "registration"], "left")
            .select("store_id", "registration",
                    F.when(F.col("number").isNotNull(), F.concat("store_id", zero_pad("number", 3))).alias("new_id"),
                    F.col("number").isNull().alias("store_full")))


def sequence_counts(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """The counts behind the id numbers: orders per store and year, requests
    per store and month, refunds per month over all stores."""
    t = shop_tables(spark, source)
    orders = (t.shop_order.filter(F.col("store_id").isNotNull())
              .groupBy("store_id", F.year("order_date").alias("year")).agg(rows().alias("n"))
              .select(F.lit("order").alias("kind"), "store_id", "year", F.lit(None).cast("int").alias("month"), "n"))
    requests = (t.request.filter(F.col("store_id").isNotNull())
                .groupBy("store_id", F.year("date_and_time").alias("year"), F.month("date_and_time").alias("month"))
                .agg(rows().alias("n")).select(F.lit("request").alias("kind"), "store_id", "year", "month", "n"))
    refunds = (t.refund.groupBy(F.year("request_date").alias("year"), F.month("request_date").alias("month"))
               .agg(rows().alias("n"))
               .select(F.lit("refund").alias("kind"), F.lit(None).cast("string").alias("store_id"), "year", "month",
                       "n"))
    return orders.unionByName(requests).unionByName(refunds)


def max_codes(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """The largest product number of every store, where new codes start."""
    return store_max_numbers(shop_tables(spark, source).product)


# SQL (DuckDB dialect) stating what each query returns; the tests compare the queries with it.

SEQUENCE_COUNTS_SQL = """
SELECT 'order' AS kind, store_id, CAST(year(order_date) AS INT) AS year, CAST(NULL AS INT) AS month, count(*) AS n
FROM shop_order WHERE store_id IS NOT NULL GROUP BY store_id, year(order_date)
UNION ALL
SELECT 'request', store_id, CAST(year(date_and_time) AS INT), CAST(month(date_and_time) AS INT), count(*)
FROM request WHERE store_id IS NOT NULL GROUP BY store_id, year(date_and_time), month(date_and_time)
UNION ALL
SELECT 'refund', NULL, CAST(year(request_date) AS INT), CAST(month(request_date) AS INT), count(*)
FROM refund GROUP BY year(request_date), month(request_date)
"""

MAX_CODES_SQL = """
SELECT store_id, max(coalesce(TRY_CAST(nullif(regexp_extract(substr(code, 4), '^[0-9]+', 0), '') AS BIGINT), 0))
  AS max_number
FROM product WHERE store_id IS NOT NULL GROUP BY store_id
"""
