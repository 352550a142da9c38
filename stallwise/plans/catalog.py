"""Catalog: products with their category and store, search, paging, detail
pages, ratings and the category tree.

The catalog joins product (large, grows) to category (fixed, tens of rows) and
store (at most 999 rows, ids are three digits). Both dimensions are tiny, so
the planner broadcasts them by their measured size and the product scan is
never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallwise.functions.columns import (
    like_contains_ascii_ci,
    rows,
    stars,
    stock_label,
)
from stallwise.operators.ranking import global_rank
from stallwise.plans.stats import product_rating_sums
from stallwise.sources.tables import ShopTables, shop_tables

CATALOG_COLUMNS = ["code", "description", "price", "availability", "category_id", "store_id",
                   "category_name", "store_name"]
PAGE_SIZE = 12


def catalog_of(t: ShopTables) -> DataFrame:
    """Products whose category and store both exist (inner joins), with the
    category and store names as stored."""
    category = t.category.select("category_id", F.col("name").alias("category_name"))
    store = t.store.select("store_id", F.col("name").alias("store_name"))
    return (t.product.select("code", "description", "price", "availability", "category_id", "store_id")
            .join(category, "category_id").join(store, "store_id")
            .select(*CATALOG_COLUMNS))


def product_catalog(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """The shop catalog: products with category and store names, only those
    whose category and store both exist."""
    return catalog_of(shop_tables(spark, source))


def products_all(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every product, with its category name when the category exists."""
    t = shop_tables(spark, source)
    category = t.category.select("category_id", F.col("name").alias("category_name"))
    return (t.product.select("code", "description", "price", "category_id", "store_id")
            .join(category, "category_id", "left")
            .select("code", "description", "price", "category_id", "store_id", "category_name"))


def _category_filter(df: DataFrame, category) -> DataFrame:
    if category is None or str(category) == "all":
        return df
    return df.filter(F.col("category_id") == F.lit(int(category)))


def product_search(spark: SparkSession, source: str | ShopTables, category="all",
                   term: str | None = "MUG%b_wl") -> DataFrame:
    """Catalog search with the shop's LIKE semantics: the term is found in the
    description or in the code; ASCII letters compare without case, other
    letters exactly; '%' matches any run and '_' one character."""
    df = _category_filter(catalog_of(shop_tables(spark, source)), category)
    if not term:
        return df
    return df.filter(like_contains_ascii_ci("description", term) | like_contains_ascii_ci("code", term))


def catalog_filter(spark: SparkSession, source: str | ShopTables, category="all",
                   term: str | None = "mug 001") -> DataFrame:
    """The product page's filter: a literal, case-free substring of
    'description code store_name' (it may span the field boundaries)."""
    df = _category_filter(catalog_of(shop_tables(spark, source)), category)
    if not term:
        return df
    text = F.lower(F.concat_ws(" ", "description", "code", "store_name"))
    return df.filter(F.instr(text, F.lower(F.lit(term))) > 0)


SORT_ORDERS = ("newest", "price_low", "price_high", "name")


def sort_order(sort: str) -> list[Column]:
    """The catalog sorts; every one ends with code, so ranks are repeatable.
    'name' is dictionary order of the root Unicode collation."""
    by_code = F.col("code").asc()
    return {
        "newest": [F.col("code").desc()],
        "price_low": [F.col("price").asc(), by_code],
        "price_high": [F.col("price").desc(), by_code],
        "name": [F.collate(F.col("description"), "UNICODE").asc(), by_code],
    }[sort]


def catalog_page(spark: SparkSession, source: str | ShopTables, sort: str = "price_low") -> DataFrame:
    """All catalog pages at once: twelve products per page in the chosen sort
    order (ties by code), with page, position and the page count."""
    catalog = catalog_of(shop_tables(spark, source)).select("code", "price", "description")
    ranked = global_rank(catalog, sort_order(sort))
    total_pages = catalog.agg(F.ceil(rows() / PAGE_SIZE).cast("int")).scalar()
    page = F.ceil(F.col("rank") / PAGE_SIZE).cast("int")
    return (ranked.select("code", page.alias("page"), "rank")
            .select("code", "page", (F.col("rank") - PAGE_SIZE * (F.col("page") - 1)).cast("int").alias("position"),
                    total_pages.alias("total_pages")))


def _valid_ratings(t: ShopTables) -> DataFrame:
    return (product_rating_sums(t.review, valid_only=True)
            .select(F.col("product_code").alias("code"), "rating_sum", "ratings"))


def _rating_columns() -> list[Column]:
    return [F.coalesce(F.col("ratings"), F.lit(0)).cast("bigint").alias("review_count"),
            F.coalesce(F.col("rating_sum") / F.col("ratings"), F.lit(0.0)).cast("double").alias("avg_rating")]


def product_detail(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Product page data for every catalog product: names, stock label and the
    number and mean of its valid (1..5) ratings."""
    t = shop_tables(spark, source)
    return (catalog_of(t).join(_valid_ratings(t), "code", "left")
            .select("code", "description", "price", "category_name", "store_name",
                    stock_label("availability").alias("stock_label"), *_rating_columns()))


def product_gallery(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Images and colors of every catalog product in the order they were added, as the product page shows them."""
    t = shop_tables(spark, source)
    shown = (t.product.join(t.category.select("category_id"), "category_id", "left_semi")
             .join(t.store.select("store_id"), "store_id", "left_semi").select("id", "code"))

    def listed(table: str, key: str, fields: list[str], name: str) -> DataFrame:
        rows = F.sort_array(F.collect_list(F.struct(key, *fields)))
        return (t[table].groupBy(F.col("product_code").alias("code"))
                .agg(F.transform(rows, lambda x: F.struct(*[x[f].alias(f) for f in fields])).alias(name)))

    images, colors = listed("image", "image_id", ["image_url", "is_primary"], "images"), listed("color", "color_id", ["name", "hex_code"], "colors")
    return (shown.join(images, "code", "left").join(colors, "code", "left")
            .select("id", "code", *[F.coalesce(c, F.array().cast(df.schema[c].dataType)).alias(c) for df, c in ((images, "images"), (colors, "colors"))]))


def product_ratings(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Average rating, number of reviews and star string of every product,
    counting only ratings 1 to 5."""
    t = shop_tables(spark, source)
    return (t.product.select("code").join(_valid_ratings(t), "code", "left")
            .select("code", *_rating_columns())
            .withColumn("stars", stars("avg_rating")))


def category_with_parent(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every category with its parent's name (self left join)."""
    t = shop_tables(spark, source)
    parent = t.category.select(F.col("category_id").alias("parent_category_id"), F.col("name").alias("parent_name"))
    return (t.category.select("category_id", "name", "parent_category_id")
            .join(parent, "parent_category_id", "left")
            .select("category_id", "name", "parent_category_id", "parent_name"))


def store_products(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Every store's own product list with category names (the store row itself
    is not needed)."""
    t = shop_tables(spark, source)
    category = t.category.select("category_id", F.col("name").alias("category_name"))
    return (t.product.filter(F.col("store_id").isNotNull())
            .join(category, "category_id")
            .select("store_id", "code", "description", "price", "availability", "category_name"))


def featured_products(spark: SparkSession, source: str | ShopTables, n: int = 4) -> DataFrame:
    """The front page's first n catalog products by code (a top-n, not a sort)."""
    first = catalog_of(shop_tables(spark, source)).select("code", "description").orderBy("code").limit(n)
    return first.select(F.row_number().over(Window.orderBy("code")).cast("int").alias("rank"),
                        "code", "description")


def front_categories(spark: SparkSession, source: str | ShopTables, n: int = 6) -> DataFrame:
    """The front page's first n categories by name (binary order), ties by id."""
    first = (shop_tables(spark, source).category.select("category_id", "name")
             .orderBy("name", "category_id").limit(n))
    return first.select(F.row_number().over(Window.orderBy("name", "category_id")).cast("int").alias("rank"),
                        "category_id", "name")


def related_products(spark: SparkSession, source: str | ShopTables, n: int = 4) -> DataFrame:
    """For every catalog product the first n other catalog products by code.

    The first n + 1 codes are one small array computed once (a scalar
    subquery); every product takes that array without itself and keeps n.
    Output is at most n rows per product, never product pairs."""
    catalog = catalog_of(shop_tables(spark, source)).select("code")
    head = catalog.orderBy("code").limit(n + 1).agg(F.array_sort(F.collect_list("code")).alias("head")).scalar()
    others = F.slice(F.filter("head", lambda c: c != F.col("code")), 1, n)
    return (catalog.select("code", head.alias("head"))
            .select("code", F.posexplode(others).alias("pos", "related_code"))
            .select("code", (F.col("pos") + 1).cast("int").alias("position"), "related_code"))


def stores_by_name(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """All stores in name order (binary, trailing spaces kept), ties by id."""
    stores = shop_tables(spark, source).store.select("store_id", "name")
    return global_rank(stores, [F.col("name").asc(), F.col("store_id").asc()], "position") \
        .select("position", "store_id", "name")


def categories_by_name(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """All categories in name order (binary, as stored), ties by id, as the
    category picker lists them."""
    cat = shop_tables(spark, source).category.select("category_id", "name", "parent_category_id")
    return global_rank(cat, [F.col("name").asc(), F.col("category_id").asc()], "position") \
        .select("position", "category_id", "name", "parent_category_id")


CATEGORY_WALK_SQL = """
WITH RECURSIVE walk(category_id, head, next_id, depth, visited, names) MAX RECURSION LEVEL {levels} AS (
  SELECT category_id, category_id, parent_category_id, 0, array(category_id), array(name) FROM {category}
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_category_id, w.depth + 1,
         array_append(w.visited, c.category_id), array_append(w.names, c.name)
  FROM walk w JOIN {category} c ON w.next_id = c.category_id
  WHERE NOT array_contains(w.visited, c.category_id)
)
SELECT category_id, max_by(head, depth) AS root_id, CAST(max(depth) AS INT) AS depth,
       array_join(reverse(max_by(names, depth)), ' > ') AS path
FROM walk GROUP BY category_id
"""


def category_tree_paths(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """Root, depth and 'root > ... > category' path of every category, walking
    parents while they exist and were not visited on this walk (so a cycle
    stops). A recursive query: each step joins every walk's head to its parent.
    No walk is longer than there are categories."""
    t = shop_tables(spark, source)
    category = t.category.select("category_id", "name", "parent_category_id")
    return spark.sql(CATEGORY_WALK_SQL, category=category, levels=category.count() + 2)


# SQL (DuckDB dialect) stating what each query returns; the tests compare the queries with it.

CATALOG_SQL = """
SELECT p.code, p.description, p.price, p.availability, p.category_id, p.store_id,
       c.name AS category_name, s.name AS store_name
FROM product p JOIN category c ON p.category_id = c.category_id JOIN store s ON p.store_id = s.store_id
"""

PRODUCTS_ALL_SQL = """
SELECT p.code, p.description, p.price, p.category_id, p.store_id, c.name AS category_name
FROM product p LEFT JOIN category c ON p.category_id = c.category_id
"""

PRODUCT_SEARCH_SQL = f"""
SELECT * FROM ({CATALOG_SQL}) q
WHERE translate(description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%mug%b_wl%'
   OR translate(code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') LIKE '%mug%b_wl%'
"""

CATALOG_FILTER_SQL = f"""
SELECT * FROM ({CATALOG_SQL}) q
WHERE strpos(lower(description || ' ' || code || ' ' || store_name), 'mug 001') > 0
"""

CATALOG_PAGE_SQL = f"""
SELECT code, CAST(ceil(rk / 12.0) AS INT) AS page, CAST(rk - 12 * (ceil(rk / 12.0) - 1) AS INT) AS position,
       CAST(ceil(n / 12.0) AS INT) AS total_pages
FROM (SELECT code, row_number() OVER (ORDER BY price, code) AS rk, count(*) OVER () AS n FROM ({CATALOG_SQL}) q) r
"""

_VALID_RATINGS_SQL = """
SELECT product_code AS code, count(*) AS n, avg(rating) AS a FROM review
WHERE rating BETWEEN 1 AND 5 AND product_code IS NOT NULL GROUP BY product_code
"""

PRODUCT_DETAIL_SQL = f"""
SELECT q.code, q.description, q.price, q.category_name, q.store_name,
       CASE WHEN q.availability > 0 THEN 'In Stock (' || CAST(q.availability AS VARCHAR) || ' available)'
            ELSE 'Out of Stock' END AS stock_label,
       coalesce(r.n, 0) AS review_count, CAST(coalesce(r.a, 0.0) AS DOUBLE) AS avg_rating
FROM ({CATALOG_SQL}) q LEFT JOIN ({_VALID_RATINGS_SQL}) r ON r.code = q.code
"""

PRODUCT_RATINGS_SQL = f"""
SELECT p.code, coalesce(r.n, 0) AS review_count, CAST(coalesce(r.a, 0.0) AS DOUBLE) AS avg_rating,
       repeat('★', CAST(floor(coalesce(r.a, 0.0)) AS INT)) || repeat('☆', 5 - CAST(floor(coalesce(r.a, 0.0)) AS INT))
         AS stars
FROM product p LEFT JOIN ({_VALID_RATINGS_SQL}) r ON r.code = p.code
"""

CATEGORY_WITH_PARENT_SQL = """
SELECT c.category_id, c.name, c.parent_category_id, p.name AS parent_name
FROM category c LEFT JOIN category p ON p.category_id = c.parent_category_id
"""

STORE_PRODUCTS_SQL = """
SELECT p.store_id, p.code, p.description, p.price, p.availability, c.name AS category_name
FROM product p JOIN category c ON p.category_id = c.category_id WHERE p.store_id IS NOT NULL
"""

FEATURED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY code) AS INT) AS rank, code, description
FROM ({CATALOG_SQL}) q ORDER BY code LIMIT 4
"""

FRONT_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, category_id) AS INT) AS rank, category_id, name
FROM category ORDER BY name, category_id LIMIT 6
"""

RELATED_PRODUCTS_SQL = f"""
WITH c AS (SELECT code FROM ({CATALOG_SQL}) q),
head AS (SELECT code AS related_code, row_number() OVER (ORDER BY code) AS k FROM c ORDER BY code LIMIT 5)
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY related_code) AS INT) AS position, related_code
FROM (SELECT c.code, h.related_code FROM c, head h WHERE h.related_code <> c.code
      QUALIFY row_number() OVER (PARTITION BY c.code ORDER BY h.related_code) <= 4) x
"""

CATEGORIES_BY_NAME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, category_id) AS INT) AS position, category_id, name, parent_category_id
FROM category
"""

STORES_BY_NAME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, store_id) AS INT) AS position, store_id, name FROM store
"""

CATEGORY_TREE_PATHS_SQL = """
WITH RECURSIVE walk(category_id, head, next_id, depth, visited, names) AS (
  SELECT category_id, category_id, parent_category_id, 0, [category_id], [name] FROM category
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_category_id, w.depth + 1,
         list_append(w.visited, c.category_id), list_append(w.names, c.name)
  FROM walk w JOIN category c ON w.next_id = c.category_id
  WHERE NOT list_contains(w.visited, c.category_id)
)
SELECT category_id, arg_max(head, depth) AS root_id, CAST(max(depth) AS INT) AS depth,
       array_to_string(list_reverse(arg_max(names, depth)), ' > ') AS path
FROM walk GROUP BY category_id
"""

PRODUCT_GALLERY_SQL = """
SELECT p.id, p.code,
  coalesce((SELECT list({'image_url': image_url, 'is_primary': is_primary} ORDER BY image_id) FROM image i WHERE i.product_code = p.code), []) AS images,
  coalesce((SELECT list({'name': name, 'hex_code': hex_code} ORDER BY color_id) FROM color c WHERE c.product_code = p.code), []) AS colors
FROM product p WHERE p.category_id IN (SELECT category_id FROM category) AND p.store_id IN (SELECT store_id FROM store)
"""
