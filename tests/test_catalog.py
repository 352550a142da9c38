import pytest

from stallwise.plans import catalog
from tests.oracle import assert_same

CASES = [
    (catalog.product_catalog, catalog.CATALOG_SQL),
    (catalog.products_all, catalog.PRODUCTS_ALL_SQL),
    (catalog.product_search, catalog.PRODUCT_SEARCH_SQL),
    (catalog.catalog_filter, catalog.CATALOG_FILTER_SQL),
    (catalog.catalog_page, catalog.CATALOG_PAGE_SQL),
    (catalog.product_detail, catalog.PRODUCT_DETAIL_SQL),
    (catalog.product_ratings, catalog.PRODUCT_RATINGS_SQL),
    (catalog.category_with_parent, catalog.CATEGORY_WITH_PARENT_SQL),
    (catalog.store_products, catalog.STORE_PRODUCTS_SQL),
    (catalog.featured_products, catalog.FEATURED_PRODUCTS_SQL),
    (catalog.front_categories, catalog.FRONT_CATEGORIES_SQL),
    (catalog.related_products, catalog.RELATED_PRODUCTS_SQL),
    (catalog.stores_by_name, catalog.STORES_BY_NAME_SQL),
    (catalog.categories_by_name, catalog.CATEGORIES_BY_NAME_SQL),
    (catalog.category_tree_paths, catalog.CATEGORY_TREE_PATHS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    for folder in (sf001, odd):
        assert_same(fn(spark, folder), folder, sql)


def test_category_paths_of_any_depth(spark, scratch):
    # a made-up chain of 130 categories
    rows = [(i, f"c{i}", "", i - 1 if i > 1 else None) for i in range(1, 131)]
    spark.createDataFrame(rows, "category_id long, name string, description string, parent_category_id long").coalesce(1).write.parquet(f"{scratch}/category.parquet")
    deepest = catalog.category_tree_paths(spark, scratch).orderBy("category_id").collect()[-1]
    assert (deepest.category_id, deepest.root_id, deepest.depth) == (130, 1, 129) and deepest.path.startswith("c1 > c2 > ")
