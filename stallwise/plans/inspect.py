"""Inspection listings of every table, as an operator reads them: each row's
values as display text, with the shop's display defaults for empty values.

Text that is null or empty shows 'N/A'; money shows two decimals and '0.00'
when empty; ratings '0.0'; flags and optional codes 'None'. Product descriptions
and delivery addresses are shortened, all other text is shown whole. One output
row per table row: (table, key, shown), where
``shown`` maps column name to display text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stallwise.functions.columns import ellipsis
from stallwise.sources.schemas import PRIMARY_KEYS, SCHEMAS
from stallwise.sources.tables import ShopTables, shop_tables

# How the two fields that can be very long are shortened.
SHORTENED = {
    ("product", "description"): lambda text: ellipsis(text, 50),
    ("shop_order", "delivery_address"): lambda text: F.when(text != "", F.concat(F.left(text, F.lit(30)), F.lit("..."))),
}

# Columns whose empty value shows something other than 'N/A'.
EMPTY_SHOWN = {"rating": "0.0", "authorisation": "None", "parent_category_id": "None", "category_id": "None"}


def shown(table: str, name: str, dtype: T.DataType) -> Column:
    """Display text of one column of a table."""
    c = F.col(name)
    if isinstance(dtype, T.DecimalType):
        return F.coalesce(c.cast("string"), F.lit(EMPTY_SHOWN.get(name, "0.00")))
    text = c.cast("string")
    if (table, name) in SHORTENED:
        text = SHORTENED[table, name](text)
    empty = EMPTY_SHOWN.get(name, "N/A")
    return F.when(text.isNull() | (text == ""), F.lit(empty)).otherwise(text)


def listing(t: ShopTables, table: str) -> DataFrame:
    """One table's listing: (table, key, shown)."""
    schema = SCHEMAS[table]
    pairs = []
    for f in schema.fields:
        pairs += [F.lit(f.name), shown(table, f.name, f.dataType)]
    return t[table].select(F.lit(table).alias("table"), F.col(PRIMARY_KEYS[table]).cast("string").alias("key"),
                           F.create_map(*pairs).alias("shown"))


def inspect_tables(spark: SparkSession, source: str | ShopTables) -> DataFrame:
    """The inspection listings of all twelve tables, one row per table row."""
    t = shop_tables(spark, source)
    return reduce(lambda a, b: a.unionByName(b), [listing(t, name) for name in SCHEMAS])
