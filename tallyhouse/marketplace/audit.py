"""Data quality checks: table profiling, key distribution and referential integrity."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)
from pyspark.sql.types import StringType

from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.operators.columns import aggregate_per_column, columns_of_type

# Maps each child table to its foreign key columns and the parent tables they reference.
FOREIGN_KEYS = {
    "shop_orders": {"customer_id": "shop_customers"},
    "shop_order_items": {
        "order_id": "shop_orders",
        "product_id": "shop_products",
        "seller_id": "shop_sellers",
    },
    "shop_payments": {"order_id": "shop_orders"},
    "shop_reviews": {"order_id": "shop_orders"},
}
# Rows that match on these columns are duplicates, so the other columns need not be shuffled.
_PRIMARY_KEYS = {
    "shop_orders": ["order_id"],
    "shop_order_items": ["order_id", "order_item_id"],
    "shop_payments": ["order_id", "payment_sequential"],
    "shop_reviews": ["*"],
}


def audit_foreign_keys(shop: Marketplace) -> DataFrame:
    """For each foreign key, count the rows an inner join would silently drop or double-count."""
    violation_counts = [
        _count_key_violations(shop.table(child), shop.table(parent), key).select(
            lit(child).alias("child_table"),
            lit(key).alias("key_column"),
            lit(parent).alias("parent_table"),
            "*",
        )
        for child, parents in FOREIGN_KEYS.items()
        for key, parent in parents.items()
    ]
    distinct_counts = [
        shop.table(child).select(*columns).distinct().agg(lit(child), count("*"))
        for child, columns in _PRIMARY_KEYS.items()
    ]
    distinct_counts_df = reduce(DataFrame.union, distinct_counts).toDF(
        "child_table", "n_distinct"
    )
    return (
        reduce(DataFrame.unionByName, violation_counts)
        .join(broadcast(distinct_counts_df), "child_table")
        .select(
            "child_table",
            "key_column",
            "parent_table",
            "n_rows",
            "n_null_keys",
            "n_orphans",
            (col("n_rows") - col("n_distinct")).alias("n_repeated"),
            "n_childless",
        )
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and distinct counts per table and column, plus total length for strings."""
    profiles = [
        _compute_column_stats(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def summarize_key_distribution(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of how rows are distributed across the values of `key`."""
    has_key = col(key).isNotNull()
    return (
        df.groupBy(key)
        .agg(count("*").alias("n"))
        .agg(
            _count_rows_where(lit(True)).alias("n_rows"),
            _count_rows_where(~has_key).alias("n_null_keys"),
            count(key).alias("n_keys"),
            coalesce(F.max(when(has_key, col("n"))), lit(0)).alias("max_key_rows"),
        )
    )


def _count_key_violations(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count key violations by aggregating the union of both tables, avoiding a join or sort."""
    keys_df = child_df.select(key, lit(True).alias("is_child")).union(
        parent_df.select(key, lit(False))
    )
    has_key = col(key).isNotNull()
    return (
        keys_df.groupBy(key)
        .agg(
            count_if("is_child").alias("n"),
            count_if(~col("is_child")).alias("n_parents"),
        )
        .agg(
            _count_rows_where(lit(True)).alias("n_rows"),
            _count_rows_where(~has_key).alias("n_null_keys"),
            _count_rows_where(has_key & (col("n_parents") == 0)).alias("n_orphans"),
            count_if(col("n") == 0).alias("n_childless"),
        )
    )


def _compute_column_stats(df: DataFrame) -> DataFrame:
    string_cols = columns_of_type(df, StringType)

    def build_aggregates(name: str) -> list[Column]:
        n_chars = (
            coalesce(F.sum(length(name)), lit(0)) if name in string_cols else lit(None)
        )
        return [
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
            count_distinct(name).alias("n_distinct"),
            n_chars.cast("bigint").alias("n_chars"),
        ]

    return aggregate_per_column(df, df.columns, build_aggregates)


def _count_rows_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("n"))), lit(0))
