"""Ingest the marketplace exports into typed tables and maintain their bucketed copies."""

from collections.abc import Collection, Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.marketplace.audit import summarize_key_distribution, profile_tables
from tallyhouse.marketplace.payments import (
    parse_payment_amount,
    with_conversion_outcome,
)
from tallyhouse.marketplace.tables import TABLE_NAMES, Marketplace, bucketed_table_name
from tallyhouse.marketplace.updates import (
    VERSION_COLUMNS,
    mark_as_baseline,
    upsert_orders,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import create_database
from tallyhouse.sources.clustered import Layout, compute_bucket_count, write_clustered
from tallyhouse.sources.csv_import import load_tables, save_load_results
from tallyhouse.sources.schemas import SCHEMAS
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.versions import publish, publish_tables

DATABASE = "marketplace"
# The (table, join key) pairs that the reports use most often.
JOIN_KEYS = (
    ("shop_orders", "customer_id"),
    ("shop_order_items", "order_id"),
    ("shop_order_items", "product_id"),
    ("shop_payments", "order_id"),
    ("shop_reviews", "order_id"),
)
# Additional columns used for point lookups, by table.
LOOKUP_COLUMNS = {"shop_orders": ("order_id",)}


def import_marketplace(
    spark: SparkSession,
    csv_dir: str,
    target_dir: str,
    database: str = DATABASE,
    file_names: Mapping[str, str] | None = None,
    skip_malformed: bool = False,
) -> DataFrame:
    """Import `<csv_dir>/<table>.csv` as `<database>.<table>` and profile the saved tables.

    `file_names` overrides the export file name per table. `payment_value` is stored as a
    number. `Marketplace.from_folder` can read `target_dir` without the catalog. Malformed records
    and files are listed in `import_rejects` and `import_files`. They abort the import before any
    table is replaced, unless `skip_malformed` is set.
    """
    schemas = {name: SCHEMAS[name] for name in TABLE_NAMES}
    load_results = load_tables(spark, csv_dir, schemas, file_names)
    payments_result = load_results["shop_payments"]
    parsed_df = payments_result.loaded.withColumn(
        "payment_value", parse_payment_amount(payments_result.loaded)
    )
    load_results["shop_payments"] = payments_result._replace(loaded=parsed_df)
    return profile_tables(
        save_load_results(
            spark, load_results, database, target_dir, strict=not skip_malformed
        )
    )


def write_bucketed_tables(
    marketplace: Marketplace,
    target_dir: str,
    database: str = DATABASE,
    buckets: int | None = None,
    tables: Collection[str] = TABLE_NAMES,
    **layout_limits: int,
) -> DataFrame:
    """Write a bucketed copy `<database>.<table>_by_<key>` per join key; return key distributions.

    All copies have the same number of buckets, so those with the same key join without a shuffle.
    `Marketplace` uses a copy until its source table changes. `layout_limits` accepts the
    `max_key_rows` and `group_rows` fields of `Layout`.
    """
    order_items = marketplace.table("shop_order_items")
    spark, buckets = order_items.sparkSession, buckets or compute_bucket_count(
        order_items.count()
    )
    create_database(spark, database, target_dir)

    def write_bucketed_copy(table_and_key: tuple[str, str]) -> DataFrame:
        table, key = table_and_key
        bucketed_name = bucketed_table_name(table, key)
        source_fingerprint = marketplace.fingerprint(table)
        layout = Layout(key, buckets, LOOKUP_COLUMNS.get(table, ()), **layout_limits)
        clustered_table = write_clustered(
            marketplace.table(table),
            f"{database}.{bucketed_name}",
            f"{target_dir}/{bucketed_name}",
            layout,
            source_fingerprint,
        )
        return summarize_key_distribution(clustered_table.rows, key).select(
            lit(table).alias("table_name"), lit(key).alias("key_column"), "*"
        )

    selected_keys = [(table, key) for table, key in JOIN_KEYS if table in tables]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, write_bucketed_copy, selected_keys),
    )


def get_overflow_keys(marketplace: Marketplace) -> DataFrame:
    """Return the hot keys in each bucketed copy's overflow area, with their overflow `n_rows`."""

    def get_hot_key_counts(table: str, key: str) -> DataFrame:
        key_counts = marketplace.clustered(table, key).per_key(count("*"))
        hot_keys_df = (
            key_counts.overflow if key_counts.hot_keys else key_counts.buckets.limit(0)
        )
        return hot_keys_df.select(lit(table), lit(key), "*")

    overflow_keys_df = reduce(DataFrame.union, starmap(get_hot_key_counts, JOIN_KEYS))
    return overflow_keys_df.toDF("table_name", "key_column", "key_value", "n_rows")


def write_marketplace(
    marketplace: Marketplace, store_dir: str, database: str = DATABASE
) -> Marketplace:
    """Publish the seven tables and their bucketed copies to `store_dir`, then read them back."""
    spark = marketplace.products.sparkSession
    publish_tables(
        spark, {name: marketplace.table(name) for name in TABLE_NAMES}, store_dir
    )
    return _refresh_layouts(spark, store_dir, database, TABLE_NAMES)


def update_stored_orders(
    updates: DataFrame, store_dir: str, database: str = DATABASE
) -> Marketplace:
    """Upsert `updates` into the orders table in `store_dir` and rebuild its bucketed copies."""
    spark = updates.sparkSession
    orders = read_table(spark, store_dir, "shop_orders")
    versioned_df = (
        orders
        if VERSION_COLUMNS.keys() <= set(orders.columns)
        else mark_as_baseline(orders)
    )
    publish(upsert_orders(versioned_df, updates), f"{store_dir}/shop_orders")
    return _refresh_layouts(spark, store_dir, database, ["shop_orders"])


def convert_payments(payments: DataFrame, target_dir: str) -> DataFrame:
    """Publish all `payments` with parsed amounts, and `invalid_payments` separately for repair."""
    published_df = publish(with_conversion_outcome(payments), f"{target_dir}/payments")
    invalid_df = published_df.filter(col("outcome") == "invalid").select(
        *payments.columns
    )
    publish(invalid_df, f"{target_dir}/invalid_payments")
    return published_df


def _refresh_layouts(
    spark: SparkSession, store_dir: str, database: str, tables: Collection[str]
) -> Marketplace:
    """Rebuild the bucketed copies of `tables` and of orders by `order_id`, then reload the store.

    The `order_id` copy avoids shuffling orders in every report that joins them to items or payments.
    """
    marketplace = Marketplace.from_folder(spark, store_dir)
    buckets = compute_bucket_count(marketplace.table("shop_order_items").count())
    write_bucketed_tables(marketplace, store_dir, database, buckets, tables)
    orders = marketplace.table("shop_orders")
    source_fingerprint = marketplace.fingerprint("shop_orders")
    bucketed_name = bucketed_table_name("shop_orders", "order_id")
    layout = Layout("order_id", buckets)
    write_clustered(
        orders,
        f"{database}.{bucketed_name}",
        f"{store_dir}/{bucketed_name}",
        layout,
        source_fingerprint,
    )
    return Marketplace.from_folder(spark, store_dir)
