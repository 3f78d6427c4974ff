"""Deduplicate the marketplace tables and enforce referential integrity."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from tallyhouse.marketplace.tables import Marketplace
from tallyhouse.operators.skew import join_lookups
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources.versions import publish
from tallyhouse.sources.workspace import stage

KEPT, REPEATED = "kept", "repeated"
# Maps each foreign key to its parent table and the outcome for rows with no valid parent.
_FOREIGN_KEYS = {
    "customer_id": ("shop_customers", "no_customer"),
    "order_id": ("shop_orders", "no_order"),
    "product_id": ("shop_products", "no_product"),
    "seller_id": ("shop_sellers", "no_seller"),
}
# Tables and their foreign keys in validation order. Each tier references only earlier tiers.
_DEPENDENCY_TIERS = (
    {"shop_customers": (), "shop_products": (), "shop_sellers": ()},
    {"shop_orders": ("customer_id",)},
    {
        "shop_order_items": ("order_id", "product_id", "seller_id"),
        "shop_payments": ("order_id",),
        "shop_reviews": ("order_id",),
    },
)
_DUPLICATES_PER_BLOCK = 100_000


def quarantine(marketplace: Marketplace, output_dir: str) -> DataFrame:
    """Publish valid rows under `<output_dir>/kept` and quarantine the rest under `set_aside`.

    Exact duplicates are marked `repeated`, except for one copy. A row whose foreign key is null or
    has no valid parent is quarantined with that reason as its `outcome`. This cascades: an order
    without a customer also quarantines its items, payments and reviews. `Marketplace.from_folder`
    can read the `kept` tables. Returns the published row counts per `table_name` and `outcome`.
    """
    spark = marketplace.orders.sparkSession
    valid_tables = {}
    outcome_dfs = []

    def validate_and_publish(table_spec: tuple[str, tuple[str, ...]]) -> DataFrame:
        name, foreign_keys = table_spec
        df = marketplace.table(name)
        classified_df = stage(
            _classify_rows(
                df, {key: valid_tables[_FOREIGN_KEYS[key][0]] for key in foreign_keys}
            )
        )
        is_valid = col("outcome") == KEPT
        valid_df = classified_df.filter(is_valid).select(*df.columns)
        valid_tables[name] = publish(valid_df, f"{output_dir}/kept/{name}")
        rejected_df = (
            classified_df.filter(~is_valid)
            .drop("n_copies")
            .unionByName(_expand_duplicates(classified_df))
        )
        quarantined_df = publish(rejected_df, f"{output_dir}/set_aside/{name}")
        outcome_df = quarantined_df.select("outcome").union(
            valid_tables[name].select(lit(KEPT))
        )
        return outcome_df.select(lit(name).alias("table_name"), "outcome")

    for tier in _DEPENDENCY_TIERS:
        outcome_dfs += run_concurrently(spark, validate_and_publish, tier.items())
    grouped_outcomes = reduce(DataFrame.union, outcome_dfs).groupBy(
        "table_name", "outcome"
    )
    return grouped_outcomes.agg(count("*").alias("n_rows"))


def _classify_rows(df: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Return each distinct row with its validation `outcome` and occurrence count `n_copies`.

    Foreign keys are checked using only the key columns. Rows are then joined to the orphan keys,
    which are usually few enough to broadcast, so full rows are shuffled only once, to deduplicate.
    """
    orphan_keys = {
        key: _find_orphan_keys(df, key, parent_df) for key, parent_df in parents.items()
    }
    violations = [
        when(col(key).isNull() | col(f"lacks_{key}"), _FOREIGN_KEYS[key][1])
        for key in parents
    ]
    outcome = coalesce(*violations, lit(KEPT)).alias("outcome")
    grouped_rows = join_lookups(df, orphan_keys, "left").groupBy(*df.columns, outcome)
    return grouped_rows.agg(count("*").alias("n_copies"))


def _find_orphan_keys(df: DataFrame, key: str, parent_df: DataFrame) -> DataFrame:
    """Return distinct `key` values missing from `parent_df`, materialized so their size is known."""
    orphan_keys_df = (
        df.select(key).distinct().join(parent_df.select(key), key, "left_anti")
    )
    return stage(orphan_keys_df).withColumn(f"lacks_{key}", lit(True))


def _expand_duplicates(classified_df: DataFrame) -> DataFrame:
    """Emit `n_copies - 1` duplicates of each row, splitting large counts into blocks across tasks."""
    n_duplicates = col("n_copies") - 1
    block_indices = sequence(
        "first", least(col("first") + _DUPLICATES_PER_BLOCK - 1, n_duplicates)
    )
    return (
        classified_df.filter(n_duplicates > 0)
        .withColumn(
            "first", explode(sequence(lit(1), n_duplicates, lit(_DUPLICATES_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(classified_df.sparkSession))
        .withColumn("copy", explode(block_indices))
        .withColumn("outcome", lit(REPEATED))
        .drop("n_copies", "first", "copy")
    )
