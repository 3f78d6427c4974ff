"""Incremental updates to the orders table from exports of individual orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyhouse.functions.dates import days_between
from tallyhouse.operators.ranking import rank_within
from tallyhouse.operators.sequences import with_lag
from tallyhouse.sources.versions import find_latest_version, publish, read_published
from tallyhouse.sources.workspace import stage

# Columns that determine the latest version of an order. Both are null for rows from the full
# export, so those rows sort before any update.
VERSION_COLUMNS = {"exported_at": "timestamp_ntz", "update_id": "bigint"}


def mark_as_baseline(orders: DataFrame) -> DataFrame:
    """Add null version columns so that full-export rows are older than every update."""
    return orders.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in VERSION_COLUMNS.items()}
    )


def get_latest_per_order(df: DataFrame) -> DataFrame:
    """Return the latest row for each order, using partial aggregation before the shuffle."""
    value_columns = [
        name for name in df.columns if name not in (*VERSION_COLUMNS, "order_id")
    ]
    latest = df.groupBy("order_id").agg(
        F.max(struct(*VERSION_COLUMNS, *value_columns)).alias("newest")
    )
    return latest.select("order_id", "newest.*").select(*df.columns)


def upsert_orders(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert orders by `order_id`; an older update never overwrites a newer one.

    Stored rows keep their version columns, so merges are idempotent and order-independent. When
    the updates are small enough for Spark to broadcast their keys, `existing` is not shuffled.
    """
    updated_ids = updates.select("order_id").distinct()
    unmatched = existing.join(updated_ids, "order_id", "left_anti")
    matched = existing.join(updated_ids, "order_id", "left_semi")
    return unmatched.unionByName(get_latest_per_order(matched.unionByName(updates)))


def update_order_store(
    full_export: DataFrame, updates: DataFrame, store_dir: str
) -> DataFrame:
    """Upsert `updates` into the table in `store_dir`, initializing it from `full_export` if new."""
    spark = updates.sparkSession
    is_initial_load = find_latest_version(spark, store_dir) is None
    existing = (
        mark_as_baseline(full_export)
        if is_initial_load
        else read_published(spark, store_dir)
    )
    return publish(upsert_orders(existing, updates), store_dir)


def status_history(full_export: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per order, with periods numbered from 1, to find delays.

    A period runs from the export that first reported its status to the start of the next period.
    `valid_from` is null for the full export. Updates with the same export time are deduplicated
    to the latest one. Null is treated as a distinct status. An order's updates are never sorted
    as a whole, even for heavily skewed orders.
    """
    states = stage(
        mark_as_baseline(full_export)
        .unionByName(updates)
        .groupBy("order_id", col("exported_at").alias("valid_from"))
        .agg(
            F.max(struct("update_id", "order_status"))["order_status"].alias(
                "order_status"
            )
        )
        # Wrap in a struct to distinguish a null status from having no previous row.
        .withColumn("status", struct("order_status"))
    )
    lagged = with_lag(states, "status", ["order_id"], ["valid_from"], "before")
    changes = lagged.filter(~col("status").eqNullSafe(col("before"))).drop(
        "status", "before"
    )
    periods = stage(
        rank_within(changes, ["order_id"], "valid_from", "period_no", descending=False)
    )
    ends = periods.selectExpr(
        "order_id", "period_no - 1 AS period_no", "valid_from AS valid_to"
    )
    return periods.join(ends, ["order_id", "period_no"], "left").select(
        "order_id",
        col("period_no").cast("int"),
        "order_status",
        "valid_from",
        "valid_to",
        days_between("valid_from", "valid_to").alias("days_in_status"),
        col("valid_to").isNull().alias("is_current"),
    )
