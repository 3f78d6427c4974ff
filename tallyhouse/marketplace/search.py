"""Search orders by ID, customer or product and summarize their charges, payments and reviews."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, zeroifnull

from tallyhouse.marketplace.payments import with_amount
from tallyhouse.marketplace.tables import MAX_FILTER_IDS, Marketplace
from tallyhouse.sources.clustered import Clustered
from tallyhouse.sources.schemas import MONEY_TOTAL
from tallyhouse.sources.workspace import stage

# Maps each searchable column to its source table.
SEARCH_KEYS = {
    "order_id": "shop_orders",
    "customer_id": "shop_orders",
    "product_id": "shop_order_items",
}


def search_orders(shop: Marketplace, key_column: str, value: str | None) -> DataFrame:
    """Search the orders table for the order, customer or product ID given by `value`.

    `n_lines` and `charged` (price plus freight) cover all of an order's lines. When there are no
    rows to aggregate, these and `paid` are 0, while `avg_score` is null. Lines, payments and
    reviews are aggregated separately to avoid join fan-out. With clustered tables, a search with
    few matches uses bucket pruning, and one with many joins those tables without shuffling them.
    """
    if key_column not in SEARCH_KEYS:
        raise ValueError(
            f"Orders can be searched by {', '.join(SEARCH_KEYS)}, not by {key_column}"
        )
    matches = stage(
        _find_matching_orders(shop, key_column, value).select(
            "order_id", "order_status"
        )
    )
    filter_by_order_ids = _build_order_id_filter(matches.select("order_id"))

    def read_filtered(table: str) -> Clustered:
        return filter_by_order_ids(shop.clustered(table, "order_id"))

    charge = zeroifnull(F.sum("price")) + zeroifnull(F.sum("freight_value"))
    line_aggs = count("*").alias("n_lines"), charge.alias("charged")
    join_inputs = [
        Clustered("order_id", matches),
        read_filtered("shop_order_items").per_key(*line_aggs),
        read_filtered("shop_payments")
        .map(with_amount)
        .per_key(F.sum("amount").alias("paid")),
        read_filtered("shop_reviews").per_key(avg("review_score").alias("avg_score")),
    ]
    return reduce(lambda acc, table: acc.join(table, "left"), join_inputs).rows.select(
        lit(key_column).alias("key_column"),
        lit(value).cast("string").alias("key_value"),
        *matches.columns,
        zeroifnull("n_lines").alias("n_lines"),
        _money_or_zero("charged"),
        _money_or_zero("paid"),
        "avg_score",
    )


def find_most_frequent_key(shop: Marketplace, key_column: str) -> str | None:
    """Return the most frequent non-null `key_column` value, breaking ties by smallest ID."""
    counts = shop.clustered(SEARCH_KEYS[key_column], key_column).per_key(
        count("*").alias("n")
    )
    top_row = counts.rows.dropna().orderBy(desc("n"), key_column).first()
    return top_row and top_row[key_column]


def _find_matching_orders(
    shop: Marketplace, key_column: str, value: str | None
) -> DataFrame:
    if key_column == "order_id":
        return shop.orders.filter(col("order_id") == value)
    matches = shop.clustered(SEARCH_KEYS[key_column], key_column).lookup([value]).rows
    if key_column == "customer_id":
        return matches
    filter_by_order_ids = _build_order_id_filter(
        stage(matches.select("order_id").distinct())
    )
    return filter_by_order_ids(Clustered("order_id", shop.orders)).rows


def _build_order_id_filter(ids: DataFrame) -> Callable[[Clustered], Clustered]:
    """Build a filter from staged order IDs: predicate pushdown for small sets, else a semi join."""
    collected_ids = [row.order_id for row in ids.take(MAX_FILTER_IDS + 1)]
    if len(collected_ids) <= MAX_FILTER_IDS:
        return lambda table: table.lookup(collected_ids)
    return lambda table: table.join(Clustered("order_id", ids), "left_semi")


def _money_or_zero(name: str) -> Column:
    return zeroifnull(name).cast(MONEY_TOTAL).alias(name)
