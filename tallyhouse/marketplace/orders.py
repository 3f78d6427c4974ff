"""Reports on orders and order lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    month,
    year,
    zeroifnull,
)

from tallyhouse.marketplace.tables import (
    CATEGORY,
    MAX_FILTER_IDS,
    Marketplace,
    delay_days,
    money_sum,
    sum_payments_by_order,
    purchase_month,
)
from tallyhouse.operators.correlation import correlation_pairs
from tallyhouse.operators.ranking import rank_within_large
from tallyhouse.operators.sequences import lag_difference
from tallyhouse.operators.skew import join_lookups

# Default order for the order detail report.
DEFAULT_ORDER_ID = "5f0c2a9e7b3d4186a1c4e8d2b6f09a37"


def orders_by_status(shop: Marketplace) -> DataFrame:
    """Count orders per status, sorted by count descending."""
    counts = shop.orders.groupBy("order_status").agg(count("*").alias("n_orders"))
    return counts.orderBy(desc("n_orders"), "order_status")


def order_lines(shop: Marketplace) -> DataFrame:
    """Inner-join order lines with their order, product and seller details.

    Plain joins allow predicate pushdown and column pruning for downstream queries, and let
    adaptive query execution handle skewed keys whenever the result is read.
    """
    return (
        shop.orders_with(shop.clustered("shop_order_items", "order_id"))
        .join(shop.products, "product_id")
        .join(shop.sellers, "seller_id")
        .select(
            "order_id",
            "order_item_id",
            "order_status",
            CATEGORY,
            "price",
            "freight_value",
            "seller_city",
            "seller_state",
            purchase_month(),
            delay_days(),
        )
    )


def order_detail(shop: Marketplace, order_id: str = DEFAULT_ORDER_ID) -> DataFrame:
    """Return the `order_lines` details for a single order.

    The filter is pushed down to the scans. With clustered tables, the order lines scan is pruned
    to one bucket, and orders, which are clustered by customer, are read only from row groups whose
    Bloom filter matches the ID. Unless the order is unusually large, its product and seller IDs
    are also pushed down to the lookup table scans.
    """
    lines = shop.clustered("shop_order_items", "order_id").lookup([order_id]).rows
    lookups = {"product_id": shop.products, "seller_id": shop.sellers}
    key_rows = lines.select(*lookups).distinct().take(MAX_FILTER_IDS + 1)
    if len(key_rows) <= MAX_FILTER_IDS:
        for key, table in lookups.items():
            ids = [row[key] for row in key_rows]
            lookups[key] = broadcast(table.filter(col(key).isin(ids)))
    matched_lines = lines.filter(
        shop.orders.filter(col("order_id") == order_id).exists()
    )
    detail = join_lookups(matched_lines, lookups)
    return detail.select("order_id", CATEGORY, "price", "freight_value", "seller_city")


def find_largest_order_id(shop: Marketplace) -> str | None:
    """Return the ID in the orders table with the most lines, breaking ties by smallest ID."""
    line_counts = shop.clustered("shop_order_items", "order_id").per_key(
        count("*").alias("n")
    )
    matched_counts = line_counts.join(shop.orders_by_id, "left_semi").rows
    largest = matched_counts.orderBy(desc("n"), "order_id").first()
    return largest and largest.order_id


def monthly_sales(shop: Marketplace) -> DataFrame:
    """Return the paid order count and revenue per purchase month, in chronological order.

    Pre-aggregating payments by order avoids a distinct count and its extra shuffle.
    """
    purchased_at = col("order_purchase_timestamp")
    return (
        shop.orders_with(sum_payments_by_order(shop))
        .groupBy(year(purchased_at).alias("year"), month(purchased_at).alias("month"))
        .agg(count("*").alias("n_orders"), money_sum("amount").alias("revenue"))
        .orderBy("year", "month")
    )


def monthly_order_rank(shop: Marketplace) -> DataFrame:
    """Rank paid orders by total payment within each purchase month."""
    paid_orders = shop.orders_with(sum_payments_by_order(shop))
    amounts = paid_orders.select(purchase_month(), "order_id", "amount")
    return rank_within_large(amounts, ["month_start"], "amount", "month_rank")


def item_price_gaps(shop: Marketplace) -> DataFrame:
    """Compute price differences between consecutive lines of each order, sorted by price."""
    add_gaps = partial(
        lag_difference, column="price", by=["order_id"], order=["price", "product_id"]
    )
    return shop.lines_by("order_id", "product_id", "price").map(add_gaps).rows


def item_price_gaps_by_line(shop: Marketplace) -> DataFrame:
    """Compute price differences between consecutive lines of each order, sorted by line number."""
    add_gaps = partial(
        lag_difference, column="price", by=["order_id"], order=["order_item_id"]
    )
    return (
        shop.lines_by("order_id", "order_item_id", "product_id", "price")
        .map(add_gaps)
        .rows
    )


def order_measure_correlations(shop: Marketplace) -> DataFrame:
    """Compute pairwise correlations of order size, value, freight, payment, score and delay."""
    line_totals = shop.clustered("shop_order_items", "order_id").per_key(
        count("*").alias("lines"),
        F.sum("price").alias("goods"),
        F.sum("freight_value").alias("freight"),
    )
    reviews = shop.clustered("shop_reviews", "order_id")
    scores = reviews.per_key(avg("review_score").alias("score"))
    measures = shop.orders_with(
        line_totals, sum_payments_by_order(shop), scores, how="left"
    ).select(
        delay_days().alias("delay"),
        zeroifnull("lines").alias("lines"),
        "goods",
        "freight",
        col("amount").alias("paid"),
        "score",
    )
    return correlation_pairs(measures, measures.columns).toDF(
        "measure_a", "measure_b", "n", "r"
    )
