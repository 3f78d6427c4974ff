"""Approximate metrics for dashboards, where exact results do not justify the shuffle cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, hll_sketch_estimate, hll_union_agg

from tallyhouse.marketplace.customers import PERSON_KEY, get_identified_accounts
from tallyhouse.marketplace.tables import CATEGORY, Marketplace, purchase_month
from tallyhouse.operators.quantiles import QUARTILES
from tallyhouse.operators.sketches import (
    distinct_sketch,
    approx_quantiles,
    find_frequent_values,
)
from tallyhouse.operators.skew import join_lookups


def estimate_category_price_quartiles(shop: Marketplace) -> DataFrame:
    """Return each category's exact count of priced order lines and approximate price quartiles."""
    quartiles = approx_quantiles(col("price"), QUARTILES)
    prices_df = shop.lines.select("product_id", "price").dropna()
    return (
        join_lookups(prices_df, {"product_id": shop.products})
        .groupBy(CATEGORY)
        .agg(count("*").alias("n"), *quartiles)
    )


def estimate_monthly_buyers(shop: Marketplace) -> DataFrame:
    """Return monthly order counts with approximate monthly and cumulative distinct buyers.

    The cumulative count merges the monthly HLL sketches instead of rescanning the orders.
    """
    running_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    purchases_df = shop.orders.select("customer_id", purchase_month()).dropna()
    return (
        join_lookups(purchases_df, {"customer_id": get_identified_accounts(shop)})
        .groupBy("month_start")
        .agg(
            count("*").alias("n_orders"),
            distinct_sketch(col(PERSON_KEY)).alias("buyers"),
        )
        .select(
            "month_start",
            "n_orders",
            hll_sketch_estimate("buyers").alias("n_buyers"),
            hll_sketch_estimate(hll_union_agg("buyers").over(running_window)).alias(
                "n_buyers_to_date"
            ),
        )
    )


def estimate_best_sellers(shop: Marketplace, min_share: float = 0.01) -> DataFrame:
    """Estimate sales counts for products and sellers with at least `min_share` of order lines."""
    frequent_df = find_frequent_values(
        shop.lines, ["product_id", "seller_id"], min_share
    )
    return frequent_df.toDF("key_column", "key_value", "n_sales")
