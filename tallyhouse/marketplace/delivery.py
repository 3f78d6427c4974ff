"""Delivery time reports. Any order with a delivery date counts as delivered, regardless of status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyhouse.functions.numbers import truncated_mean
from tallyhouse.marketplace.tables import CATEGORY, Marketplace, delay_days


def delivery_days_by_state(shop: Marketplace, truncate: bool = True) -> DataFrame:
    """Return mean order line delay by seller state, fastest first; whole days if `truncate`."""
    return _compute_mean_delay(
        shop, shop.sellers, "seller_id", "seller_state", truncate
    )


def delivery_days_by_category(shop: Marketplace, truncate: bool = True) -> DataFrame:
    """Return mean order line delay by category, fastest first; whole days if `truncate`."""
    return _compute_mean_delay(shop, shop.products, "product_id", CATEGORY, truncate)


def _compute_mean_delay(
    shop: Marketplace,
    dimension_df: DataFrame,
    join_key: str,
    group_col: str,
    truncate: bool,
) -> DataFrame:
    is_delivered = col("order_delivered_customer_date").isNotNull()
    delays = shop.orders_by_id.map(
        lambda orders_df: orders_df.filter(is_delivered).select(
            "order_id", delay_days()
        )
    )
    mean_fn = truncated_mean if truncate else try_divide
    lines = shop.lines_by("order_id", join_key).join_lookup(delays)
    return (
        lines.rows.groupBy(join_key)
        .agg(F.sum("delay_days").alias("days"), count("delay_days").alias("n_lines"))
        .join(dimension_df, join_key)
        .groupBy(group_col)
        .agg(mean_fn(F.sum("days"), F.sum("n_lines")).alias("avg_days"))
        .orderBy("avg_days", group_col)
    )
