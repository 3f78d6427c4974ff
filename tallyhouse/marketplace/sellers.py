"""Reports on sellers. Revenue is the sum of order line prices, excluding freight."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from tallyhouse.functions.numbers import truncated_mean
from tallyhouse.marketplace.tables import (
    Marketplace,
    delay_days,
    money_sum_or_zero,
    aggregate_scores_by_order,
)
from tallyhouse.operators.joins import filter_groups_above_mean_total
from tallyhouse.operators.ranking import rank_global
from tallyhouse.sources.clustered import Clustered


def above_average_sellers(shop: Marketplace) -> DataFrame:
    """Return sellers whose revenue exceeds the mean across sellers with sales."""
    return filter_groups_above_mean_total(shop.lines, "price", ["seller_id"], "revenue")


def seller_scorecard(shop: Marketplace) -> DataFrame:
    """Compute sales, revenue, rank, mean delivery days and mean review score per known seller."""
    sales = _get_lines_with_service_metrics(shop).map(_aggregate_by_order_and_seller)
    seller_metrics = (
        sales.rows.groupBy("seller_id")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            count("*").alias("n_orders"),
            money_sum_or_zero("price").alias("revenue"),
            truncated_mean(F.sum("delay_days"), F.sum("n_delivered")).alias("avg_days"),
            try_divide(F.sum("score_total"), F.sum("n_scores")).alias("avg_score"),
        )
        .join(shop.sellers, "seller_id", "left_semi")
    )
    return rank_global(seller_metrics, "revenue", "revenue_rank").select(
        "seller_id",
        "n_sales",
        "n_orders",
        "revenue",
        "revenue_rank",
        "avg_days",
        "avg_score",
    )


def _get_lines_with_service_metrics(shop: Marketplace) -> Clustered:
    """Left-join each line with its order's delivery delay and aggregated review scores."""
    lines = shop.lines_by("order_id", "seller_id", "price")
    if not lines.is_bucketed:
        return lines.join_lookup(
            Clustered("order_id", _compute_service_metrics(shop)), "left"
        )
    delays = Clustered("order_id", shop.orders.select("order_id", delay_days()))
    return lines.join_lookup(delays, "left").join_lookup(
        aggregate_scores_by_order(shop), "left"
    )


def _aggregate_by_order_and_seller(lines: DataFrame) -> DataFrame:
    """Pre-aggregate by order and seller to avoid a distinct count; needs no shuffle if bucketed."""
    return lines.groupBy("order_id", "seller_id").agg(
        count("*").alias("n_sales"),
        count("delay_days").alias("n_delivered"),
        *[
            F.sum(name).alias(name)
            for name in ("price", "delay_days", "score_total", "n_scores")
        ],
    )


def _compute_service_metrics(shop: Marketplace) -> DataFrame:
    """Compute delay and score totals for each order ID in orders or reviews, in one shuffle."""
    delays = shop.orders.select("order_id", delay_days())
    scores = shop.reviews.select("order_id", "review_score")
    return (
        delays.unionByName(scores, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.max("delay_days").alias("delay_days"),
            F.sum("review_score").alias("score_total"),
            count("review_score").alias("n_scores"),
        )
    )
