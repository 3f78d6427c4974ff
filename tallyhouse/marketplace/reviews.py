"""Reports on customer satisfaction.

A review applies to a whole order, so it counts once per order line. Both tables can have multiple
rows per order, so reviews are pre-aggregated by order to avoid a many-to-many join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    inline,
    lit,
    struct,
    try_divide,
)

from tallyhouse.functions.numbers import band, truncated_mean
from tallyhouse.marketplace.tables import (
    CATEGORY,
    Marketplace,
    delay_days,
    aggregate_scores_by_order,
)
from tallyhouse.operators.independence import chi_square
from tallyhouse.operators.skew import join_lookups
from tallyhouse.sources.workspace import stage

UNKNOWN_DELAY = "unknown"
# Maps each delivery delay band to its inclusive upper bound in days.
DELAY_BANDS = {UNKNOWN_DELAY: -1, "0-7": 7, "8-14": 14, "15-30": 30, "31+": math.inf}


def category_review_scores(shop: Marketplace, truncate: bool = False) -> DataFrame:
    """Return mean review scores per category, highest first; `truncate` drops the decimals."""
    mean = truncated_mean if truncate else try_divide
    scored_lines = shop.lines_by("order_id", "product_id").join_lookup(
        aggregate_scores_by_order(shop)
    )
    return (
        scored_lines.rows.groupBy("product_id")
        .agg(
            F.sum("score_total").alias("score_total"),
            F.sum("n_scores").alias("n_scores"),
        )
        .join(shop.products, "product_id")
        .groupBy(CATEGORY)
        .agg(mean(F.sum("score_total"), F.sum("n_scores")).alias("avg_score"))
        .orderBy(desc_nulls_last("avg_score"), CATEGORY)
    )


def review_score_by_delivery_band(shop: Marketplace) -> DataFrame:
    """Compute the mean review score per delivery delay band; negative delays count as unknown."""
    delay_band = coalesce(band(delay_days(), DELAY_BANDS), lit(UNKNOWN_DELAY))
    return (
        shop.orders_with(aggregate_scores_by_order(shop))
        .filter(col("n_scores") > 0)
        .groupBy(delay_band.alias("band"))
        .agg(
            F.sum("n_scores").alias("n_reviews"),
            count("*").alias("n_orders"),
            (F.sum("score_total") / F.sum("n_scores")).alias("avg_score"),
        )
    )


def review_score_chi_square(shop: Marketplace) -> DataFrame:
    """Run chi-square independence tests of review score against category and seller state."""
    factors = [CATEGORY, "seller_state"]
    lookups = {
        "product_id": shop.products,
        "seller_id": shop.sellers.select("seller_id", "seller_state"),
    }
    histograms = shop.clustered("shop_reviews", "order_id").map(_build_score_histograms)
    reviewed_lines = shop.lines_by("order_id", *lookups).join_lookup(histograms).rows
    counts = stage(
        reviewed_lines.select(*lookups, inline("tally"))
        .groupBy(*lookups, "review_score")
        .agg(F.sum("n_reviews").alias("n_reviews"))
    )
    observed = join_lookups(counts, lookups, "left").select(
        *factors, "review_score", "n_reviews"
    )
    return chi_square(observed, factors, "review_score", weight="n_reviews")


def _build_score_histograms(reviews: DataFrame) -> DataFrame:
    """Build a score histogram (`tally`) per order, with its size bounded by the rating scale."""
    return (
        reviews.groupBy("order_id", "review_score")
        .agg(count("*").alias("n_reviews"))
        .groupBy("order_id")
        .agg(collect_list(struct("review_score", "n_reviews")).alias("tally"))
    )
