"""Monthly review scores per category from a stream of answered reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import month_start
from tallyhouse.marketplace.tables import CATEGORY, Marketplace
from tallyhouse.operators.skew import join_lookups
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.workspace import stage
from tallyhouse.streaming.at_rest import ROWS_PER_PARTITION, PartitionedStaticTable
from tallyhouse.streaming.totals import (
    RunningTotalsSpec,
    start_running_totals,
    read_totals,
)

_SCHEMA = f"month_start date, {CATEGORY} string, n_pairs bigint, score_total bigint"


def start_review_scores(
    reviews: DataFrame,
    marketplace: Marketplace,
    folder: str,
    interval: str | None = None,
    rows_per_part: int = ROWS_PER_PARTITION,
) -> StreamingQuery:
    """Start the review score query. Sums and counts are additive, so no other state is needed."""
    baskets = PartitionedStaticTable.of(
        stage(_count_lines_by_order_and_category(marketplace)), rows_per_part
    )
    totals = RunningTotalsSpec(
        keys=["month_start", CATEGORY],
        opening=create_literal_table(reviews.sparkSession, [], _SCHEMA),
        deltas=partial(_compute_batch_review_scores, baskets),
    )
    answer_month = month_start("review_answer_timestamp").alias("month_start")
    scores = reviews.select("order_id", answer_month, "review_score").dropna()
    return start_running_totals(scores, totals, folder, interval)


def read_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current (order line, review) pair count and mean score by month and category."""
    avg_score = (col("score_total") / col("n_pairs")).alias("avg_score")
    return read_totals(spark, folder).select(
        "month_start", CATEGORY, "n_pairs", avg_score
    )


def _count_lines_by_order_and_category(marketplace: Marketplace) -> DataFrame:
    """Pre-aggregate the static tables for batch lookups, reducing even huge orders to a few rows."""
    lines = join_lookups(
        marketplace.lines.select("order_id", "product_id"),
        {"product_id": marketplace.products},
    )
    return lines.groupBy("order_id", CATEGORY).agg(count("*").alias("n_lines"))


def _compute_batch_review_scores(
    baskets: PartitionedStaticTable, scores: DataFrame, _batch_id: int
) -> DataFrame:
    order_scores = scores.groupBy("order_id", "month_start").agg(
        count("*").alias("n_reviews"), F.sum("review_score").alias("score_sum")
    )
    return (
        baskets.parts_for(scores)
        .join(order_scores, "order_id")
        .select(
            "month_start",
            CATEGORY,
            (col("n_lines") * col("n_reviews")).alias("n_pairs"),
            (col("n_lines") * col("score_sum")).alias("score_total"),
        )
    )
