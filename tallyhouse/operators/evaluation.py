"""Evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from tallyhouse.functions.values import named, nullify_non_finite
from tallyhouse.operators.columns import column_name_at, unpivot_numeric
from tallyhouse.operators.ranking import with_range_buckets


def roc_auc(
    df: DataFrame, scores: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact area under the ROC curve for several score columns in a single scan.

    Returns one row per group and `score` with non-missing values: `n_positive`, `n_negative` and
    `auc`, the fraction of positive-negative pairs in which the positive row scores higher, with
    ties counting as half. Pairs are counted without being materialized: per distinct value, then
    within each range bucket, then across buckets.
    """
    labelled_df = df.filter(named(label).isin(0, 1))
    curve_keys = [*map(named, by), col("column_no")]
    n_positive = count_if(named(label) == 1)
    n_negative = count_if(named(label) == 0)
    per_value = (
        unpivot_numeric(
            labelled_df,
            [nullify_non_finite(df, name) for name in scores],
            keep=[*by, label],
        )
        .groupBy(*curve_keys, "value")
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            (n_positive * 0.5 * n_negative).alias("wins"),
        )
    )
    per_bucket = _merge_score_ranges(
        with_range_buckets(per_value, "value"), [*curve_keys, "_slice"], "value"
    )
    n_pairs = col("n_positive").cast("double") * col("n_negative")
    return _merge_score_ranges(per_bucket, curve_keys, "_slice").select(
        *map(named, by),
        column_name_at(scores).alias("score"),
        "n_positive",
        "n_negative",
        try_divide("wins", n_pairs).alias("auc"),
    )


def _merge_score_ranges(
    range_counts: DataFrame, keys: Sequence[Column | str], order: str
) -> DataFrame:
    """Sum counts across score ranges, adding cross-range concordant pairs to `wins`."""
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("n_negative").over(preceding), lit(0)).cast(
        "double"
    )
    return (
        range_counts.withColumn(
            "wins", col("wins") + col("n_positive") * negatives_below
        )
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
        )
    )
