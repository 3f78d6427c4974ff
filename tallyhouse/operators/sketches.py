"""Approximate aggregations that use small mergeable sketches to avoid shuffling rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    inline,
    least,
    percentile_approx,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.operators.columns import column_name_at

# The frequent-items sketch tracks at most a million values.
MIN_FREQUENT_SHARE = 1e-5

# 2**14 registers give distinct counts a standard error of about 0.8%.
_DISTINCT_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Merge partial sketches into this many groups first, so that no single task receives them all.
_MERGE_GROUPS = 64


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a sketch for `hll_sketch_estimate`."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _DISTINCT_PRECISION)


def approx_quantiles(value: Column, probabilities: Mapping[str, float]) -> list[Column]:
    """Aggregate values into one approximate quantile per named probability, using a single sketch.

    Estimates are clamped to the min and max because the sketch uses doubles, which can round a
    high-precision decimal out of that range.
    """
    estimates = percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    min_value, max_value = F.min(value), F.max(value)
    return [
        greatest(min_value, least(max_value, estimates[position])).alias(name)
        for position, name in enumerate(probabilities)
    ]


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the values that occur in at least `min_share` of a column's non-null rows.

    Returns `column_name`, `value` and `n`, with no false negatives. `n` never undercounts, and
    overcounts by less than `min_share / 2` of the rows, so no value with a frequency below
    `min_share / 2` is reported. All columns must have the same type.
    """
    values = map(named, columns)
    max_items_tracked = math.ceil(6 / min_share)
    merge_group = (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    counts = inline(expr(f"approx_top_k_estimate(summary, {max_items_tracked})")).alias(
        "value", "n"
    )
    return (
        df.select(merge_group, posexplode(array(*values)).alias("column_no", "value"))
        .filter(col("value").isNotNull())
        .groupBy("column_no", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked})").alias(
                "summary"
            ),
            count("*").alias("n_rows"),
        )
        .groupBy("column_no")
        .agg(
            expr(f"approx_top_k_combine(summary, {max_items_tracked})").alias(
                "summary"
            ),
            F.sum("n_rows").alias("n_rows"),
        )
        .select(column_name_at(columns).alias("column_name"), "n_rows", counts)
        .filter(col("n") / col("n_rows") >= min_share)
        .drop("n_rows")
    )
