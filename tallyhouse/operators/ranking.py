"""Running totals and ranks within groups of any size.

A window function sorts each group in a single task. These operators split the values into range
buckets of similar size and sort them in parallel; only summary rows are combined across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.operators.skew import build_hot_key_predicates
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import stage

# Buckets are hash-partitioned, so each task needs several for the load to balance.
_RANGE_BUCKETS_PER_TASK = 8


def with_range_buckets(df: DataFrame, order: str) -> DataFrame:
    """Materialize `df` and add a range bucket `_slice`, ascending in `order`, and a salt `_part`.

    Bucket bounds come from a uniform sample, so they work for any orderable type and any
    distribution. Each sampled value gets its own bucket, as does null. Such a bucket may be huge,
    but its rows all tie, so it is salted: one salt per occurrence of the value in the sample, or
    the maximum number of salts for null.
    """
    search_depth = (
        _RANGE_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession) - 1
    ).bit_length()
    n_bounds = 2**search_depth - 1
    value = named(order)
    staged_df = stage(df.withColumn("_draw", xxhash64(monotonically_increasing_id())))
    bounds = _sample_range_bounds(staged_df, value, n_bounds)
    # Binary search for the number of bounds below the value.
    staged_df = staged_df.withColumn("_below", lit(0))
    n_below = col("_below")
    for step in (2**power for power in reversed(range(search_depth))):
        is_above_bound = get(bounds, n_below + step - 1)["cut"] < value
        staged_df = staged_df.withColumn(
            "_below", when(is_above_bound, n_below + step).otherwise(n_below)
        )
    next_bound = get(bounds, n_below)
    is_on_bound = next_bound["cut"] == value
    n_salts = (
        when(value.isNull(), n_bounds)
        .when(is_on_bound, next_bound["count"])
        .otherwise(1)
    )
    bucket_cols = {
        "_slice": when(value.isNull(), -1)
        .when(is_on_bound, 2 * n_below + 1)
        .otherwise(2 * n_below),
        "_part": pmod("_draw", n_salts),
    }
    return staged_df.withColumns(bucket_cols).drop("_draw", "_below")


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: str, weight: str, descending: bool = False
) -> DataFrame:
    """Add `weight_before`, the exclusive running sum per group, and the total `group_weight`.

    `order` may have any orderable type; null sorts lowest. Tied rows share one `weight_before`.
    """
    direction = desc if descending else asc
    group_cols = [named(name) for name in by]
    bucketed_df = with_range_buckets(df, order).withColumns(
        {"_weight": named(weight), "_opens": lit(False)}
    )

    # Prepend an offset row to each salted partition with the total weight of all earlier buckets.
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_slice", "_part")
        .agg(F.sum("_weight").alias("_weight"))
        .withColumns(
            {
                "_opens": lit(True),
                "_weight": _preceding_weight(group_window.orderBy(direction("_slice"))),
                "group_weight": F.sum("_weight").over(group_window),
            }
        )
    )
    salted_window = Window.partitionBy(*group_cols, "_slice", "_part").orderBy(
        desc("_opens"), direction(named(order))
    )
    totals = {
        "weight_before": _preceding_weight(salted_window),
        "group_weight": F.max("group_weight").over(salted_window),
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(totals)
        .filter(~col("_opens"))
        .drop("_slice", "_part", "_opens", "_weight")
    )


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    name: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Rank rows within each group. Ties share a rank and leave a gap; null sorts lowest.

    Scans `by` for hot keys first. Only rows with hot keys are materialized and range-bucketed;
    the rest use a plain window function with a single shuffle.
    """
    group_cols = [named(key) for key in by]
    direction = desc if descending else asc
    if not group_cols:
        return rank_global(df, order, name, descending)
    rank = F.rank().over(
        Window.partitionBy(*group_cols).orderBy(direction(named(order)))
    )
    output_cols = "*", rank.cast("bigint").alias(name)
    is_hot = build_hot_key_predicates(df, {"group": struct(*group_cols)}).get("group")
    if is_hot is None:
        return df.select(*output_cols)
    ranked_hot_df = rank_within_large(df.filter(is_hot), by, order, name, descending)
    return df.filter(~is_hot).select(*output_cols).union(ranked_hot_df)


def rank_within_large(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    name: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Rank like `rank_within`, optimized for a few large groups such as months. Reads `df` once."""
    totals = with_running_totals(
        df.withColumn("_one", lit(1)), by, order, "_one", descending
    )
    return totals.select(
        *map(named, df.columns), (col("weight_before") + 1).alias(name)
    )


def rank_global(
    df: DataFrame, order: str, name: str = "rank", descending: bool = True
) -> DataFrame:
    """Rank all rows as one group."""
    return rank_within_large(df, [], order, name, descending)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so each task emits at most `k` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(named, by)).orderBy(*order)
    )
    return df.withColumn("place", row_number).filter(col("place") <= k)


def _sample_range_bounds(df: DataFrame, value: Column, n_bounds: int) -> Column:
    """Return a sorted array of up to `n_bounds` sampled values (`cut`) with their sample `count`.

    The array is collected once. Left as a lazy query, it would be replanned at every reference.
    """
    sample = (
        df.groupBy(pmod("_draw", lit(n_bounds)))
        .agg(min_by(value, "_draw").alias("cut"))
        .dropna()
        .repartition(1)
        .groupBy("cut")
        .count()
        .agg(sort_array(collect_list(struct("cut", "count"))).alias("cuts"))
    )
    return df.sparkSession.createDataFrame(sample.toArrow(), sample.schema).scalar()


def _preceding_weight(window: WindowSpec) -> Column:
    """Sum `_weight` over preceding rows, excluding the current row and its ties."""
    ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    return F.sum("_weight").over(window) - F.sum("_weight").over(ties_window)
