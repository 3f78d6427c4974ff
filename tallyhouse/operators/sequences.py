"""Skew-aware lag operators for comparing consecutive rows within a group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.functions.values import named
from tallyhouse.operators.joins import join_groups_null_safe
from tallyhouse.operators.skew import build_hot_key_predicates
from tallyhouse.sources.workspace import checkpoint


def lag_difference(
    df: DataFrame, column: str, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>` and the difference from it, `gap`; both null on a group's first row."""
    lag_column = f"previous_{column}"
    lagged = with_lag(df, column, by, order, lag_column)
    return lagged.withColumn("gap", named(column) - named(lag_column))


def with_lag(
    df: DataFrame, column: str, by: Sequence[str], order: Sequence[str], lag_column: str
) -> DataFrame:
    """Add the previous value of `column` within each group, in ascending order, nulls first.

    Regular groups need one shuffle and a window. Groups with hot keys are range-partitioned.
    """
    group_keys = [named(key) for key in by]
    previous = lag(named(column)).over(
        Window.partitionBy(*group_keys).orderBy(*map(named, order))
    )
    is_hot = build_hot_key_predicates(df, {"group": struct(*group_keys)}).get("group")
    if is_hot is None:
        return df.withColumn(lag_column, previous)
    non_skewed = df.filter(~is_hot).withColumn(lag_column, previous)
    return non_skewed.unionByName(
        _with_lag_by_range(df.filter(is_hot), column, by, order, lag_column)
    )


def _with_lag_by_range(
    df: DataFrame, column: str, by: Sequence[str], order: Sequence[str], lag_column: str
) -> DataFrame:
    """Compute the lag within equal-sized ranges, carrying each range's last value into the next."""
    # Break ties by input partition ID so that a large run of equal rows can still be split.
    group_keys = [named(key) for key in by]
    sort_keys = [*map(named, order), "_origin"]
    # Range boundaries vary between evaluations, so checkpoint to keep them stable.
    partitioned = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*group_keys, *sort_keys)
        .withColumns({"_range": spark_partition_id(), "_value": named(column)})
    )
    group_window = Window.partitionBy(*group_keys).orderBy("_range")
    boundary_values = (
        partitioned.groupBy(*group_keys, "_range")
        .agg(F.max(struct(*sort_keys, "_value")).alias("_last"))
        .select(
            *group_keys,
            "_range",
            lag("_last._value").over(group_window).alias("_handed"),
        )
    )
    range_window = Window.partitionBy(*group_keys, "_range").orderBy(
        *sort_keys, "_value"
    )
    is_first_in_range = row_number().over(range_window) == 1
    previous = when(is_first_in_range, col("_handed")).otherwise(
        lag("_value").over(range_window)
    )
    # Small enough to broadcast: at most one row per range plus one per hot group.
    joined = join_groups_null_safe(
        partitioned, broadcast(boundary_values), [*by, "_range"]
    )
    return joined.select(*map(named, df.columns), previous.alias(lag_column))
