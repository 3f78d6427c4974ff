"""Outlier detection using fixed bounds or IQR fences. Outliers are reported, never removed."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnan,
    lit,
    posexplode,
    when,
)

from tallyhouse.functions.numbers import rounded_percent
from tallyhouse.functions.values import double, named, nullify_non_finite
from tallyhouse.operators.columns import aggregate_per_column, column_name_at
from tallyhouse.operators.joins import join_groups_null_safe
from tallyhouse.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    grouped_quantiles,
)
from tallyhouse.sources.workspace import stage

# Distance from the quartiles to the fences, in multiples of the interquartile range (IQR).
IQR_MULTIPLIER = 1.5


class _BoxPlotStats(NamedTuple):
    q1: Column
    median: Column
    q3: Column
    reach: float

    @property
    def fences(self) -> tuple[Column, Column]:
        margin = (self.q3 - self.q1) * lit(Decimal(str(self.reach)))
        return self.q1 - margin, self.q3 + margin


def validate_ranges(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return one row per value outside its column's inclusive bounds.

    Each row has `column_name`, `side` (`low` or `high`), the `outlier` as a double, and all input
    columns. Null and NaN are ignored; infinities are checked like any other number.
    """
    bound_cols = {
        name: (double(low), double(high)) for name, (low, high) in bounds.items()
    }
    return _find_out_of_bounds_rows(df, [named(name) for name in bounds], bound_cols)


def find_iqr_outliers(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per non-missing value strictly outside its column's IQR fences.

    The output schema matches `validate_ranges`.
    """
    fences = {
        name: stats.fences
        for name, stats in _compute_box_plot_stats(df, columns, multiplier).items()
    }
    return _find_out_of_bounds_rows(
        df, [nullify_non_finite(df, name) for name in columns], fences
    )


def outlier_summary(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return each column's IQR fences, outlier count and outliers as a percentage of all rows."""
    column_stats = _compute_box_plot_stats(df, columns, multiplier)

    def build_aggregates(name: str) -> list[Column]:
        lower, upper = column_stats[name].fences
        n_outliers = count_if(~nullify_non_finite(df, name).between(lower, upper))
        return [
            lower.alias("lower_fence"),
            upper.alias("upper_fence"),
            n_outliers.alias("n_outliers"),
            rounded_percent(n_outliers, count("*")).alias("outlier_pct"),
        ]

    return aggregate_per_column(df, columns, build_aggregates)


def box_stats(
    df: DataFrame, columns: Sequence[str], multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute box plot statistics. Whiskers are the most extreme values on or inside the fences."""
    column_stats = _compute_box_plot_stats(df, columns, multiplier)

    def build_aggregates(name: str) -> list[Column]:
        stats = column_stats[name]
        value = nullify_non_finite(df, name).cast("double")
        is_inlier = value.between(*stats.fences)
        return [
            count(value).alias("n"),
            stats.q1.alias("q1"),
            stats.median.alias("median"),
            stats.q3.alias("q3"),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            count_if(~is_inlier).alias("n_outliers"),
        ]

    return aggregate_per_column(df, columns, build_aggregates)


def count_outliers_by_group(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    weight: str,
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return each group's `n`, exact quartiles, and counts below and above its IQR fences.

    `weight` is a column of frequency weights. Decimals are compared exactly.
    """
    quartiles = stage(grouped_quantiles(df, column, by, QUARTILES, weight))
    lower, upper = _BoxPlotStats(*map(col, QUARTILES), multiplier).fences
    value = nullify_non_finite(df, column)
    quartile_cols = [col(q).cast("double").alias(q) for q in QUARTILES]
    return (
        join_groups_null_safe(df, quartiles, by)
        .groupBy(*map(named, by), "n", *quartile_cols)
        .agg(
            F.sum(when(value < lower, named(weight)).otherwise(0)).alias("n_low"),
            F.sum(when(value > upper, named(weight)).otherwise(0)).alias("n_high"),
        )
    )


def _compute_box_plot_stats(
    df: DataFrame, columns: Sequence[str], multiplier: float
) -> dict[str, _BoxPlotStats]:
    quartiles = column_quantiles(df, columns, list(QUARTILES.values()))
    return {
        name: _BoxPlotStats(*map(double, quartiles[name]), multiplier)
        for name in columns
    }


def _find_out_of_bounds_rows(
    df: DataFrame, values: Sequence[Column], bounds: Mapping[str, Sequence[Column]]
) -> DataFrame:
    value_array = array(*values).cast("array<double>")
    low = array(*[low for low, _ in bounds.values()])[col("_column_no")]
    high = array(*[high for _, high in bounds.values()])[col("_column_no")]
    outlier = col("outlier")
    return (
        df.select("*", posexplode(value_array).alias("_column_no", "outlier"))
        .filter(~outlier.between(low, high) & ~isnan(outlier))
        .select(
            column_name_at(list(bounds), "_column_no").alias("column_name"),
            when(outlier < low, "low").otherwise("high").alias("side"),
            outlier,
            *map(named, df.columns),
        )
    )
