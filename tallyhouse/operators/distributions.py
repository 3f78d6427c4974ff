"""Histograms and kernel density estimates for distribution plots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log10,
    nullif,
    sequence,
    stddev_samp,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.probability import flush_to_zero, normal_density
from tallyhouse.functions.values import double, named, nullify_non_finite
from tallyhouse.operators.cleaning import drop_missing
from tallyhouse.operators.columns import column_name_at, unpivot_numeric
from tallyhouse.operators.encoding import get_sorted_levels
from tallyhouse.sources.workspace import stage

# The logarithm is undefined for values <= 0, so they are counted in a separate bin.
NON_POSITIVE_BIN = -1
# Number of bandwidths by which the KDE grid extends past the data on each side.
_KDE_PADDING_BANDWIDTHS = 2


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 20,
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Count each column's non-missing values in equal-width bins, including empty bins.

    The bins span `bounds`, defaulting to the column's range; the last bin includes its upper edge.
    A constant column has a single bin, and a column with no values has none.
    """
    values = [nullify_non_finite(df, name).cast("double") for name in columns]
    ranges = [bounds] * len(columns) if bounds else _compute_value_ranges(df, values)
    low, high = (
        array(*map(double, endpoints))[col("column_no")] for endpoints in zip(*ranges)
    )
    counts = (
        unpivot_numeric(df, values)
        .filter(col("value").between(low, high))
        .groupBy("column_no", _bin_index(col("value"), low, high, bins).alias("bin"))
        .agg(count("*").alias("n"))
    )
    all_bins = df.sparkSession.range(len(columns), numPartitions=1).toDF("column_no")
    all_bins = all_bins.filter(low.isNotNull()).withColumn(
        "bin", explode(sequence(lit(0), when(low < high, bins - 1).otherwise(0)))
    )
    return all_bins.join(broadcast(counts), ["column_no", "bin"], "left").select(
        column_name_at(columns).alias("column_name"),
        "bin",
        _bin_edge(col("bin"), low, high, bins).alias("bin_low"),
        _bin_edge(col("bin") + 1, low, high, bins).alias("bin_high"),
        coalesce("n", lit(0)).alias("n"),
    )


def log_histogram(
    df: DataFrame, column: str, hue: str, levels: Sequence | None = None, bins: int = 50
) -> DataFrame:
    """Count non-missing values per level of `hue` in shared log-spaced bins.

    Every level gets every bin, plus `NON_POSITIVE_BIN`, whose edges are null. If omitted,
    `levels` is inferred from the data, subject to the default limit of `get_sorted_levels`.
    """
    if levels is None:
        levels = get_sorted_levels(df, hue)
    valid_df = drop_missing(df, [column]).filter(named(hue).isin(list(levels)))
    log_value = log10(named(column))
    low, high = map(double, _compute_value_ranges(valid_df, [log_value])[0])
    bin_index = when(log_value.isNull(), NON_POSITIVE_BIN).otherwise(
        _bin_index(log_value, low, high, bins)
    )
    counts = valid_df.groupBy(named(hue), bin_index.alias("bin")).agg(
        count("*").alias("n")
    )
    all_levels = lit(list(levels)).cast(ArrayType(df.schema[hue].dataType))
    all_bins = df.sparkSession.range(NON_POSITIVE_BIN, bins, numPartitions=1).select(
        explode(all_levels).alias(hue), col("id").cast("int").alias("bin")
    )
    log_bin = nullif(col("bin"), lit(NON_POSITIVE_BIN))
    return all_bins.join(broadcast(counts), [hue, "bin"], "left").select(
        named(hue),
        "bin",
        F.pow(10.0, _bin_edge(log_bin, low, high, bins)).alias("bin_low"),
        F.pow(10.0, _bin_edge(log_bin + 1, low, high, bins)).alias("bin_high"),
        coalesce("n", lit(0)).alias("n"),
    )


def estimate_grouped_density(
    df: DataFrame, column: str, by: Sequence[str], points: int = 100
) -> DataFrame:
    """Estimate each group's Gaussian kernel density at `points` evenly spaced values of `column`.

    The bandwidth follows Scott's rule, stddev * n ** (-1/5). Duplicate values share one weighted
    kernel. Groups with fewer than two distinct values are omitted.
    """
    group_cols = [named(name) for name in by]
    value = named(column).cast("double")
    values_df = drop_missing(df, [*by, column]).select(*group_cols, value.alias("_x"))
    bandwidth = stddev_samp("_x") * F.pow(count("*"), -0.2)
    kde_params = values_df.groupBy(*group_cols).agg(
        bandwidth.alias("_bandwidth"),
        (F.min("_x") - _KDE_PADDING_BANDWIDTHS * bandwidth).alias("_start"),
        (F.max("_x") + _KDE_PADDING_BANDWIDTHS * bandwidth).alias("_end"),
        (F.min("_x") < F.max("_x")).alias("_varies"),
    )
    grid_point = _bin_edge(col("point_no"), col("_start"), col("_end"), points - 1)
    kernel = normal_density(grid_point, col("_x"), col("_bandwidth"))
    return (
        values_df.groupBy(*group_cols, "_x")
        .agg(count("*").alias("_n"))
        .join(stage(kde_params.filter("_varies")), list(by))
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .groupBy(*group_cols, "point_no")
        .agg(
            F.max(grid_point).alias(column),
            flush_to_zero(F.sum(col("_n") * kernel) / F.sum("_n")).alias("density"),
        )
    )


def _compute_value_ranges(
    df: DataFrame, values: Sequence[Column]
) -> list[tuple[float | None, float | None]]:
    """Compute the (min, max) of each expression in a single scan."""
    ranges = df.agg(*[array(F.min(value), F.max(value)) for value in values]).first()
    return [tuple(min_max) for min_max in ranges]


def _bin_index(value: Column, low: Column, high: Column, bins: int) -> Column:
    index = least(floor(bins * (value - low) / (high - low)), lit(bins - 1))
    return when(low < high, index).otherwise(0).cast("int")


def _bin_edge(index: Column, low: Column, high: Column, bins: int) -> Column:
    return low + index * (high - low) / bins
