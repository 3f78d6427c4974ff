"""Exact, linearly interpolated quantiles.

Spark's `percentile` holds all distinct values of a group in one task's memory, while `summary`
and `Imputer` are approximate. Here quantile p is taken at the zero-based position p * (n - 1) of
the sorted values, without collecting them all in a single task or group.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when
from pyspark.sql.types import DecimalType

from tallyhouse.functions.numbers import value_slice
from tallyhouse.functions.values import named, nullify_non_finite
from tallyhouse.operators.columns import unpivot_numeric
from tallyhouse.operators.ranking import with_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

_SPLITS_PER_BIN = 1024


class QuantileNeighbours(NamedTuple):
    """The sorted values on either side of a quantile and the interpolation fraction."""

    lower: float
    upper: float
    fraction: float

    def interpolate(self) -> float:
        """Return the quantile by interpolating linearly between `lower` and `upper`."""
        if self.lower == self.upper:
            return self.lower
        return self.lower * (1 - self.fraction) + self.upper * self.fraction


class _Bin(NamedTuple):
    """A column's value range [`low`, `high`] and the positions it covers in sorted order."""

    column: str
    low: float
    high: float
    positions: range


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute quantiles of each column's non-missing values; all None if it has no values."""
    neighbours = find_quantile_neighbours(df, columns, probabilities)
    quantiles = {
        name: [pair.interpolate() for pair in pairs]
        for name, pairs in neighbours.items()
    }
    return {name: quantiles.get(name, [None] * len(probabilities)) for name in columns}


def find_quantile_neighbours(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[QuantileNeighbours]]:
    """Find the values on either side of each quantile, for each column with non-missing values.

    Uses histogram-based selection instead of sorting. The first scan builds a coarse histogram
    of every column. Only bins containing a target position and more than one distinct value are
    refined, by a factor of `_SPLITS_PER_BIN` per scan. Input rows are never shuffled, and the
    number of bins is bounded independently of the row count.
    """
    _validate_probabilities(probabilities)
    root_bins = [_Bin(name, -math.inf, math.inf, range(0)) for name in columns]
    values = [nullify_non_finite(df, name) for name in columns]
    bins = _split_bins(
        root_bins, unpivot_numeric(df, values), value_slice(col("value"))
    )
    sizes = {bin_.column: bin_.positions.stop for bin_ in bins}
    targets = {
        name: [p * (size - 1) for p in probabilities] for name, size in sizes.items()
    }
    value_at = _find_neighbour_values(df, bins, targets)
    return {
        name: [
            QuantileNeighbours(
                value_at[name, math.floor(pos)], value_at[name, math.ceil(pos)], pos % 1
            )
            for pos in positions
        ]
        for name, positions in targets.items()
    }


def grouped_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's non-missing count `n` and one quantile column per named probability.

    Scales to any number and size of groups; groups with no values are omitted. `weight` is an
    optional column of frequency weights. Decimal and integer inputs produce decimal quantiles,
    so they can be compared exactly.
    """
    _validate_probabilities(list(probabilities.values()))
    group_cols = [named(name) for name in by]
    counts = (
        df.withColumn("_value", nullify_non_finite(df, column))
        .filter(col("_value").isNotNull())
        .groupBy(*group_cols, "_value")
        .agg((count("*") if weight is None else F.sum(named(weight))).alias("_n"))
    )
    return (
        with_running_totals(counts, by, "_value", "_n")
        .groupBy(*group_cols)
        .agg(
            F.max("group_weight").alias("n"),
            *[
                _interpolate_quantile(p).alias(name)
                for name, p in probabilities.items()
            ],
        )
    )


def _validate_probabilities(probabilities: Sequence[float]) -> None:
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"Probabilities must lie between 0 and 1: {probabilities}")


def _find_neighbour_values(
    df: DataFrame, bins: Sequence[_Bin], targets: Mapping[str, Sequence[float]]
) -> dict[tuple[str, int], float]:
    """Refine bins until the values at the floor and ceiling of each target position are known."""
    required_positions = {
        name: {
            round_fn(target)
            for target in positions
            for round_fn in (math.floor, math.ceil)
        }
        for name, positions in targets.items()
    }
    value_at = {}
    while True:
        bins_to_split = []
        for bin_ in bins:
            positions_in_bin = [
                pos for pos in required_positions[bin_.column] if pos in bin_.positions
            ]
            if bin_.low == bin_.high:
                value_at.update(
                    {(bin_.column, pos): bin_.low for pos in positions_in_bin}
                )
            elif positions_in_bin:
                bins_to_split.append(bin_)
        if not bins_to_split:
            return value_at
        bins = _split_bins_evenly(df, bins_to_split)


def _split_bins(
    parents: Sequence[_Bin], unpivoted_df: DataFrame, child_index: Column
) -> list[_Bin]:
    """Split each parent into ascending bins. `column_no` is each value's index into `parents`."""
    histogram = unpivoted_df.groupBy("column_no", child_index).agg(
        F.min("value"), F.max("value"), count("*")
    )
    offsets = defaultdict(int)
    bins = []
    for parent_index, _, low, high, size in sorted(histogram.collect()):
        start = parents[parent_index].positions.start + offsets[parent_index]
        bins.append(
            _Bin(parents[parent_index].column, low, high, range(start, start + size))
        )
        offsets[parent_index] += size
    return bins


def _split_bins_evenly(df: DataFrame, parents: Sequence[_Bin]) -> list[_Bin]:
    values = []
    for parent in parents:
        value = named(parent.column).cast("double")
        values.append(when(value.between(parent.low, parent.high), value))
    low = lit([parent.low for parent in parents])[col("column_no")]
    width = lit([parent.high - parent.low for parent in parents])[col("column_no")]
    child_index = floor((col("value") - low) / width * _SPLITS_PER_BIN)
    return _split_bins(parents, unpivot_numeric(df, values), child_index)


def _interpolate_quantile(probability: float) -> Column:
    """Build an aggregate that computes a quantile from distinct values and their running totals."""
    position = (col("group_weight") - 1) * float(probability)
    lower, upper = (
        F.max(when(col("weight_before") <= round_fn(position), col("_value")))
        for round_fn in (floor, ceil)
    )
    # The fraction has the same scale as the probability. Cast to decimal to keep money exact.
    scale = -Decimal(str(probability)).as_tuple().exponent
    fraction = (F.max(position) % 1).cast(DecimalType(scale + 1, scale))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
