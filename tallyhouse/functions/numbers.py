"""Percentages, means and binning with well-defined edge cases."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    log2,
    rint,
    signum,
    try_divide,
    when,
)

_SLICES_PER_DOUBLING = 128
# Offset large enough to make the log2 of any positive double positive.
_EXPONENT_SHIFT = 1100


def percent(part: Column, whole: Column) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is zero."""
    return try_divide(part.cast("double") * 100, whole)


def rounded_percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """Return `part` as a percentage of `whole`, rounded half to even (1/16 gives 6.2).

    Scaling first and dividing only once before rounding keeps ties exact in floating point.
    """
    scale = 10**digits
    return rint(try_divide(part.cast("double") * (100 * scale), whole)) / scale


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the integer mean truncated toward zero (-3.5 gives -3), or null if `count` is zero."""
    return when(count > 0, call_function("div", total, count))


def exceeds_mean(value: Column, total: Column, count: Column) -> Column:
    """Check whether `value` is strictly above `total / count`, without rounding the quotient."""
    return value * count.cast("decimal(19,0)") > total


def band(value: Column, upper_edges: Mapping[str, float]) -> Column:
    """Return the label of the first band whose inclusive upper edge is at least `value`.

    `upper_edges` must be in ascending order; use `math.inf` to leave the last band unbounded.
    """
    return coalesce(
        *[when(value <= edge, label) for label, edge in upper_edges.items()]
    )


def value_slice(value: Column) -> Column:
    """Map `value` to an order-preserving logarithmic bin index.

    Each power of two is divided into the same number of bins. This bounds the bin count without
    scanning the data, which makes the bins suitable for a first-pass histogram.
    """
    number = value.cast("double")
    bin_idx = rint((log2(F.abs(number)) + _EXPONENT_SHIFT) * _SLICES_PER_DOUBLING)
    return when(number == 0, 0.0).otherwise(signum(number) * bin_idx)
