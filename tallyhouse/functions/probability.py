"""Probability densities and tail probabilities."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, java_method, lit, when

# Values below this are close to underflow, where doubles lose precision.
UNDERFLOW_THRESHOLD = 1e-300


def flush_to_zero(value: Column) -> Column:
    """Replace a probability or density below `UNDERFLOW_THRESHOLD` with zero."""
    return when(value < UNDERFLOW_THRESHOLD, 0.0).otherwise(value)


def normal_density(x: Column, mean: Column, stddev: Column) -> Column:
    """Evaluate the normal probability density function at `x`."""
    z_score = (x - mean) / stddev
    return exp(-0.5 * z_score * z_score) / (stddev * math.sqrt(2 * math.pi))


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-square upper-tail probability of `statistic`, or 1 if `dof` is zero.

    Uses the regularised upper incomplete gamma function from Commons Math, bundled with Spark.
    """
    p_value = java_method(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        dof / 2.0,
        statistic / 2.0,
    )
    return when(dof > 0, flush_to_zero(p_value.cast("double"))).otherwise(1.0)
