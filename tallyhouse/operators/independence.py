"""Pearson's chi-square test of independence, for several factors in one pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide, when

from tallyhouse.functions.probability import chi_square_tail
from tallyhouse.functions.values import named, nullify_non_finite
from tallyhouse.operators.columns import unpivot_categorical, add_missing_rows

SIGNIFICANCE_LEVEL = 0.05


def chi_square(
    df: DataFrame,
    factors: Sequence[str],
    target: str,
    weight: str | None = None,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Test each factor for independence from `target`, using rows where neither is missing.

    Returns one row per `factor`: `n`, `dof`, `statistic`, `p_value` and `significant`. Yates's
    continuity correction is applied to 2x2 tables; zero degrees of freedom gives a p-value of 1.
    `weight` is an optional column of frequency weights.
    """
    observations = df.withColumns(
        {
            "_outcome": nullify_non_finite(df, target),
            "_weight": lit(1) if weight is None else named(weight),
        }
    ).filter(col("_outcome").isNotNull())
    cell_counts = (
        unpivot_categorical(observations, factors, keep=["_outcome", "_weight"])
        .groupBy("factor", "level", col("_outcome").alias("outcome"))
        .agg(F.sum("_weight").alias("observed"))
    )
    return (
        add_missing_rows(_compute_test_statistics(cell_counts), "factor", factors)
        .fillna(0)
        .withColumn("p_value", chi_square_tail(col("statistic"), col("dof")))
        .withColumn("significant", col("p_value") < alpha)
    )


def _compute_test_statistics(cell_counts: DataFrame) -> DataFrame:
    """Compute each factor's sample size, degrees of freedom and chi-square statistic.

    An empty cell contributes its expected count, so it does not need to be materialized.
    """
    factor_window = Window.partitionBy("factor")
    outcome_totals = (
        cell_counts.groupBy("factor", "outcome")
        .agg(F.sum("observed").alias("outcome_total"))
        .withColumns(
            {
                "n": F.sum("outcome_total").over(factor_window),
                "width": count("*").over(factor_window),
            }
        )
    )
    level_sum = (
        F.sum("observed").over(Window.partitionBy("factor", "level")).cast("double")
    )
    with_margins = cell_counts.join(outcome_totals, ["factor", "outcome"]).withColumn(
        "level_total", level_sum
    )

    n = col("n")
    level_total = col("level_total")
    outcome_total = col("outcome_total")
    expected = level_total * outcome_total / n
    abs_residual = F.abs(col("observed") - expected)
    empty_cell_terms = level_total * (n - F.sum(outcome_total)) / n
    # All cells of a 2x2 table have the same absolute residual, so any one gives the statistic.
    yates_statistic = try_divide(
        greatest(abs_residual - 0.5, lit(0.0)) ** 2,
        expected * ((n - level_total) / n) * ((n - outcome_total) / n),
    )
    level_terms = with_margins.groupBy(
        "factor", "level", "n", "width", "level_total"
    ).agg(
        (F.sum(abs_residual**2 / expected) + empty_cell_terms).alias("terms"),
        F.max(yates_statistic).alias("corrected"),
    )
    dof = (count("*") - 1) * (F.max("width") - 1)
    statistic = (
        when(dof == 1, F.max("corrected")).when(dof > 1, F.sum("terms")).otherwise(0.0)
    )
    return level_terms.groupBy("factor").agg(
        F.max("n").alias("n"), dof.alias("dof"), statistic.alias("statistic")
    )
