"""Partial dependence of a model's mean prediction on individual features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)

from tallyhouse.functions.values import named, nullify_non_finite
from tallyhouse.learning.model import Model
from tallyhouse.operators.columns import column_name_at, unpivot_numeric
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.session import get_shuffle_partitions

GRID_STEPS = 20


def build_quantile_grid(
    df: DataFrame, factors: Sequence[str], steps: int = GRID_STEPS
) -> DataFrame:
    """Return each distinct quantile `value` per `factor`, with its count `n` of finite values.

    Quantile k, from 0 to `steps`, is the value at ascending rank max(1, ceil(k * n / steps)).
    Grid points are therefore observed values, and are densest where the data is.
    """
    unpivoted_df = unpivot_numeric(
        df, [nullify_non_finite(df, name) for name in factors]
    )
    counts_df = unpivoted_df.groupBy("column_no", "value").count()
    n_before = col("weight_before")
    n = col("group_weight")
    rank_bounds = n_before, n_before + col("count")
    start_step, end_step = (
        call_function("div", rank * steps, n) for rank in rank_bounds
    )
    return (
        with_running_totals(counts_df, ["column_no"], "value", "count")
        .filter((n_before == 0) | (start_step < end_step))
        .select(column_name_at(factors).alias("factor"), "value", n.alias("n"))
    )


def compute_partial_dependence(
    model: Model, df: DataFrame, factors: Sequence[str], steps: int = GRID_STEPS
) -> DataFrame:
    """Compute the `mean_prob` of class 1 over all `n` rows with one `factor` set to a grid `value`.

    Rows with identical features are deduplicated and weighted by count. Each task scores its rows
    at every point from `build_quantile_grid` and emits one partial aggregate per point.
    """
    features = model.preparation.features
    grid = [
        struct(lit(point.factor), lit(point.value))
        for point in build_quantile_grid(df, factors, steps).collect()
    ]
    points = array(*grid).cast("array<struct<factor: string, value: double>>")
    exploded_df = (
        df.groupBy(*map(named, features))
        .agg(count("*").alias("_n"))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .withColumn("_point", explode(points))
    )
    point, n = col("_point"), col("_n")
    overrides = {
        name: when(point.factor == name, point.value).otherwise(named(name))
        for name in factors
    }
    return (
        model.with_probability(exploded_df.withColumns(overrides), "_chance")
        .groupBy(point.factor.alias("factor"), point.value.alias("value"))
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * col("_chance")) / F.sum(n)).alias("mean_prob"),
        )
    )
