"""Data profiling across all columns: types, missing values, summary statistics and frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    broadcast,
    col,
    count,
    desc,
    hll_sketch_estimate,
    lit,
    size,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.values import double, nullify_non_finite
from tallyhouse.operators.columns import (
    aggregate_per_column,
    columns_of_type,
    unpivot_categorical,
    add_missing_rows,
)
from tallyhouse.operators.quantiles import QUARTILES, column_quantiles
from tallyhouse.operators.sketches import distinct_sketch, approx_quantiles


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-missing count."""

    def build_aggregates(name: str) -> list[Column]:
        return [
            lit(df.columns.index(name) + 1).alias("position"),
            lit(df.schema[name].dataType.simpleString()).alias("data_type"),
            count("*").alias("n_rows"),
            count(nullify_non_finite(df, name)).alias("n_present"),
        ]

    return aggregate_per_column(df, df.columns, build_aggregates)


def missing_counts(df: DataFrame) -> DataFrame:
    """Return each column's missing and non-missing counts and their proportions of all rows."""
    n_rows = col("n_rows")
    n_present = col("n_present")
    return schema_profile(df).select(
        "column_name",
        n_rows,
        (n_rows - n_present).alias("n_missing"),
        n_present,
        percent(n_rows - n_present, n_rows).alias("missing_pct"),
        try_divide(n_present, n_rows).alias("present_fraction"),
    )


def missing_patterns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count rows for each distinct combination of columns with missing values."""
    columns = df.columns if columns is None else columns
    flag_names = {name: f"_missing_{i}" for i, name in enumerate(columns)}
    patterns = df.groupBy(
        *[
            nullify_non_finite(df, name).isNull().alias(flag_names[name])
            for name in columns
        ]
    )
    missing_names = array_compact(
        array(*[when(col(flag_names[name]), name) for name in columns])
    )
    return patterns.agg(count("*").alias("n_rows")).select(
        array_join(missing_names, ",").alias("missing_columns"),
        size(missing_names).alias("n_columns"),
        "n_rows",
        percent(col("n_rows"), df.agg(count("*")).scalar()).alias("pct"),
    )


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles per numeric column."""
    columns = columns_of_type(df, NumericType) if columns is None else columns
    quartiles = column_quantiles(df, columns, list(QUARTILES.values()))

    def build_aggregates(name: str) -> list[Column]:
        value = nullify_non_finite(df, name).cast("double")
        return [
            count(value).alias("n"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("std"),
            F.min(value).alias("min_value"),
            *[
                double(q).alias(label)
                for label, q in zip(QUARTILES, quartiles[name], strict=True)
            ],
            F.max(value).alias("max_value"),
        ]

    return aggregate_per_column(df, columns, build_aggregates)


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the count, distinct count and mode (smallest value on ties) per string column."""
    columns = columns_of_type(df, StringType) if columns is None else columns
    mode = F.min(struct((-col("n")).alias("rarity"), "value"))
    summary = (
        _count_values(df, columns)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            count("*").alias("n_distinct"),
            mode["value"].alias("top_value"),
            (-mode["rarity"]).alias("top_count"),
        )
    )
    return add_missing_rows(summary, "column_name", columns).fillna(
        0, ["n", "n_distinct"]
    )


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return non-missing value counts and percentages per string column, most frequent first."""
    columns = columns_of_type(df, StringType) if columns is None else columns
    # Include the value in the sort key to avoid partition skew when many counts are equal.
    return _count_values_with_pct(df, columns).orderBy(
        "column_name", desc("n"), "value"
    )


def find_rare_categories(
    df: DataFrame, columns: Sequence[str], below_pct: float = 1.0
) -> DataFrame:
    """Return levels making up less than `below_pct` percent of a column's non-missing values."""
    levels = _count_values_with_pct(df, columns).withColumnRenamed("value", "level")
    return levels.filter(col("pct") < below_pct)


def approx_profile(df: DataFrame) -> DataFrame:
    """Compute exact counts, approximate distinct counts and approximate quartiles in one scan."""
    numeric_cols = columns_of_type(df, NumericType)

    def build_aggregates(name: str) -> list[Column]:
        value = nullify_non_finite(df, name)
        numeric_value = value.cast("double") if name in numeric_cols else double(None)
        return [
            count(value).alias("n"),
            hll_sketch_estimate(distinct_sketch(value)).alias("n_distinct"),
            *approx_quantiles(numeric_value, QUARTILES),
        ]

    return aggregate_per_column(df, df.columns, build_aggregates)


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = unpivot_categorical(df, columns).toDF("column_name", "value")
    return unpivoted_df.groupBy("column_name", "value").agg(count("*").alias("n"))


def _count_values_with_pct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = _count_values(df, columns)
    column_totals = counts.groupBy("column_name").agg(F.sum("n").alias("n_values"))
    return counts.join(broadcast(column_totals), "column_name").select(
        "column_name", "value", "n", percent(col("n"), col("n_values")).alias("pct")
    )
