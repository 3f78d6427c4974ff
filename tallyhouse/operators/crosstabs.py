"""Counts and rates by category. Rows with a missing grouping key are excluded."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_count,
    col,
    count,
    count_if,
    grouping_id,
    lit,
    try_divide,
)

from tallyhouse.functions.numbers import band, rounded_percent
from tallyhouse.functions.values import named
from tallyhouse.operators.cleaning import drop_missing
from tallyhouse.operators.encoding import make_level_column_names, get_sorted_levels


def two_way_counts(df: DataFrame, by: Sequence[str], hue: str) -> DataFrame:
    """Return the row count `n` for each observed combination of `by` and `hue`."""
    return _count_cells(drop_missing(df, [*by, hue]), [*by, hue])


def share_within_group(df: DataFrame, by: Sequence[str], hue: str) -> DataFrame:
    """Return `two_way_counts` plus `pct`, each cell's percentage of its group, to one decimal.

    Rows with a missing `hue` are omitted from the output but count toward the group total.
    """
    counts = _count_cells(drop_missing(df, by), [*by, hue])
    group_size = F.sum("n").over(Window.partitionBy(*map(named, by)))
    return drop_missing(
        counts.withColumn("pct", rounded_percent(col("n"), group_size)), [hue]
    )


def target_rate(df: DataFrame, by: Sequence[str], target: str) -> DataFrame:
    """Compute the positive rate of a binary target per group, ignoring values other than 0 and 1.

    Returns `n`, `n_positive`, the unrounded `rate` from 0 to 1, and `rate_pct` to one decimal.
    """
    n = count("*")
    n_positive = count_if(named(target) == 1)
    return (
        drop_missing(df, by)
        .filter(named(target).isin(0, 1))
        .groupBy(*map(named, by))
        .agg(
            n.alias("n"),
            n_positive.alias("n_positive"),
            try_divide(n_positive, n).alias("rate"),
            rounded_percent(n_positive, n).alias("rate_pct"),
        )
    )


def target_rate_by_band(
    df: DataFrame, value: Column, upper_edges: Mapping[str, float], target: str
) -> DataFrame:
    """Bin `value` and compute `target_rate` per `band`. Upper edges are inclusive."""
    banded_df = df.select(band(value, upper_edges).alias("band"), named(target))
    return target_rate(banded_df, ["band"], target)


def crosstab(
    df: DataFrame, rows: Sequence[str], column: str, levels: Sequence | None = None
) -> DataFrame:
    """Build a contingency table with one count column per level of `column`; empty cells are 0.

    If omitted, `levels` is inferred from the data, subject to the default limit of
    `get_sorted_levels`. `make_level_column_names` keeps levels like `S` and `s` from colliding.
    """
    if levels is None:
        levels = get_sorted_levels(df, column)
    names = make_level_column_names(levels, taken=rows)
    counts = [
        count_if(named(column) == level).alias(name)
        for level, name in zip(levels, names)
    ]
    valid_df = drop_missing(df, rows).filter(named(column).isin(list(levels)))
    group_cols = [*map(named, rows)]
    return (
        valid_df.groupBy(*group_cols).agg(*counts)
        if counts
        else valid_df.select(*group_cols)
    )


def crosstab_percent(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    levels: Sequence | None = None,
    of: Literal["row", "column", "table"] = "row",
) -> DataFrame:
    """Build a `crosstab` of percentages `of` the row, column or table total, to one decimal."""
    normalizers = {
        "row": row_percentages,
        "column": column_percentages,
        "table": table_percentages,
    }
    return normalizers[of](crosstab(df, rows, column, levels), rows)


def row_percentages(table: DataFrame, rows: Sequence[str]) -> DataFrame:
    """Convert `crosstab` counts to percentages of the row total."""
    count_cols = table.columns[len(rows) :]
    return _to_percentages(
        table, count_cols, array_repeat(_row_total(count_cols), len(count_cols))
    )


def column_percentages(table: DataFrame, rows: Sequence[str]) -> DataFrame:
    """Convert `crosstab` counts to percentages of the column total, or null if that total is 0."""
    count_cols = table.columns[len(rows) :]
    totals = table.agg(array(*[F.sum(named(name)) for name in count_cols]))
    return _to_percentages(table, count_cols, totals.scalar())


def table_percentages(table: DataFrame, rows: Sequence[str]) -> DataFrame:
    """Convert `crosstab` counts to percentages of the grand total."""
    count_cols = table.columns[len(rows) :]
    totals = table.agg(array_repeat(F.sum(_row_total(count_cols)), len(count_cols)))
    return _to_percentages(table, count_cols, totals.scalar())


def with_margins(table: DataFrame, rows: Sequence[str]) -> DataFrame:
    """Add a `total` column, subtotal rows and a grand total row to a `crosstab` result.

    In the added rows, the last `n_summed` columns of `rows` are rolled up and null. If `total` or
    `n_summed` already exists, `make_level_column_names` suffixes the new column's name. An empty
    table stays empty.
    """
    count_cols = table.columns[len(rows) :]
    total_col, n_summed_col = make_level_column_names(
        ["total", "n_summed"], taken=table.columns
    )
    return table.rollup(*map(named, rows)).agg(
        *[F.sum(named(name)).alias(name) for name in count_cols],
        F.sum(_row_total(count_cols)).alias(total_col),
        bit_count(grouping_id()).alias(n_summed_col),
    )


def _row_total(count_cols: Sequence[str]) -> Column:
    """Sum the columns pairwise so the expression tree stays shallow even with 1,000 levels."""
    if len(count_cols) <= 1:
        return named(count_cols[0]) if count_cols else lit(0)
    middle = len(count_cols) // 2
    return _row_total(count_cols[:middle]) + _row_total(count_cols[middle:])


def _to_percentages(
    table: DataFrame, count_cols: Sequence[str], denominators: Column
) -> DataFrame:
    """Convert counts to percentages, given an array with one denominator per count column.

    The array is added as a temporary column so that it is planned only once.
    """
    [temp_col] = make_level_column_names(["wholes"], taken=table.columns)
    pct_cols = {
        name: rounded_percent(named(name), named(temp_col)[i])
        for i, name in enumerate(count_cols)
    }
    return (
        table.withColumn(temp_col, denominators).withColumns(pct_cols).drop(temp_col)
        if count_cols
        else table
    )


def _count_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*map(named, columns)).agg(count("*").alias("n"))
