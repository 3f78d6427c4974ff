"""Pearson correlations over pairwise-complete observations.

`pyspark.ml.stat.Correlation` does not support pairwise deletion of missing values, and one `corr`
aggregate per pair fails on constant columns and grows too wide for codegen. Instead, each task
computes partial moments per pair using matrix products, and Spark merges the moments.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    signum,
    sqrt,
    try_divide,
    when,
)

from tallyhouse.functions.values import named, nullify_non_finite
from tallyhouse.operators.columns import aggregate_per_column
from tallyhouse.sources.tables import create_literal_table

_MOMENTS_SCHEMA = (
    "pair_no bigint, n double, mean_a double, mean_b double, squares_a double, squares_b double, "
    "products double, min_a double, min_b double, max_a double, max_b double"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n` and `r` for every ordered pair (`column_a`, `column_b`), including the diagonal.

    `r` is null where fewer than two rows have both values, or either is constant on those rows.
    """
    return _correlate(df, columns, list(product(columns, repeat=2)))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows of `correlation_matrix` where `column_a` sorts before `column_b`."""
    return _correlate(df, columns, list(combinations(sorted(columns), 2)))


def target_correlations(
    df: DataFrame, columns: Sequence[str], target: str
) -> DataFrame:
    """Return each column's `n` and `r` against `target`, sorted by ascending `r` with nulls last.

    With only one pair per column, the built-in aggregates are sufficient.
    """

    def build_aggs(name: str) -> list[Column]:
        pair = [
            nullify_non_finite(df, column).cast("double") for column in (name, target)
        ]
        denominator = sqrt(regr_sxx(*pair)) * sqrt(regr_syy(*pair))
        r = try_divide(regr_sxy(*pair), denominator)
        # Correct rounding error: clamp to [-1, 1] and make the target's self-correlation exactly 1.
        clamped = when((F.abs(r) > 1) | lit(name == target), signum(r)).otherwise(r)
        return [regr_count(*pair).alias("n"), clamped.alias("r")]

    correlations = aggregate_per_column(df, columns, build_aggs)
    return correlations.orderBy(asc_nulls_last("r"), "column_name")


def _correlate(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    n_cols = len(columns)
    numeric_df = df.select(*[named(name).cast("double") for name in columns])
    correlations = _merge_moments(
        numeric_df.mapInArrow(_make_partition_moments_fn(n_cols), _MOMENTS_SCHEMA),
        n_cols,
    )
    # (a, b) and (b, a) look up the same moments, so the matrix is exactly symmetric.
    pair_indices = {pair: sorted(map(columns.index, pair)) for pair in pairs}
    pair_rows = [(*pair, a * n_cols + b) for pair, (a, b) in pair_indices.items()]
    return (
        create_literal_table(
            df.sparkSession,
            pair_rows,
            "column_a string, column_b string, pair_no bigint",
        )
        .join(broadcast(correlations), "pair_no", "left")
        .select("column_a", "column_b", coalesce("n", lit(0)).alias("n"), "r")
    )


def _make_partition_moments_fn(
    n_cols: int,
) -> Callable[[Iterator], Iterator[pa.RecordBatch]]:
    """Build the `mapInArrow` function that computes per-partition moments.

    Matrix entry [a, b] holds a statistic of column a over the rows where column b is not missing.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares, products = np.zeros((4, n_cols, n_cols))
        minima, maxima = np.full((2, n_cols, n_cols), np.nan)
        # Shift each column by a typical value to avoid catastrophic cancellation on large values.
        shift = np.full(n_cols, np.nan)
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_finite = np.isfinite(values)
            values[~is_finite] = np.nan
            for b in np.flatnonzero(is_finite.any(axis=1)):
                paired_values = values.compress(is_finite[b], axis=1)
                minima[:, b] = np.fmin(
                    minima[:, b], np.fmin.reduce(paired_values, axis=1)
                )
                maxima[:, b] = np.fmax(
                    maxima[:, b], np.fmax.reduce(paired_values, axis=1)
                )
                if np.isnan(shift[b]):
                    shift[b] = np.median(paired_values[b])
            deviations = np.where(is_finite, values - shift[:, None], 0.0)
            mask = is_finite.astype(float)
            n += mask @ mask.T
            sums += deviations @ mask.T
            squares += (deviations * deviations) @ mask.T
            products += deviations @ deviations.T

        a, b = np.nonzero(np.triu(n))
        shifted_means = sums / np.maximum(n, 1)
        means = shift[:, None] + shifted_means
        centered_squares = squares - sums * shifted_means
        yield pa.record_batch(
            {
                "pair_no": a * n_cols + b,
                "n": n[a, b],
                "mean_a": means[a, b],
                "mean_b": means[b, a],
                "squares_a": centered_squares[a, b],
                "squares_b": centered_squares[b, a],
                "products": products[a, b] - sums[a, b] * shifted_means[b, a],
                "min_a": minima[a, b],
                "min_b": minima[b, a],
                "max_a": maxima[a, b],
                "max_b": maxima[b, a],
            }
        )

    return compute_moments


def _merge_moments(moments: DataFrame, n_cols: int) -> DataFrame:
    """Compute `n` and `r` per pair by combining within- and between-partition moments.

    Each partition contributes at most one row per pair.
    """
    window = Window.partitionBy("pair_no")
    n = col("n")

    def center_mean(mean: str) -> Column:
        return col(mean) - F.sum(n * col(mean)).over(window) / F.sum(n).over(window)

    def combine(moment: str, left_offset: str, right_offset: str) -> Column:
        return F.sum(col(moment) + n * col(left_offset) * col(right_offset))

    sum_sq_a = combine("squares_a", "off_a", "off_a")
    sum_sq_b = combine("squares_b", "off_b", "off_b")
    r = try_divide(
        combine("products", "off_a", "off_b"), sqrt(sum_sq_a) * sqrt(sum_sq_b)
    )
    is_constant = (F.min("min_a") == F.max("max_a")) | (
        F.min("min_b") == F.max("max_b")
    )
    on_diagonal = col("pair_no") % (n_cols + 1) == 0
    clamped = (
        when(is_constant, None).when(on_diagonal | (r > 1), 1.0).when(r < -1, -1.0)
    )
    return (
        moments.withColumns(
            {"off_a": center_mean("mean_a"), "off_b": center_mean("mean_b")}
        )
        .groupBy("pair_no")
        .agg(F.sum(n).cast("bigint").alias("n"), clamped.otherwise(r).alias("r"))
    )
