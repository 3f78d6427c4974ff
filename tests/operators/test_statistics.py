"""Unit tests for profiling, outliers, correlations, crosstabs, chi-square and distributions."""

import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.operators import crosstabs, distributions, outliers, profiling
from tallyhouse.operators.correlation import correlation_matrix, target_correlations
from tallyhouse.operators.independence import chi_square
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, rows, session_settings


def numbers(spark, *values):
    return create_literal_table(spark, [(value,) for value in values], "x double")


def test_numeric_summary_skips_missing_values(spark):
    summary_df = profiling.describe_numeric(numbers(spark, 1.0, math.nan, None))
    assert_rows_equal(summary_df, [("x", 1, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0)])


def test_categorical_summary_breaks_ties_by_code_point_and_keeps_all_null_columns(
    spark,
):
    df = create_literal_table(
        spark, [("b", None), ("B", None), ("", None)] * 2, "a string, none string"
    )
    expected = [("a", 6, 3, "", 2), ("none", 0, 0, None, None)]
    assert_rows_equal(profiling.describe_categorical(df), expected)


def test_value_counts_are_sorted_by_descending_frequency(spark):
    df = create_literal_table(
        spark, [("x", "q")] + [("y", None)] * 3, "b string, a string"
    )
    expected = [("a", "q", 1, 100.0), ("b", "y", 3, 75.0), ("b", "x", 1, 25.0)]
    assert rows(profiling.value_counts(df)) == expected


def test_level_at_exactly_one_percent_is_not_rare(spark):
    df = spark.range(200).selectExpr(
        "CASE WHEN id < 2 THEN 1 WHEN id = 2 THEN 2 ELSE 3 END AS x"
    )
    assert_rows_equal(profiling.find_rare_categories(df, ["x"]), [("x", "2", 1, 0.5)])


def test_profiling_handles_special_column_names(spark):
    df = create_literal_table(
        spark, [(1.0, "a"), (None, None)], "`fare.paid` double, `n` string"
    )
    assert_rows_equal(
        profiling.missing_patterns(df), [("", 0, 1, 50.0), ("fare.paid,n", 2, 1, 50.0)]
    )
    assert profiling.describe_numeric(df).first().column_name == "fare.paid"
    assert_rows_equal(profiling.value_counts(df), [("n", "a", 1, 100.0)])


def test_approx_profile_counts_empty_string_as_a_value(spark):
    df = create_literal_table(
        spark, [("", 0.0), ("a", -0.0), (None, math.nan)], "t string, x double"
    )
    expected = [("t", 2, 2, None, None, None), ("x", 2, 1, 0.0, 0.0, 0.0)]
    assert_rows_equal(profiling.approx_profile(df), expected)


def test_box_stats_and_iqr_outliers(spark):
    df = numbers(spark, 1.0, 2.0, 3.0, 10.0, None)
    assert_rows_equal(
        outliers.box_stats(df, ["x"]), [("x", 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1)]
    )
    assert_rows_equal(
        outliers.outlier_summary(df, ["x"]), [("x", -2.75, 9.25, 1, 20.0)]
    )
    assert_rows_equal(
        outliers.find_iqr_outliers(df, ["x"]), [("x", "high", 10.0, 10.0)]
    )


@pytest.mark.parametrize(("highest", "n_high"), [("0.70", 0), ("0.71", 1)])
def test_price_exactly_on_iqr_fence_is_not_an_outlier(spark, highest, n_high):
    records = [
        (None, Decimal(price), 1) for price in ("0.10", "0.20", "0.30", "0.40", highest)
    ]
    df = create_literal_table(
        spark, records, "key string, price decimal(18,2), w bigint"
    )
    actual = outliers.count_outliers_by_group(df, "price", ["key"], "w")
    assert_rows_equal(actual, [(None, 5, 0.2, 0.3, 0.4, 0, n_high)])


def test_range_bounds_are_inclusive_and_infinity_is_flagged(spark):
    df = numbers(spark, 0.0, 10.0, -0.5, math.inf, math.nan, None)
    expected = [("x", "low", -0.5, -0.5), ("x", "high", math.inf, math.inf)]
    assert_rows_equal(outliers.validate_ranges(df, {"x": (0, 10)}), expected)


CELLS = st.none() | st.integers(-5, 5).map(float)


@given(st.lists(st.tuples(CELLS, CELLS, CELLS), max_size=40))
def test_correlations_match_pandas(spark, records):
    pdf = pd.DataFrame(records, columns=["a", "b", "c"], dtype=float)
    expected = pdf.corr()
    df = create_literal_table(spark, records, "a double, b double, c double")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = rows(correlation_matrix(df.repartition(3), df.columns))
    assert len(actual) == 9
    for a, b, n, r in actual:
        assert n == (pdf[a].notna() & pdf[b].notna()).sum()
        assert r == (
            None
            if math.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=1e-12)
        )


def test_correlation_is_null_for_column_constant_over_pairwise_complete_rows(spark):
    records = [
        (0.1, 1.0),
        (0.1, 2.0),
        (0.1, 4.0),
        (7.3, None),
        (9.1, math.inf),
        (8.7, math.nan),
    ]
    df = create_literal_table(spark, records, "x double, y double").coalesce(1)
    assert rows(target_correlations(df, ["x", "y"], "y")) == [
        ("y", 3, 1.0),
        ("x", 3, None),
    ]


def test_correlation_is_numerically_stable_with_large_offset(spark):
    base_values = np.random.default_rng(0).integers(0, 10, (500, 2)).cumsum(axis=1)
    df = create_literal_table(
        spark, list(map(tuple, (base_values + 1e9).tolist())), "x double, y double"
    )
    actual = target_correlations(df, ["x"], "y").first().r
    assert actual == pytest.approx(np.corrcoef(base_values.T)[0, 1], rel=1e-8)


def test_crosstabs_fill_empty_cells_and_skip_null_categories(spark):
    records = [("f", 1)] * 15 + [("f", 0), ("m", 0), (None, 1), ("x", None)]
    df = create_literal_table(spark, records, "sex string, outcome int")
    assert_rows_equal(
        crosstabs.crosstab(df, ["sex"], "outcome"), [("f", 1, 15), ("m", 1, 0)]
    )
    percentages_df = crosstabs.crosstab_percent(df, ["sex"], "outcome")
    assert_rows_equal(percentages_df, [("f", 6.2, 93.8), ("m", 100.0, 0.0)])


def test_rows_with_null_category_count_toward_group_total(spark):
    df = create_literal_table(
        spark, [("f", 1), ("f", None), (None, 1)], "sex string, outcome int"
    )
    assert_rows_equal(
        crosstabs.share_within_group(df, ["sex"], "outcome"), [("f", 1, 1, 50.0)]
    )


@pytest.mark.parametrize(
    ("table", "dof", "statistic", "p_value"),
    [
        ([[10, 20], [30, 40]], 1, 0.446429, 0.504036),
        ([[10, 0], [0, 10]], 1, 16.2, math.erfc(math.sqrt(8.1))),
        ([[5, 5], [5, 6]], 1, 0, 1),
        ([[10, 0], [0, 10], [5, 5]], 2, 20, math.exp(-10)),
        ([[3, 4]], 0, 0, 1),
        ([], 0, 0, 1),
    ],
)
def test_chi_square(spark, table, dof, statistic, p_value):
    cells = [(i, j, n) for i, row in enumerate(table) for j, n in enumerate(row) if n]
    df = create_literal_table(spark, cells, "level int, outcome int, n int")
    actual = chi_square(df, ["level"], "outcome", weight="n").first()
    assert (actual.n, actual.dof) == (sum(map(sum, table)), dof)
    assert (actual.statistic, actual.p_value) == pytest.approx(
        (statistic, p_value), rel=1e-5
    )
    assert actual.significant == (p_value < 0.05)


def test_histogram_last_bin_includes_maximum(spark):
    actual = distributions.histogram(numbers(spark, 0.0, 1.0, 6.0, None), ["x"], bins=3)
    assert_rows_equal(
        actual, [("x", 0, 0.0, 2.0, 2), ("x", 1, 2.0, 4.0, 0), ("x", 2, 4.0, 6.0, 1)]
    )


def test_histogram_uses_one_bin_for_constant_column_and_skips_all_null_column(spark):
    df = create_literal_table(spark, [(3, None), (3, None)], "same int, empty double")
    assert_rows_equal(
        distributions.histogram(df, df.columns), [("same", 0, 3.0, 3.0, 2)]
    )


def test_log_histogram_counts_zero_in_separate_bin(spark):
    df = create_literal_table(
        spark, [(1, fare) for fare in (0, 1, 5, 100, None)], "hue int, fare double"
    )
    actual = distributions.log_histogram(df, "fare", "hue", [1], bins=2)
    assert_rows_equal(
        actual, [(1, -1, None, None, 1), (1, 0, 1.0, 10.0, 2), (1, 1, 10.0, 100.0, 1)]
    )


def test_density_matches_reference_kde_and_skips_constant_groups(spark):
    ages = np.array([1.0, 2.0, 2.0, 7.0])
    records = [("a", age) for age in ages.tolist()] + [("b", 5.0), ("b", 5.0)]
    df = create_literal_table(spark, records, "key string, age double")
    bandwidth = ages.std(ddof=1) * len(ages) ** -0.2
    grid = np.linspace(ages.min() - 2 * bandwidth, ages.max() + 2 * bandwidth, 5)
    kernels = np.exp(-0.5 * ((grid[:, None] - ages) / bandwidth) ** 2) / (
        bandwidth * math.tau**0.5
    )
    curve = zip(grid.tolist(), kernels.mean(axis=1).tolist())
    expected = [("a", i, *point) for i, point in enumerate(curve)]
    assert_rows_equal(
        distributions.estimate_grouped_density(df, "age", ["key"], points=5), expected
    )
