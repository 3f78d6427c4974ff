"""Tests for exact quantiles against NumPy."""

import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.operators.quantiles import (
    QUARTILES,
    column_quantiles,
    grouped_quantiles,
)
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.75, 1]
NUMBERS = st.floats(-1e12, 1e12) | st.sampled_from([0.0, 1.0, 1.0000001])


def test_quartiles_are_interpolated_over_finite_values(spark):
    values = [1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf]
    df = create_literal_table(
        spark, [(value, None) for value in values], "x double, empty int"
    )
    actual = column_quantiles(df, ["x", "empty"], [0.25, 0.5, 0.75])
    assert actual == {"x": [1.75, 2.5, 4.75], "empty": [None, None, None]}


@given(st.lists(NUMBERS, min_size=1, max_size=60))
def test_column_quantiles_match_numpy(spark, values):
    df = create_literal_table(spark, [(value,) for value in values], "x double")
    expected = np.quantile(values, PROBABILITIES)
    assert column_quantiles(df, ["x"], PROBABILITIES)["x"] == pytest.approx(
        expected, rel=1e-9
    )


def test_median_is_exact_for_tightly_clustered_values(spark):
    clustered_values = 1e9 + np.random.default_rng(1).random(1999) * 1e-3
    values = [1e9 - 1e5, *clustered_values.tolist(), 1e9 + 1e5]
    df = create_literal_table(
        spark, [(value, -value) for value in values], "x double, y double"
    )
    median = float(np.median(values))
    assert column_quantiles(df, ["x", "y"], [0.5]) == {"x": [median], "y": [-median]}


def test_rejects_out_of_range_probabilities(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        column_quantiles(spark.range(3), ["id"], [50])


@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | NUMBERS), max_size=60
    )
)
def test_grouped_quantiles_match_numpy(spark, records):
    groups = {
        key: [x for k, x in records if k == key and x is not None] for key, _ in records
    }
    expected = [
        (key, len(values), *np.quantile(values, [0.25, 0.5, 0.75]).tolist())
        for key, values in groups.items()
        if values
    ]
    df = create_literal_table(spark, records, "key string, x double")
    assert_rows_equal(grouped_quantiles(df, "x", ["key"], QUARTILES), expected)


def test_weighted_quantiles_preserve_decimal_precision(spark):
    large_value = Decimal("9999999999999999.01")
    df = create_literal_table(
        spark,
        [(large_value, 3), (large_value + Decimal("0.01"), 1)],
        "x decimal(18,2), w bigint",
    )
    actual = grouped_quantiles(df, "x", [], QUARTILES, weight="w")
    assert_rows_equal(
        actual, [(4, large_value, large_value, large_value + Decimal("0.0025"))]
    )
