"""Tests that compare quantile grids and partial dependence with brute-force results."""

import math

import pytest
from pyspark.sql.functions import avg, count, lit

from tallyhouse.learning.response import compute_partial_dependence, build_quantile_grid
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, rows


def test_grid_contains_evenly_spaced_quantiles(spark):
    tied_values = [n * n % 7 for n in range(40)]
    columns = {
        "spread": range(137),
        "tied": tied_values,
        "few": [5, -1, 2],
        "absent": [],
    }
    padded = [[*values, *[None] * (137 - len(values))] for values in columns.values()]
    df = create_literal_table(
        spark, list(zip(*padded)), ", ".join(f"{name} int" for name in columns)
    )
    expected = {
        (
            name,
            float(sorted(values)[max(1, math.ceil(k * len(values) / 20)) - 1]),
            len(values),
        )
        for name, values in columns.items()
        for k in range(21)
        if values
    }
    assert_rows_equal(build_quantile_grid(df, list(columns)), list(expected))


def test_partial_dependence_equals_mean_score_with_feature_fixed(
    applications, small_model
):
    df = applications.union(applications.filter("application_id % 3 = 0"))
    features = ["external_risk_estimate", "max_delq_ever"]
    points = rows(compute_partial_dependence(small_model, df, features, steps=2))
    assert len({round(mean_prob, 6) for *_, mean_prob in points}) > 2
    for feature, value, n, mean_prob in points:
        scored_df = small_model.with_probability(
            df.withColumn(feature, lit(value)), "p"
        )
        assert (n, mean_prob) == pytest.approx(
            scored_df.agg(count("*"), avg("p")).first()
        )
