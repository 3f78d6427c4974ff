"""Tests for calibration, drift and leakage checks against hand-computed results."""

import math

import numpy as np
import pytest

from tallyhouse.credit import validation
from tallyhouse.credit.applications import with_standard_split
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, make_input_df


def make_risk_estimates_df(spark, values):
    return make_input_df(
        spark, "credit_applications", [{"external_risk_estimate": x} for x in values]
    )


def test_calibration_bands_accumulate_in_descending_score_order(spark):
    records = [(1.0, 1), (0.96, 1), (0.52, 1), (0.5, 0), (0.01, 0)]
    expected = [
        (0.95, 2, 98.0, 100.0, 40.0, 0.0),
        (0.5, 2, 51.0, 50.0, 80.0, 25.0),
        (0.0, 1, 1.0, 0.0, 100.0, 40.0),
    ]
    scored = create_literal_table(spark, records, "prob_good double, label int")
    assert_rows_equal(validation.compute_calibration_by_band(scored), expected)


def test_drift_is_detected_only_for_shifted_feature(spark):
    baseline_df = make_risk_estimates_df(spark, [float(value) for value in range(100)])
    current_df = make_risk_estimates_df(spark, [95.0] * 30 + [-9.0, math.nan])
    # Ten decile bins, followed by one bin for missing values.
    baseline_dist = np.array([10] * 10 + [0]) + 0.5
    current_dist = np.array([0] * 9 + [30, 2]) + 0.5
    baseline_dist = baseline_dist / baseline_dist.sum()
    current_dist = current_dist / current_dist.sum()
    psi = ((current_dist - baseline_dist) * np.log(current_dist / baseline_dist)).sum()

    shifted, *others = validation.compute_feature_drift(
        baseline_df, current_df
    ).collect()
    assert tuple(shifted) == (
        "external_risk_estimate",
        100,
        32,
        pytest.approx(psi),
        True,
    )
    assert len(others) == 22 and {(row.psi, row.has_shifted) for row in others} == {
        (0, False)
    }


def test_drift_is_null_without_current_applicants(spark):
    drift = validation.compute_feature_drift(
        make_risk_estimates_df(spark, [1.0]), make_risk_estimates_df(spark, [])
    )
    assert_rows_equal(drift.select("psi", "has_shifted").distinct(), [(None, None)])


def test_rows_with_all_features_missing_are_not_counted_as_leaked(spark):
    estimates_by_id = {1: 70.0, 5: 70.0, 10: 70.0, 15: 71.0, 2: -9.0, 20: -9.0}
    records = [
        {
            "application_id": application_id,
            "risk_performance": "Good",
            "external_risk_estimate": estimate,
        }
        for application_id, estimate in estimates_by_id.items()
    ]
    split_df = with_standard_split(make_input_df(spark, "credit_applications", records))
    assert_rows_equal(validation.count_leaked_test_rows(split_df), [(1, 4, 2, 50.0)])
