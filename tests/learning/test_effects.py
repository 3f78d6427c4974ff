"""Tests that compare feature ablation scores with brute-force scoring of every variant."""

import pytest

from tallyhouse.learning.effects import compute_ablation_scores
from tallyhouse.learning.estimators import random_forest, tuned_boosting
from tallyhouse.plans.credit_training import fit_credit_model
from tallyhouse.sources.schemas import CREDIT_FEATURES
from tests.credit.samples import make_application_records
from tests.support import assert_rows_equal, rows, make_input_df


def query_extremes(scored_df):
    query = "SELECT application_id, min(prob), max(prob) FROM {scored} GROUP BY application_id"
    return rows(scored_df.sparkSession.sql(query, scored=scored_df))


@pytest.mark.parametrize("make_estimator", [tuned_boosting, random_forest])
def test_ablation_scores_include_min_and_max(spark, applications, make_estimator):
    model = fit_credit_model(applications, make_estimator(n_trees=5))
    ablations = [{}, *({name: None} for name in CREDIT_FEATURES)]
    variants = [
        record | ablation
        for record in make_application_records()
        for ablation in ablations
    ]
    expected_df = model.with_probability(
        make_input_df(spark, "credit_applications", variants), "prob"
    )
    assert_rows_equal(
        query_extremes(compute_ablation_scores(applications, model, CREDIT_FEATURES)),
        query_extremes(expected_df),
    )


def test_gbt_ablation_returns_three_variants_per_row(applications, small_model):
    assert (
        compute_ablation_scores(applications, small_model, CREDIT_FEATURES).count()
        == 3 * 400
    )
