"""Consistency tests for recipes that depend on a model or random sampling."""

import pytest

from tallyhouse.credit.queries import (
    applicant_class_probabilities,
    upload_default_completion,
)
from tallyhouse.recipes import cleaning, modelling, selecting
from tallyhouse.sources.tables import read_table
from tests.support import assert_rows_equal, data_dir, pairwise_auc, rows, run_sql


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def held_out(spark, folder):
    applications_df = read_table(spark, folder, "credit_applications")
    scored_df = modelling.repayment_probabilities(spark, folder).join(
        applications_df, "application_id"
    )
    test_pdf = scored_df.where(
        "application_id % 5 = 0 AND risk_performance IN ('Good', 'Bad')"
    ).toPandas()
    return test_pdf.assign(label=test_pdf.risk_performance == "Good")


def test_auc_by_split_matches_pairwise_auc(spark, folder, held_out):
    aucs = {
        row.split: row.auc
        for row in modelling.model_auc_by_split(spark, folder).collect()
    }
    assert aucs["test"] == pytest.approx(
        pairwise_auc(held_out.prob_good, held_out.label)
    )


def test_confusion_matrix_matches_predicted_probabilities(spark, folder, held_out):
    cells = (
        modelling.confusion_matrix_by_split(spark, folder)
        .where("split = 'test'")
        .collect()
    )
    n_correct = sum(
        cell.n for cell in cells if cell.risk_performance == cell.risk_class
    )
    assert n_correct == ((held_out.prob_good > 0.5) == held_out.label).sum()


def test_class_percentages_match_predicted_probabilities(spark, folder):
    good_class_df = applicant_class_probabilities(spark, folder).where(
        "risk_class = 'Good'"
    )
    expected = rows(modelling.repayment_probabilities(spark, folder))
    assert_rows_equal(good_class_df.selectExpr("application_id", "pct / 100"), expected)


def test_monthly_totals_match_applicant_predictions(spark, folder):
    predictions_pdf = (
        modelling.uploaded_applicant_probabilities(spark, folder)
        .where("is_predicted")
        .toPandas()
    )
    monthly_pdf = modelling.monthly_good_share(spark, folder).toPandas()
    assert monthly_pdf.n_rows.sum() == len(predictions_pdf)
    assert monthly_pdf.n_good.sum() == (predictions_pdf.risk_class == "Good").sum()


def test_scoring_preserves_all_imputed_applicant_rows(spark, folder):
    imputed_df = upload_default_completion(spark, folder)
    scored_df = modelling.upload_scores_with_defaults(spark, folder).where(
        "prob_good BETWEEN 0 AND 1"
    )
    assert_rows_equal(scored_df.select(*imputed_df.columns), rows(imputed_df))


@pytest.mark.parametrize(
    "recipe", [modelling.boosting_importances, modelling.forest_importances]
)
def test_external_risk_estimate_ranks_in_top_three_features(spark, folder, recipe):
    features, importances = zip(*rows(recipe(spark, folder)))
    assert "external_risk_estimate" in features[:3] and sum(
        importances
    ) == pytest.approx(1)


def test_passenger_folds_are_stratified_by_survival(spark, folder):
    survivors_per_fold = (
        modelling.passenger_folds(spark, folder)
        .toPandas()
        .groupby("fold")
        .survived.sum()
    )
    assert (
        len(survivors_per_fold) == 5
        and survivors_per_fold.max() - survivors_per_fold.min() <= 1
    )


def test_survival_models_exceed_minimum_auc(spark, folder):
    comparison_pdf = modelling.survival_model_comparison(spark, folder).toPandas()
    assert comparison_pdf.test_auc.min() > 0.75 and comparison_pdf.is_best.sum() == 1
    assert modelling.survival_forest_search(spark, folder).toPandas().auc.min() > 0.75
    predictions_pdf = modelling.survival_probabilities_from_saved_model(
        spark, folder
    ).toPandas()
    assert pairwise_auc(predictions_pdf.chance, predictions_pdf.survived) > 0.75


def test_audit_sample_contains_twenty_source_orders(spark, folder):
    sample_df = cleaning.orders_to_audit(spark, folder)
    assert sample_df.intersect(read_table(spark, folder, "shop_orders")).count() == 20


def test_work_list_matches_sql_row_order(spark, folder):
    expected = run_sql(selecting.ORDER_WORK_LIST, folder).fetchall()
    assert rows(selecting.order_work_list(spark, folder)) == expected
