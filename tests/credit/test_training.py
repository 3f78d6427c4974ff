"""Tests that training jobs avoid test set leakage and beat the bureau estimate baseline."""

import json
from pathlib import Path

import pytest

from tallyhouse.credit import queries
from tallyhouse.learning.estimators import tuned_boosting
from tallyhouse.learning.model import load_model, save_model
from tallyhouse.plans import credit_training
from tallyhouse.sources.tables import read_table
from tests.credit.samples import make_application_records
from tests.support import (
    assert_rows_equal,
    data_dir,
    pairwise_auc,
    rows,
    make_input_df,
    write_tables,
)


def test_model_is_independent_of_test_set_and_row_order(
    spark, applications, small_model
):
    corrupted_values = {
        "risk_performance": "Bad",
        "external_risk_estimate": 9999.0,
        "max_delq_ever": 50.0,
    }
    records = [
        record | corrupted_values if record["application_id"] % 5 == 0 else record
        for record in reversed(make_application_records())
    ]
    modified_df = make_input_df(spark, "credit_applications", records).repartition(3)
    retrained_model = credit_training.fit_credit_model(
        modified_df, tuned_boosting(n_trees=3)
    )
    assert retrained_model.preparation == small_model.preparation
    expected = rows(
        credit_training.score_labelled_applications(applications, small_model)
    )
    assert_rows_equal(
        credit_training.score_labelled_applications(applications, retrained_model),
        expected,
    )


def test_training_returns_and_saves_test_auc(applications, tmp_path):
    model, auc = credit_training.train_credit_model(
        applications, str(tmp_path), tuned_boosting(2)
    )
    test_scores = (
        credit_training.score_labelled_applications(applications, model)
        .where("split = 'test'")
        .toPandas()
    )
    assert auc == pytest.approx(pairwise_auc(test_scores.prob_good, test_scores.label))
    (metadata_path,) = Path(tmp_path).glob("*/model.json")
    assert json.loads(metadata_path.read_text())["metrics"] == {"test_auc": auc}


def test_saved_model_is_reused_until_applications_change(spark, small_model, tmp_path):
    folder = write_tables(
        tmp_path, {"credit_applications": make_application_records(10)}
    )
    model_dir = credit_training.get_model_dir(spark, folder)
    save_model(spark, small_model, model_dir)
    assert (
        credit_training.get_or_train_model(spark, folder).preparation
        == small_model.preparation
    )
    write_tables(tmp_path, {"credit_applications": make_application_records(20)})
    assert credit_training.get_model_dir(spark, folder) != model_dir


def test_tuning_flags_and_saves_model_with_best_mean_auc(spark, applications, tmp_path):
    cv_results = credit_training.tune_credit_model(
        applications, str(tmp_path), (1, 3), (1, 2)
    )
    scores = cv_results.toPandas()
    assert len(scores) == 20 and set(scores.n_rows) == {400}
    means = scores.groupby(["n_trees", "max_depth"]).auc.transform("mean")
    assert scores.mean_auc.tolist() == pytest.approx(means.tolist())
    best = scores[scores.is_best]
    assert sorted(best.fold) == [0, 1, 2, 3, 4] and set(best.mean_auc) == {
        scores.mean_auc.max()
    }
    saved_ensemble = load_model(spark, str(tmp_path)).ensemble
    assert (saved_ensemble.getNumTrees, saved_ensemble.getMaxDepth()) == (
        best.n_trees.max(),
        best.max_depth.max(),
    )


@pytest.mark.parametrize(
    "query", [queries.credit_model_training, queries.credit_random_forest]
)
def test_full_models_beat_bureau_baseline_on_test_set(spark, query):
    folder = data_dir("sf0.01")
    applications_df = read_table(spark, folder, "credit_applications")
    scores = query(spark, folder).join(applications_df, "application_id").toPandas()
    estimate = scores.external_risk_estimate.where(scores.external_risk_estimate >= 0)
    assert scores.prob_good.where(estimate.notna()).rank().corr(estimate.rank()) >= 0.5

    test_scores = scores.assign(estimate=estimate.fillna(estimate.median())).query(
        "split == 'test'"
    )
    baseline_auc = pairwise_auc(test_scores.estimate, test_scores.label)
    assert pairwise_auc(test_scores.prob_good, test_scores.label) >= baseline_auc + 0.02
    assert test_scores.prob_good.mean() == pytest.approx(
        test_scores.label.mean(), abs=0.08
    )


def test_upload_reports_match_predictions(spark):
    folder = data_dir("sf0.01")
    predictions = queries.credit_batch_scoring(spark, folder)
    per_upload = predictions.groupBy("upload_id").agg({"prediction": "sum"})
    summary = queries.upload_score_summary(spark, folder).where("n_rows > 0")
    assert_rows_equal(summary.select("upload_id", "n_good"), rows(per_upload))
    per_bin = (
        predictions.selectExpr("int(prob_good * 20) AS bin").groupBy("bin").count()
    )
    histogram = queries.upload_score_histogram(spark, folder).where("n > 0")
    assert_rows_equal(histogram.select("bin", "n"), rows(per_bin))


@pytest.mark.parametrize(
    "query", [queries.credit_model_training, queries.credit_random_forest]
)
def test_returns_empty_result_without_labelled_applications(spark, tmp_path, query):
    pending = [
        record | {"risk_performance": "Pending"}
        for record in make_application_records(5)
    ]
    scores = query(spark, write_tables(tmp_path, {"credit_applications": pending}))
    assert scores.columns == [
        "application_id",
        "split",
        "label",
        "prob_good",
        "prediction",
    ]
    assert rows(scores) == []


def compute_bureau_auc(spark, only_test_rows: bool) -> float:
    """Compute the baseline AUC of the median-imputed bureau estimate on the shared dataset."""
    pdf = read_table(spark, data_dir("sf0.01"), "credit_applications").toPandas()
    pdf = pdf[pdf.risk_performance.isin(["Good", "Bad"])]
    estimate = pdf.external_risk_estimate.where(pdf.external_risk_estimate > -1)
    row_mask = (pdf.application_id % 5 == 0) | (not only_test_rows)
    is_good = pdf.risk_performance == "Good"
    return pairwise_auc(estimate.fillna(estimate.median())[row_mask], is_good[row_mask])


def test_all_compared_models_beat_bureau_baseline(spark):
    results = queries.credit_model_comparison(spark, data_dir("sf0.01")).toPandas()
    assert (
        len(results) == 3
        and results.test_auc.min()
        >= compute_bureau_auc(spark, only_test_rows=True)
        > 0.6
    )
    assert results[results.is_best].test_auc.tolist() == [results.test_auc.max()]


def test_all_grid_search_candidates_beat_bureau_baseline(spark):
    results = queries.credit_grid_search(spark, data_dir("sf0.01")).toPandas()
    assert len(results) == 20
    assert (
        results.mean_auc.min() >= compute_bureau_auc(spark, only_test_rows=False) > 0.6
    )


def test_full_model_scores_are_unchanged_after_save_and_load(spark):
    results = queries.credit_model_round_trip(spark, data_dir("sf0.01")).toPandas()
    assert results.same_score.all() and results.prob_before.equals(results.prob_after)
    assert results.application_id.is_unique and results.prob_after.nunique() > 100
