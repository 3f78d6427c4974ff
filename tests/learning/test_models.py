"""Tests for feature preprocessing, model persistence and model selection."""

import math

import pytest
from pyspark import SparkContext

from tallyhouse.credit.applications import (
    REPAYMENT_PROBLEM,
    get_labelled_applications,
    with_standard_split,
)
from tallyhouse.learning.estimators import random_forest, tuned_boosting
from tallyhouse.learning.model import Problem, TrainingSet, load_model, save_model
from tallyhouse.learning.preparation import Preparation
from tallyhouse.learning.selection import compare_models, fit_candidates, grid_search
from tallyhouse.operators.sampling import assign_stratified_folds, get_train_test_splits
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, pairwise_auc, rows


@pytest.fixture(scope="module")
def training_set(applications):
    return TrainingSet.of(
        get_labelled_applications(applications),
        REPAYMENT_PROBLEM._replace(log_first=True),
    )


def scores(model, applications):
    return rows(model.with_probability(applications, "p").select("application_id", "p"))


@pytest.mark.parametrize(
    ("log_first", "filled"), [(False, math.log(5)), (True, math.log(3))]
)
def test_imputed_median_depends_on_log_transform_order(spark, log_first, filled):
    df = create_literal_table(
        spark, [(0.0, -9.0), (8.0, None), (-7.0, None)], "x double, none double"
    )
    preprocessed_df = df.select(*Preparation.fit(df, df.columns, log_first).columns)
    assert_rows_equal(preprocessed_df, [(0.0, 0.0), (math.log(9), 0.0), (filled, 0.0)])


@pytest.mark.parametrize("make_estimator", [tuned_boosting, random_forest])
def test_save_and_load_preserves_scores(
    spark, applications, training_set, tmp_path, make_estimator
):
    model = training_set.fit(make_estimator(n_trees=3))
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert loaded.preparation.log_first and loaded.preparation.features == list(
        REPAYMENT_PROBLEM.features
    )
    assert scores(loaded, applications) == scores(model, applications)


def test_truncated_ensemble_matches_model_trained_with_fewer_trees(
    spark, applications, training_set
):
    candidates = {
        "short": tuned_boosting(n_trees=3),
        "long": tuned_boosting(n_trees=6),
        "flat": tuned_boosting(n_trees=3, max_depth=1),
    }
    (models,) = fit_candidates(spark, [training_set], candidates)
    for name, estimator in candidates.items():
        expected = scores(training_set.fit(estimator), applications)
        assert_rows_equal(scores(models[name], applications), expected)


def test_model_is_independent_of_cluster_size(spark, tmp_path, monkeypatch):
    df = spark.range(45_000).selectExpr(
        "id", "id % 97 AS x", "int(hash(id) % 97 < id % 97) AS y"
    )
    predictions = []
    for n_cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        model = TrainingSet.of(df, Problem("id", ["x"], "y")).fit(tuned_boosting(2))
        predictions.append(rows(model.with_probability(df.where("id < 97"), "p")))
    assert_rows_equal(*predictions)
    save_model(spark, model, str(tmp_path))
    assert load_model(spark, str(tmp_path)).n_partitions == 4


def test_partition_count_and_sample_size_are_configurable(spark):
    df = spark.range(5000).selectExpr("id", "id AS x", "id % 2 AS y")
    sampled_set = TrainingSet.of(
        df, Problem("id", ["x"], "y", n_partitions=3, max_training_rows=1000)
    )
    assert sampled_set.examples.rdd.getNumPartitions() == 3
    assert 900 < sampled_set.examples.count() == sampled_set.n_rows < 1100


def test_single_class_model_returns_probabilities(spark):
    df = spark.range(20).selectExpr("id", "id AS x", "0 AS y")
    model = TrainingSet.of(df, Problem("id", ["x"], "y")).fit(random_forest(n_trees=2))
    assert_rows_equal(model.with_probability(df, "p").select("p").distinct(), [(0.0,)])


def test_empty_training_set_raises_value_error(applications):
    with pytest.raises(ValueError, match="no rows"):
        TrainingSet.of(
            get_labelled_applications(applications).limit(0), REPAYMENT_PROBLEM
        )


def test_compare_models_reports_auc_gain_and_breaks_ties_by_name(applications):
    train_df, test_df = get_train_test_splits(with_standard_split(applications))
    forest = random_forest(n_trees=20)
    candidates = {
        "twin": forest,
        "stump": tuned_boosting(n_trees=1, max_depth=0),
        "real": forest,
    }
    comparison_df = compare_models(
        train_df, test_df, REPAYMENT_PROBLEM, candidates, baseline="stump"
    )
    scored_df = (
        TrainingSet.of(train_df, REPAYMENT_PROBLEM)
        .fit(forest)
        .with_probability(test_df, "p")
    )
    auc = pairwise_auc(*zip(*rows(scored_df.select("p", "label"))))
    expected = [
        ("real", 320, 80, auc, auc - 0.5, True),
        ("twin", 320, 80, auc, auc - 0.5, False),
        ("stump", 320, 80, 0.5, 0.0, False),
    ]
    assert_rows_equal(comparison_df, expected)


def test_fold_auc_uses_out_of_fold_predictions(applications):
    examples = get_labelled_applications(applications)
    estimator = tuned_boosting(2)
    search = grid_search(examples, REPAYMENT_PROBLEM, {"only": estimator}, k=2)
    folds_df = assign_stratified_folds(examples, "label", "application_id", k=2)
    model = TrainingSet.of(folds_df.where("fold = 1"), REPAYMENT_PROBLEM).fit(estimator)
    holdout_pdf = model.with_probability(folds_df.where("fold = 0"), "p").toPandas()
    expected = pairwise_auc(holdout_pdf.p, holdout_pdf.label)
    assert search.scores.where("fold = 0").first().auc == pytest.approx(expected)
