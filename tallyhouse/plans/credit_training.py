"""Pipelines that train, compare and tune credit models."""

import logging
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.credit.applications import (
    REPAYMENT_PROBLEM,
    get_labelled_applications,
    with_standard_split,
)
from tallyhouse.credit.scoring import with_predictions
from tallyhouse.learning.estimators import (
    Estimator,
    build_default_gbt,
    random_forest,
    tuned_boosting,
)
from tallyhouse.learning.model import (
    Model,
    Problem,
    TrainingSet,
    load_model,
    save_model,
)
from tallyhouse.learning.selection import (
    MAX_CONCURRENT_FITS,
    compare_models,
    grid_search,
    compute_holdout_aucs,
)
from tallyhouse.operators.sampling import get_train_test_splits
from tallyhouse.sources.filesystem import fingerprint
from tallyhouse.sources.tables import read_table, create_literal_table, table_location
from tallyhouse.sources.versions import find_latest_version
from tallyhouse.sources.workspace import get_shared_folder

logger = logging.getLogger(__name__)

# Hyperparameter grid for tuning the gradient-boosted trees.
TREE_COUNTS = (50, 100)
DEPTHS = (3, 4)


class TrainingResult(NamedTuple):
    """A fitted model and its test ROC AUC, which is None unless the test set has both classes."""

    model: Model
    test_auc: float | None


def fit_credit_model(
    applications: DataFrame,
    estimator: Estimator | None = None,
    problem: Problem = REPAYMENT_PROBLEM,
) -> Model:
    """Fit imputation medians and the estimator (default: tuned GBT) on the training split only."""
    train_df, _ = get_train_test_splits(with_standard_split(applications))
    return TrainingSet.of(train_df, problem).fit(estimator or tuned_boosting())


def train_credit_model(
    applications: DataFrame,
    model_dir: str,
    estimator: Estimator | None = None,
    problem: Problem = REPAYMENT_PROBLEM,
) -> TrainingResult:
    """Fit a model, evaluate it on the test split, and save it with its ROC AUC for scoring."""
    model = fit_credit_model(applications, estimator, problem)
    _, test_df = get_train_test_splits(with_standard_split(applications))
    metrics = compute_holdout_aucs(
        {"test_auc": model}, test_df, REPAYMENT_PROBLEM.label
    )
    save_model(applications.sparkSession, model, model_dir, metrics)
    logger.info(
        "Stored a credit model under %s; test ROC AUC %s",
        model_dir,
        metrics["test_auc"],
    )
    return TrainingResult(model, metrics["test_auc"])


def load_or_train(applications: DataFrame, model_dir: str) -> Model:
    """Load the model from `model_dir`, or train and save one on `applications` if none exists."""
    spark = applications.sparkSession
    if find_latest_version(spark, model_dir) is None:
        return train_credit_model(applications, model_dir).model
    return load_model(spark, model_dir)


def score_labelled_applications(applications: DataFrame, model: Model) -> DataFrame:
    """Return each labelled application's split, label, predicted probability and prediction."""
    scored_df = with_predictions(with_standard_split(applications), model)
    return scored_df.select(
        "application_id", "split", "label", "prob_good", "prediction"
    )


def compare_credit_models(applications: DataFrame) -> DataFrame:
    """Evaluate random forest, default GBT and tuned GBT models on the same test split."""
    candidates = {
        "random_forest": random_forest(),
        "boosted_default": build_default_gbt(),
        "boosted_tuned": tuned_boosting(),
    }
    train_df, test_df = get_train_test_splits(with_standard_split(applications))
    return compare_models(
        train_df, test_df, REPAYMENT_PROBLEM, candidates, baseline="boosted_default"
    )


def tune_credit_model(
    applications: DataFrame,
    model_dir: str,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    problem: Problem = REPAYMENT_PROBLEM,
    fits_at_once: int = MAX_CONCURRENT_FITS,
) -> DataFrame:
    """Cross-validate a grid of tree counts and depths; save the best model, refitted on all rows.

    Ties are broken by fewer trees, then by lower depth.
    """
    spark = applications.sparkSession
    param_grid = [
        (f"{n_trees} trees of depth {depth}", depth, n_trees)
        for n_trees, depth in sorted(product(tree_counts, depths))
    ]
    candidates = {
        name: tuned_boosting(n_trees, depth) for name, depth, n_trees in param_grid
    }
    labelled_df = get_labelled_applications(applications)
    scores_df, best_model = grid_search(
        labelled_df, problem, candidates, fits_at_once=fits_at_once
    )
    save_model(spark, best_model, model_dir)
    params_df = create_literal_table(
        spark, param_grid, "candidate string, max_depth int, n_trees int"
    )
    return params_df.join(scores_df, "candidate").drop("candidate")


def get_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Return the working directory for the model trained on the applications in `data_dir`.

    The name includes a fingerprint of the input files, so a stale model is never served.
    """
    location = table_location(spark, data_dir, "credit_applications")
    return get_shared_folder(spark, f"credit-model-{fingerprint(spark, location)}")


def get_or_train_model(spark: SparkSession, data_dir: str) -> Model:
    """Return the saved model for the applications in `data_dir`, training one if none exists."""
    applications = read_table(spark, data_dir, "credit_applications")
    return load_or_train(applications, get_model_dir(spark, data_dir))
