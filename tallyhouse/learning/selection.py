"""Model selection by ROC AUC on held-out data."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.learning.estimators import Estimator
from tallyhouse.learning.model import Model, Problem, TrainingSet
from tallyhouse.operators.evaluation import roc_auc
from tallyhouse.operators.sampling import assign_stratified_folds
from tallyhouse.session import run_concurrently, short_methods
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.workspace import stage

# Each running fit caches its own binned copy of the examples.
MAX_CONCURRENT_FITS = 5


class GridSearchResult(NamedTuple):
    """Per-fold scores for every candidate, and the best model refitted on all rows."""

    scores: DataFrame
    best_model: Model


def compute_holdout_aucs(
    models: Mapping[str, Model], test_df: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute each model's AUC in one scan of `test_df`; None unless both classes are present."""
    score_cols = {name: f"_score_{i}" for i, name in enumerate(models)}
    for name, model in models.items():
        test_df = model.with_probability(test_df, score_cols[name])
    auc_df = roc_auc(test_df, list(score_cols.values()), label_col)
    with short_methods(test_df.sparkSession):
        aucs = {row.score: row.auc for row in auc_df.collect()}
    return {name: aucs.get(column) for name, column in score_cols.items()}


def compare_models(
    train_df: DataFrame,
    test_df: DataFrame,
    problem: Problem,
    candidates: Mapping[str, Estimator],
    baseline: str,
) -> DataFrame:
    """Return each candidate's test AUC and gain over `baseline`, breaking ties by name."""
    spark = train_df.sparkSession
    training_set = TrainingSet.of(train_df, problem)
    (models,) = fit_candidates(spark, [training_set], candidates)
    aucs = compute_holdout_aucs(models, test_df, problem.label)
    best = _select_best_candidate(dict(sorted(aucs.items())))
    n_test = test_df.count()
    rows = [
        (
            name,
            training_set.n_rows,
            n_test,
            auc,
            _auc_gain(auc, aucs[baseline]),
            name == best,
        )
        for name, auc in aucs.items()
    ]
    return create_literal_table(
        spark,
        rows,
        "model string, n_train bigint, n_test bigint, test_auc double, auc_gain double, "
        "is_best boolean",
    )


def grid_search(
    df: DataFrame,
    problem: Problem,
    candidates: Mapping[str, Estimator],
    k: int = 5,
    fits_at_once: int = MAX_CONCURRENT_FITS,
) -> GridSearchResult:
    """Select the candidate with the best mean AUC over `k` stratified folds, and refit it.

    All candidates share the same folds, and imputation medians also exclude the held-out fold.
    Ties go to the earlier candidate, so list the simplest first. Lowering `fits_at_once` uses
    less memory but takes longer, with the same result.
    """
    spark = df.sparkSession
    selected_df = df.select(problem.key, problem.label, *problem.features)
    folds_df = stage(
        assign_stratified_folds(selected_df, problem.label, problem.key, k)
    )

    def build_training_set(holdout_fold: int) -> TrainingSet:
        return TrainingSet.of(folds_df.filter(col("fold") != holdout_fold), problem)

    training_sets = run_concurrently(spark, build_training_set, range(k), fits_at_once)
    fold_models = fit_candidates(spark, training_sets, candidates, fits_at_once)

    def evaluate_fold(fold: int) -> dict[str, float | None]:
        return compute_holdout_aucs(
            fold_models[fold], folds_df.filter(col("fold") == fold), problem.label
        )

    fold_aucs = run_concurrently(spark, evaluate_fold, range(k))
    mean_aucs = {
        name: _mean_auc([aucs[name] for aucs in fold_aucs]) for name in candidates
    }
    best = _select_best_candidate(mean_aucs)
    full_training_set = TrainingSet.of(folds_df, problem)
    rows = [
        (
            name,
            fold,
            full_training_set.n_rows,
            fold_aucs[fold][name],
            mean_aucs[name],
            name == best,
        )
        for name, fold in product(candidates, range(k))
    ]
    ddl = "candidate string, fold int, n_rows bigint, auc double, mean_auc double, is_best boolean"
    return GridSearchResult(
        create_literal_table(spark, rows, ddl), full_training_set.fit(candidates[best])
    )


def fit_candidates(
    spark: SparkSession,
    training_sets: Sequence[TrainingSet],
    candidates: Mapping[str, Estimator],
    fits_at_once: int = MAX_CONCURRENT_FITS,
) -> list[dict[str, Model]]:
    """Fit every candidate on every training set concurrently.

    Boosting only appends trees, so a candidate that differs from another only by a lower
    `maxIter` is built by truncating the larger model instead of being trained separately.
    """
    source_names = {
        name: _find_max_iter_candidate(name, candidates) for name in candidates
    }
    tasks = list(
        product(range(len(training_sets)), dict.fromkeys(source_names.values()))
    )

    def fit(task: tuple[int, str]) -> Model:
        set_idx, name = task
        return training_sets[set_idx].fit(candidates[name])

    models = dict(
        zip(tasks, run_concurrently(spark, fit, tasks, fits_at_once), strict=True)
    )

    def get_model(set_idx: int, name: str) -> Model:
        model = models[set_idx, source_names[name]]
        if source_names[name] == name:
            return model
        return _truncate_ensemble(spark, model, candidates[name].getMaxIter())

    return [
        {name: get_model(set_idx, name) for name in candidates}
        for set_idx in range(len(training_sets))
    ]


def _find_max_iter_candidate(name: str, candidates: Mapping[str, Estimator]) -> str:
    if not isinstance(candidates[name], GBTClassifier):
        return name
    params = {
        other: _get_params_except_max_iter(candidates[other]) for other in candidates
    }
    matching_names = [other for other in candidates if params[other] == params[name]]
    return max(matching_names, key=lambda other: candidates[other].getMaxIter())


def _get_params_except_max_iter(estimator: Estimator) -> dict[str, object]:
    param_map = estimator.extractParamMap()
    return {
        param.name: value
        for param, value in param_map.items()
        if param.name != "maxIter"
    }


def _truncate_ensemble(spark: SparkSession, model: Model, n_trees: int) -> Model:
    """Keep the first `n_trees` trees, using a constructor that Spark exposes only on the JVM."""
    java_model = model.ensemble._java_obj
    java_class = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
    java_truncated = java_class(
        java_model.uid(),
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
    )
    truncated = GBTClassificationModel(java_truncated).copy(
        model.ensemble.extractParamMap()
    )
    return replace(model, ensemble=truncated)


def _select_best_candidate(aucs: Mapping[str, float | None]) -> str:
    return max(aucs, key=lambda name: -1.0 if aucs[name] is None else aucs[name])


def _mean_auc(aucs: Sequence[float | None]) -> float | None:
    valid_aucs = [auc for auc in aucs if auc is not None]
    return fmean(valid_aucs) if valid_aucs else None


def _auc_gain(auc: float | None, baseline: float | None) -> float | None:
    return None if auc is None or baseline is None else auc - baseline
