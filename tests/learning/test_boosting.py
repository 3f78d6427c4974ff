"""Tests that block-based boosting produces the same models as Spark's GBTClassifier."""

import pytest
from pyspark.ml.classification import GBTClassifier

from tallyhouse.learning import model as models
from tallyhouse.learning.boosting import can_boost
from tallyhouse.learning.estimators import (
    build_default_gbt,
    random_forest,
    tuned_boosting,
)
from tallyhouse.learning.model import Problem, TrainingSet, load_model, save_model
from tallyhouse.learning.selection import grid_search
from tests.support import assert_rows_equal, rows

PROBLEM = Problem("id", ["a", "b", "c", "d", "e", "f", "same"], "y")


def examples(
    spark, n_rows: int, label_expr: str = "a / 9 + b * c + pmod(hash(id, 0), 150) > 160"
):
    cardinalities = {"a": 900, "b": 5, "c": 40, "d": 2, "e": 70, "f": 33, "same": 1}
    features = [
        f"double(pmod(hash(id, {n}), {n})) AS {name}"
        for name, n in cardinalities.items()
    ]
    return (
        spark.range(n_rows)
        .selectExpr("id", *features)
        .selectExpr("*", f"int({label_expr}) AS y")
    )


def require_block_training(monkeypatch) -> None:
    monkeypatch.setattr(models, "_MIN_ROWS_FOR_BLOCKS", 0)
    monkeypatch.setattr(GBTClassifier, "fit", None)


@pytest.mark.parametrize(
    ("n_rows", "make_estimator"),
    [
        (30_000, lambda: tuned_boosting(n_trees=6)),
        (9_000, lambda: build_default_gbt().setMaxIter(2).setMaxDepth(3)),
        (2_000, lambda: tuned_boosting(n_trees=70, max_depth=1)),
        (500, lambda: tuned_boosting(n_trees=2, max_depth=0)),
    ],
)
def test_block_trainer_matches_spark_trainer(
    spark, tmp_path, monkeypatch, n_rows, make_estimator
):
    df = examples(spark, n_rows)
    training_set = TrainingSet.of(df, PROBLEM)
    spark_model = training_set.fit(make_estimator())
    require_block_training(monkeypatch)
    save_model(spark, training_set.fit(make_estimator()), str(tmp_path))
    block_model = load_model(spark, str(tmp_path))
    scored_df = block_model.with_probability(spark_model.with_probability(df, "p"), "q")
    assert scored_df.selectExpr("max(abs(p - q))").first()[0] < 1e-9
    assert block_model.importances() == pytest.approx(spark_model.importances())


def test_single_class_data_produces_trees_without_splits(spark, monkeypatch):
    require_block_training(monkeypatch)
    model = TrainingSet.of(examples(spark, 300, "true"), PROBLEM).fit(tuned_boosting(3))
    assert model.ensemble.totalNumNodes == 3


def test_grid_search_scores_match_across_trainers(spark, monkeypatch):
    df = examples(spark, 3_000)
    candidates = {str(n): tuned_boosting(n, 2) for n in (1, 3)}
    expected = rows(grid_search(df, PROBLEM, candidates, k=2).scores)
    require_block_training(monkeypatch)
    assert_rows_equal(grid_search(df, PROBLEM, candidates, k=2).scores, expected)


def test_can_boost_accepts_only_supported_estimators(spark):
    assert can_boost(tuned_boosting()) and can_boost(build_default_gbt())
    unsupported = [
        GBTClassifier(minInstancesPerNode=9),
        GBTClassifier(maxBins=500),
        random_forest(),
    ]
    assert not any(map(can_boost, unsupported))
