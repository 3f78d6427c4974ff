"""Tests for scoring that first trains a model on a large dataset."""

from pyspark.ml.classification import GBTClassifier

from tallyhouse.learning.estimators import tuned_boosting
from tallyhouse.plans import credit_training
from tallyhouse.recipes.modelling import repayment_probabilities
from tallyhouse.sources.schemas import CREDIT_FEATURES


def test_large_dataset_uses_blockwise_training(spark, tmp_path, monkeypatch):
    spark.range(260_000).selectExpr(
        "id AS application_id",
        "if(id % 7 > 3, 'Good', 'Bad') AS risk_performance",
        *[f"double(id % {7 + n}) AS {name}" for n, name in enumerate(CREDIT_FEATURES)],
    ).write.parquet(f"{tmp_path}/credit_applications.parquet")
    monkeypatch.setattr(
        credit_training, "tuned_boosting", lambda: tuned_boosting(n_trees=2)
    )
    monkeypatch.setattr(GBTClassifier, "fit", None)
    scored = repayment_probabilities(spark, str(tmp_path))
    assert (
        scored.filter("(prob_good > 0.5) = (application_id % 7 > 3)").count() == 260_000
    )
