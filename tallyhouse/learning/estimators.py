"""Factory functions for the supported tree ensembles and their default hyperparameters."""

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)

type Estimator = GBTClassifier | RandomForestClassifier
type Ensemble = GBTClassificationModel | RandomForestClassificationModel

SEED = 42
# Tuned hyperparameters: tree count, max depth, learning rate, and row/feature subsampling rate.
TUNED_TREES = 100
TUNED_DEPTH = 4
TUNED_LEARNING_RATE = 0.05
TUNED_SAMPLING = 0.8


def tuned_boosting(
    n_trees: int = TUNED_TREES, max_depth: int = TUNED_DEPTH
) -> GBTClassifier:
    """Build a GBT with a low learning rate that samples rows per tree and features per split."""
    return GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=TUNED_LEARNING_RATE,
        subsamplingRate=TUNED_SAMPLING,
        featureSubsetStrategy=str(TUNED_SAMPLING),
        seed=SEED,
    )


def build_default_gbt() -> GBTClassifier:
    """Build a GBT with Spark's default hyperparameters, as the baseline for tuning."""
    return GBTClassifier(seed=SEED)


def random_forest(n_trees: int = 40, max_depth: int = 7) -> RandomForestClassifier:
    """Build a random forest with a minimum leaf size that gives smooth probabilities."""
    return RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=5, seed=SEED
    )
