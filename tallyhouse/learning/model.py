"""Training, scoring and persistence of models bundled with their feature preprocessing."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache
from typing import NamedTuple, Self

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tallyhouse.learning.boosting import fit_boosted_trees, can_boost
from tallyhouse.learning.estimators import Ensemble, Estimator
from tallyhouse.learning.preparation import Preparation
from tallyhouse.operators.columns import require_columns
from tallyhouse.operators.sampling import sample_fraction
from tallyhouse.sources.filesystem import read_text, write_text
from tallyhouse.sources.versions import new_version, require_latest_version
from tallyhouse.sources.workspace import checkpoint

_ENSEMBLE_TYPES = {
    cls.__name__: cls
    for cls in (GBTClassificationModel, RandomForestClassificationModel)
}
# Use private column names to avoid collisions with any input, including already scored data.
_WORKING_COLUMNS = {
    "labelCol": "_label",
    "featuresCol": "_features",
    "rawPredictionCol": "_margins",
    "probabilityCol": "_probabilities",
    "predictionCol": "_prediction",
}
# Label metadata saves a pass over the data and keeps both classes even if only one is present.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Training makes hundreds of passes, so tasks must be large enough to amortize their overhead.
_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 1_000_000
_MAX_SMALL_TASKS = 32
# Row count at which the speedup of block-based boosting outweighs Python task startup costs.
_MIN_ROWS_FOR_BLOCKS = 200_000


class NoExamplesError(ValueError):
    """Raised when the training set has no rows."""


class Problem(NamedTuple):
    """A binary classification problem: a 0/1 `label`, numeric `features` and a unique row `key`.

    Trees subsample rows per partition, so `n_partitions` affects the fitted model. Its default
    depends only on the row count, never on the cluster size.
    `max_training_rows` downsamples by key to roughly that many rows; by default all rows are used.
    """

    key: str
    features: Sequence[str]
    label: str
    log_first: bool = False
    n_partitions: int | None = None
    max_training_rows: int | None = None


@dataclass(frozen=True)
class Model:
    """A fitted model that scores raw features. `n_partitions` is its training partition count."""

    preparation: Preparation
    ensemble: Ensemble
    n_partitions: int | None = None

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of class 1. Requires no shuffle and supports streaming DataFrames."""
        require_columns(df.columns, self.preparation.features)
        scored_df = self.ensemble.transform(
            df.withColumn("_features", _assemble_feature_vector(self.preparation))
        )
        probability = vector_to_array(col("_probabilities"))[1]
        return scored_df.withColumn(output_col, probability).drop(
            *_WORKING_COLUMNS.values()
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total impurity reduction."""
        importances = self.ensemble.featureImportances.toArray().tolist()
        return dict(zip(self.preparation.features, importances, strict=True))


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training examples that can be reused across estimators."""

    preparation: Preparation
    examples: DataFrame
    n_rows: int
    n_partitions: int

    @classmethod
    def of(cls, rows: DataFrame, problem: Problem) -> Self:
        """Fit the preprocessor on `rows` and checkpoint the preprocessed examples.

        Trees subsample rows by their position in a partition. Partitioning and sorting by key
        makes the model independent of input order and file layout; the checkpoint preserves the
        partitioning and order if an executor is lost.
        """
        n_rows = rows.count()
        if problem.max_training_rows is not None and n_rows > problem.max_training_rows:
            rows = sample_fraction(
                rows, problem.key, problem.max_training_rows / n_rows
            )
            n_rows = rows.count()
        if n_rows == 0:
            raise NoExamplesError("There are no rows to learn from")
        n_partitions = problem.n_partitions or _choose_partition_count(n_rows)
        preparation = Preparation.fit(rows, problem.features, problem.log_first)
        examples_df = (
            rows.repartition(n_partitions, problem.key)
            .sortWithinPartitions(problem.key)
            .select(
                col(problem.label)
                .cast("double")
                .alias("_label", metadata=_TWO_CLASSES),
                _assemble_feature_vector(preparation).alias("_features"),
            )
        )
        return cls(preparation, checkpoint(examples_df), n_rows, n_partitions)

    def fit(self, estimator: Estimator) -> Model:
        """Fit `estimator` on this training set."""
        column_params = {
            estimator.getParam(param): name for param, name in _WORKING_COLUMNS.items()
        }
        if self.n_rows >= _MIN_ROWS_FOR_BLOCKS and can_boost(estimator):
            ensemble = fit_boosted_trees(
                self.examples, self.n_rows, estimator.copy(column_params)
            )
        else:
            ensemble = estimator.fit(self.examples, column_params)
        return Model(self.preparation, ensemble, self.n_partitions)


def save_model(
    spark: SparkSession,
    model: Model,
    folder: str,
    metrics: Mapping[str, float | None] | None = None,
) -> None:
    """Save the ensemble, medians, feature order and `metrics` as a new version under `folder`."""
    metadata = {
        "ensemble": type(model.ensemble).__name__,
        "preparation": asdict(model.preparation),
        "n_partitions": model.n_partitions,
        "metrics": dict(metrics or {}),
    }
    with new_version(spark, folder) as path:
        model.ensemble.save(f"{path}/ensemble")
        write_text(spark, f"{path}/model.json", json.dumps(metadata, indent=2))


def load_model(spark: SparkSession, folder: str) -> Model:
    """Load the latest model under `folder`. Versions are immutable, so are cached per session."""
    return _read_model(spark, require_latest_version(spark, folder))


@lru_cache(maxsize=8)
def _read_model(spark: SparkSession, path: str) -> Model:
    metadata = json.loads(read_text(spark, f"{path}/model.json"))
    ensemble = _ENSEMBLE_TYPES[metadata["ensemble"]].load(f"{path}/ensemble")
    preparation = Preparation(**metadata["preparation"])
    return Model(preparation, ensemble, metadata.get("n_partitions"))


def _assemble_feature_vector(preparation: Preparation) -> Column:
    return array_to_vector(array(*preparation.columns))


def _choose_partition_count(n_rows: int) -> int:
    preferred_count = min(_MAX_SMALL_TASKS, n_rows // _MIN_ROWS_PER_TASK)
    return max(2, preferred_count, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
