"""Feature ablation: find the features that change a row's score most when nulled and imputed."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    explode,
    get,
    inline,
    lit,
    when,
)

from tallyhouse.learning.model import Model
from tallyhouse.learning.preparation import nullify_invalid
from tallyhouse.learning.trees import LEAF, Tree, extract_trees
from tallyhouse.sources.workspace import distribute_library

BASELINE_VARIANT = -1


def compute_ablation_scores(
    df: DataFrame, model: Model, feature_cols: Sequence[str]
) -> DataFrame:
    """Score variants of each row with one feature ablated at a time.

    Each variant has the ablated feature's index in `feature_cols` (`blanked`), its original
    `value` and the resulting `prob`. The unmodified row has the index `BASELINE_VARIANT`.

    For boosted trees, only the ablations that raise and lower the score most are returned with
    the baseline, taking the first feature on ties. For other models, all ablations are scored.
    """
    value = get(array(*feature_cols).cast("array<double>"), "blanked")
    if isinstance(model.ensemble, GBTClassificationModel):
        with_deltas = df.withColumn(
            "_changes", _find_extreme_ablations(df.sparkSession, model, feature_cols)
        )
        variants = model.with_probability(with_deltas, "prob").select(
            "*", inline("_changes")
        )
        scored = variants.withColumns(
            {"value": value, "prob": col("prob") + col("_change")}
        )
        return scored.drop("_changes", "_change", *feature_cols)
    # Skip features that are already missing, since ablating them has no effect.
    indices = [
        when(nullify_invalid(name).isNotNull(), i)
        for i, name in enumerate(feature_cols)
    ]
    variants = (
        df.withColumn(
            "blanked", explode(array_compact(array(lit(BASELINE_VARIANT), *indices)))
        )
        .withColumn("value", value)
        .withColumns(
            {
                name: when(col("blanked") != i, col(name))
                for i, name in enumerate(feature_cols)
            }
        )
    )
    return model.with_probability(variants, "prob").drop(*feature_cols)


def _find_extreme_ablations(
    spark: SparkSession, model: Model, feature_cols: Sequence[str]
) -> Column:
    """Return the baseline and the ablations with the highest and lowest probability deltas.

    Each tree is re-evaluated only for the features it splits on.
    """
    distribute_library(spark)
    features = model.preparation.features
    prepared = array(*model.preparation.columns)
    null_df = spark.range(1).select(
        *[lit(None).cast("double").alias(name) for name in features]
    )
    fill_values = null_df.select(prepared).first()[0]
    order = [features.index(name) for name in feature_cols]
    trees = list(
        zip(extract_trees(model.ensemble), model.ensemble.treeWeights, strict=True)
    )

    @arrow_udf("array<struct<blanked: int, _change: double>>")
    def find_extremes(rows: pa.Array) -> pa.Array:
        values = np.ascontiguousarray(
            rows.flatten().to_numpy().reshape(-1, len(fill_values)).T
        )
        deltas = np.vstack(
            [
                np.zeros(len(rows)),
                _compute_ablation_deltas(trees, values, fill_values)[order],
            ]
        )
        selected = np.array(
            [np.zeros(len(rows), int), deltas.argmax(0), deltas.argmin(0)]
        )
        indices = np.int32(selected + BASELINE_VARIANT)
        selected_deltas = np.take_along_axis(deltas, selected, 0)
        fields = {"blanked": indices.T.ravel(), "_change": selected_deltas.T.ravel()}
        offsets = np.arange(0, selected.size + 1, len(selected), dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )

    return find_extremes(prepared)


def _compute_ablation_deltas(
    trees: Sequence[tuple[Tree, float]],
    values: np.ndarray,
    fill_values: Sequence[float],
) -> np.ndarray:
    """Compute the probability change per feature and row when only that feature is imputed."""
    margins = np.zeros(values.shape[1])
    margin_deltas = np.zeros(values.shape)
    for tree, weight in trees:
        node_outputs = np.array([node.value * weight for node in tree])
        baseline_leaves, ablated_leaves = _find_ablation_leaves(
            tree, 0, values, fill_values
        )
        baseline_output = node_outputs.take(baseline_leaves)
        margins += baseline_output
        for feature, leaves in ablated_leaves.items():
            margin_deltas[feature] += node_outputs.take(leaves) - baseline_output
    return (np.tanh(margins + margin_deltas) - np.tanh(margins)) / 2


def _find_ablation_leaves(
    tree: Tree, node_id: int, values: np.ndarray, fill_values: Sequence[float]
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return each row's leaf in a subtree, at baseline and with each split feature ablated."""
    node = tree[node_id]
    if node.feature == LEAF:
        return np.min_scalar_type(-len(tree)).type(node_id), {}
    left, ablated_left = _find_ablation_leaves(tree, node.left, values, fill_values)
    right, ablated_right = _find_ablation_leaves(tree, node.right, values, fill_values)
    goes_right = (values[node.feature] > node.threshold).view(np.int8)
    ablated = {}
    for feature in {node.feature, *ablated_left, *ablated_right}:
        left_ids = ablated_left.get(feature, left)
        right_ids = ablated_right.get(feature, right)
        if feature == node.feature:
            ablated[feature] = (
                right_ids if fill_values[feature] > node.threshold else left_ids
            )
        else:
            ablated[feature] = left_ids + goes_right * (right_ids - left_ids)
    return left + goes_right * (right - left), ablated
