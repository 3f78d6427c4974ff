"""Histogram-based gradient boosting for large datasets, trained on blocks of binned rows.

`GBTClassifier` processes one object per row for every level of every tree. This implementation
caches rows in blocks with one byte per value and runs one histogram aggregation job per level.
Only the smaller sibling's histogram is computed; the other is derived by subtracting it from the
parent's.

Binning, sampling, loss and gain match `GBTClassifier`, so the model is the same up to rounding.
Residuals are summed as integers, so trees are deterministic regardless of task count or order.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.learning.draws import (
    TREES_PER_BYTE,
    feature_draw,
    build_subsample_masks,
    sample_for_binning,
)
from tallyhouse.learning.trees import (
    LEAF,
    Node,
    NodeStats,
    Tree,
    build_gbt_model,
    predict_leaf_indices,
    predictions,
)
from tallyhouse.session import short_methods
from tallyhouse.sources.workspace import distribute_library

# Small enough that a block's fixed-point sums are exactly representable as doubles.
_BLOCK_ROWS = 130_000
_MIN_ROWS_PER_TASK = 400_000
_MAX_ROWS_PER_TASK = 4_000_000
# Sample size for computing bin edges; all rows are still binned and used for training.
_BIN_SAMPLE_ROWS = 10_000
_MAX_BINS = 128
# Above this many tasks, histograms are merged with treeReduce instead of directly on the driver.
_MAX_DIRECT_TASKS = 64
# Intervals, in trees, for updating the cached margins and checkpointing to truncate their lineage.
_TREES_PER_UPDATE, _TREES_PER_CHECKPOINT = 4, 64
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_TRAINING_PARAMS = {
    "maxIter",
    "maxDepth",
    "maxBins",
    "stepSize",
    "subsamplingRate",
    "seed",
}
_OUTPUT_PARAMS = {"rawPredictionCol", "probabilityCol", "predictionCol"}
_SUPPORTED_PARAMS = {
    *_TRAINING_PARAMS,
    *_OUTPUT_PARAMS,
    "featureSubsetStrategy",
    "featuresCol",
    "labelCol",
}


class _TrainingBlock(NamedTuple):
    """A block of training rows, indexed by the last axis. `signs` encodes labels as -1 and 1.

    `draws` holds the bytes from `build_subsample_masks` in reverse order, so that consumed masks
    can be dropped from the end.
    """

    bins: np.ndarray
    signs: np.ndarray
    draws: np.ndarray
    margins: np.ndarray


class _BoostingState(NamedTuple):
    """Training state. `pending` holds the weighted trees not yet applied to the cached margins."""

    n_bins: int
    unit: float
    n_trees: int
    tree_no: int = 0
    pending: Sequence[tuple[Tree, float]] = ()

    @property
    def draw_byte(self) -> int:
        return (self.n_trees - 1) // TREES_PER_BYTE - self.tree_no // TREES_PER_BYTE


def can_boost(estimator: object) -> bool:
    """Check whether `fit_boosted_trees` supports every parameter set on `estimator`."""
    if not isinstance(estimator, GBTClassifier):
        return False
    set_params = {param.name for param in estimator.params if estimator.isSet(param)}
    strategy_match = re.fullmatch(
        r"all|0\.[0-9]+", estimator.getFeatureSubsetStrategy()
    )
    return (
        set_params <= _SUPPORTED_PARAMS
        and bool(strategy_match)
        and estimator.getMaxBins() <= _MAX_BINS
    )


def fit_boosted_trees(
    train_df: DataFrame, n_rows: int, estimator: GBTClassifier
) -> GBTClassificationModel:
    """Fit `estimator` on `train_df`, which must be checkpointed and contain `n_rows` rows."""
    spark = train_df.sparkSession
    seed = estimator.getSeed()
    n_trees = estimator.getMaxIter()
    distribute_library(spark)
    edges = _compute_bin_edges(train_df, n_rows, estimator)
    strategy = estimator.getFeatureSubsetStrategy()
    subset_size = (
        len(edges) if strategy == "all" else math.ceil(float(strategy) * len(edges))
    )
    # Residuals are below 4 and their squares below 16, so this fixed-point unit keeps sums in int64.
    unit = 2.0 ** -min(32, 59 - n_rows.bit_length())
    step = _BoostingState(max(map(len, edges)) + 1, unit, n_trees)
    fitted_trees = []
    with short_methods(spark):
        cached_rdds = [
            _blocks(train_df, n_rows, estimator, edges).persist(_STORAGE_LEVEL)
        ]
    try:
        for tree_no in range(n_trees):
            step = step._replace(tree_no=tree_no)
            if len(step.pending) == _TREES_PER_UPDATE:
                updated = cached_rdds[-1].map(partial(_apply_pending_trees, step))
                cached_rdds.append(updated.persist(_STORAGE_LEVEL))
                step = step._replace(pending=())
                if tree_no % _TREES_PER_CHECKPOINT == 0:
                    updated.checkpoint()
            sample_features = partial(
                feature_draw, spark, len(edges), subset_size, seed + tree_no
            )
            sample_indices = range(2 ** estimator.getMaxDepth())
            tree, stats = _grow_tree(
                cached_rdds[-1],
                step,
                estimator.getMaxDepth(),
                map(sample_features, sample_indices),
            )
            weight = estimator.getStepSize() if tree_no else 1.0
            step = step._replace(pending=[*step.pending, (tree, weight)])
            fitted_trees.append(
                ([_resolve_bin_threshold(node, edges) for node in tree], stats, weight)
            )
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return build_gbt_model(spark, estimator, len(edges), fitted_trees)


def _compute_bin_edges(
    train_df: DataFrame, n_rows: int, estimator: GBTClassifier
) -> list[np.ndarray]:
    n_bins = min(estimator.getMaxBins(), n_rows)
    fraction = min(1.0, max(n_bins**2, _BIN_SAMPLE_ROWS) / n_rows)
    sample = sample_for_binning(
        train_df.select(estimator.getFeaturesCol()), fraction, estimator.getSeed()
    )
    return [
        _compute_quantile_edges(values, fraction * n_rows, n_bins)
        for values in sample.T
    ]


def _compute_quantile_edges(
    sample: np.ndarray, n_expected: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split the sample into approximately equal-frequency bins.

    If the sample has fewer than `n_expected` rows, the shortfall is counted as zeros.
    """
    value_counts = dict(
        zip(*np.unique(sample[sample != 0], return_counts=True), strict=True)
    )
    n_zeros = n_expected - sum(value_counts.values())
    if n_zeros > 1e-9:
        value_counts[0.0] = n_zeros
    values, counts = np.array(sorted(value_counts.items())).T
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    edges = []
    cum_counts = counts.cumsum()
    target = n_expected / n_bins
    for midpoint, before, after in zip(
        midpoints, cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
            target += n_expected / n_bins
    return np.array(edges)


def _resolve_bin_threshold(node: Node, edges: Sequence[np.ndarray]) -> Node:
    if node.feature == LEAF:
        return node
    return node._replace(threshold=float(edges[node.feature][node.threshold]))


def _blocks(
    train_df: DataFrame,
    n_rows: int,
    estimator: GBTClassifier,
    edges: Sequence[np.ndarray],
) -> RDD[_TrainingBlock]:
    masks = build_subsample_masks(
        estimator.getMaxIter(), estimator.getSubsamplingRate(), estimator.getSeed()
    )
    n_features = len(edges)
    n_bytes = len(edges) + 1 + len(masks)
    packed = train_df.select(
        vector_to_array(col(estimator.getFeaturesCol())).alias("values"),
        col(estimator.getLabelCol()).cast("byte"),
        *[mask.alias(f"draws_{i}") for i, mask in enumerate(reversed(masks))],
    ).mapInArrow(partial(_pack_blocks, edges), "content binary, block_no int")

    def unpack(row: tuple[bytes, int]) -> _TrainingBlock:
        matrix = np.frombuffer(row[0], np.uint8).reshape(n_bytes, -1)
        signs = 2 * matrix[n_features].astype(np.int8) - 1
        return _TrainingBlock(
            matrix[:n_features], signs, matrix[n_features + 1 :], np.zeros(len(signs))
        )

    n_cores = train_df.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / _MAX_ROWS_PER_TASK / n_cores)
    n_tasks = min(n_cores * n_waves, max(2, n_rows // _MIN_ROWS_PER_TASK))
    # Each level waits for the largest task, so distribute blocks round-robin to avoid skew.
    partition_id = (
        col("block_no") * train_df.rdd.getNumPartitions() + spark_partition_id()
    )
    # Unlike coalesce, a shuffle keeps the subsample masks computed on the original partitions.
    return packed.repartitionById(n_tasks, partition_id).rdd.map(unpack)


def _pack_blocks(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialize_block(chunks: list[np.ndarray]) -> pa.RecordBatch:
        content = np.hstack(chunks).tobytes()
        return pa.record_batch(
            {"content": [content], "block_no": np.int32([next(block_ids)])}
        )

    chunks, n_buffered, block_ids = [], 0, count()
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            values, *other_cols = batch.slice(start, _BLOCK_ROWS).columns
            if n_buffered + len(values) > _BLOCK_ROWS:
                yield serialize_block(chunks)
                chunks, n_buffered = [], 0
            features = values.flatten().to_numpy().reshape(-1, len(edges)).T
            columns = [
                *map(np.searchsorted, edges, features),
                *map(np.asarray, other_cols),
            ]
            chunks.append(np.array(columns).astype(np.uint8))
            n_buffered += len(values)
    if chunks:
        yield serialize_block(chunks)


def _grow_tree(
    blocks: RDD[_TrainingBlock],
    step: _BoostingState,
    max_depth: int,
    feature_subsets: Iterator[Sequence[int]],
) -> tuple[Tree, list[NodeStats]]:
    """Grow one tree level by level, using bin indices as split thresholds."""
    tree = [Node()]
    (histogram,) = _aggregate_histograms(blocks, step, tree, [0])
    n_rows, residual_sum = histogram[0].sum(axis=0).tolist()
    tree, stats = [Node(residual_sum * step.unit / max(n_rows, 1))], [NodeStats(n_rows)]
    frontier = {0: histogram}
    for depth in range(1, max_depth + 1):
        for node_id, histogram in frontier.items():
            node = tree[node_id]
            n_rows = stats[node_id].n_rows
            variance = (
                float(histogram[-1, 0, 1]) * step.unit / max(n_rows, 1) - node.value**2
            )
            stats[node_id] = NodeStats(n_rows, variance)
            if variance <= step.unit:
                continue
            gain, feature, threshold = _find_best_split(
                histogram, next(feature_subsets), step.unit
            )
            if gain > 0:
                tree[node_id] = Node(
                    node.value, feature, threshold, len(tree), len(tree) + 1
                )
                stats[node_id] = NodeStats(n_rows, variance, gain)
                for child_bins in np.split(histogram[feature], [threshold + 1]):
                    n_rows, residual_sum = child_bins.sum(axis=0).tolist()
                    tree.append(Node(residual_sum * step.unit / n_rows))
                    stats.append(NodeStats(n_rows))
        parents = [
            node_id for node_id in reversed(frontier) if tree[node_id].feature != LEAF
        ]
        if depth == max_depth or not parents:
            break
        siblings = [(tree[node_id].right, tree[node_id].left) for node_id in parents]
        smaller_children = [
            min(pair, key=lambda child: stats[child].n_rows) for pair in siblings
        ]
        child_histograms = _aggregate_histograms(blocks, step, tree, smaller_children)
        frontier = {
            child: (
                histogram if child in smaller_children else frontier[parent] - histogram
            )
            for parent, pair, histogram in zip(
                parents, siblings, child_histograms, strict=True
            )
            for child in pair
        }
    return tree, stats


def _find_best_split(
    histogram: np.ndarray, features: Sequence[int], unit: float
) -> tuple[float, int, int]:
    """Return the gain, feature and last left bin of the split with the largest variance reduction.

    Ties are resolved in favour of the first candidate.
    """
    left = histogram[list(features)].cumsum(axis=1)
    right = left[:, -1:] - left
    n_left = left[..., 0].astype(float)
    n_right = right[..., 0].astype(float)
    mean_diff = left[..., 1] / np.maximum(n_left, 1) - right[..., 1] / np.maximum(
        n_right, 1
    )
    gains = n_left * n_right * (mean_diff * unit / (n_left + n_right)) ** 2
    feature_idx, threshold = divmod(int(gains.argmax()), gains.shape[1])
    return float(gains[feature_idx, threshold]), features[feature_idx], threshold


def _aggregate_histograms(
    blocks: RDD[_TrainingBlock], step: _BoostingState, tree: Tree, leaves: list[int]
) -> np.ndarray:
    """Aggregate the sampled row count and residual sum per leaf, feature and bin.

    An extra trailing feature slot stores the leaf's sum of squared residuals in its first bin.
    """
    block_histograms = blocks.map(
        partial(_compute_block_histograms, step, tree, leaves)
    )
    if block_histograms.getNumPartitions() > _MAX_DIRECT_TASKS:
        return block_histograms.treeReduce(add)
    return block_histograms.reduce(add)


def _compute_block_histograms(
    step: _BoostingState, tree: Tree, leaves: list[int], block: _TrainingBlock
) -> np.ndarray:
    leaf_ids = predict_leaf_indices(tree, block.bins)
    n_bins = step.n_bins
    is_sampled = block.draws[step.draw_byte] & (1 << step.tree_no % TREES_PER_BYTE) > 0
    rows = np.flatnonzero(
        is_sampled & np.logical_or.reduce([leaf_ids == leaf for leaf in leaves])
    )
    # Indices are always in range, and the default mode's bounds check costs more than the copy.
    bins = block.bins.take(rows, axis=1, mode="wrap")
    residuals = block.signs.take(rows).astype(float)
    if step.tree_no:
        margins = _margins(step, bins, block.margins.take(rows))
        residuals = 4 * residuals / (1 + np.exp(2 * residuals * margins))
    leaf_slots = np.zeros(len(tree), np.intp)
    leaf_slots[leaves] = range(len(leaves))
    leaf_slots = leaf_slots.take(leaf_ids.take(rows))
    quantized = np.rint(residuals / step.unit)

    histograms = np.zeros((len(leaves), len(bins) + 1, n_bins, 2), np.int64)
    histograms[:, -1, 0, 1] = np.bincount(
        leaf_slots, np.rint(quantized**2 * step.unit), len(leaves)
    )
    # Build a joint histogram for two features at a time; its marginals are their histograms.
    shape = (len(leaves), n_bins, n_bins)
    cell_type = np.min_scalar_type(math.prod(shape)).type
    offsets = (leaf_slots * n_bins**2).astype(cell_type)
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        cells = (offsets + bins[first] * cell_type(n_bins) + bins[second]).astype(
            np.intp
        )
        for stat_idx, weights in enumerate([None, quantized]):
            joint_histogram = np.bincount(cells, weights, math.prod(shape)).reshape(
                shape
            )
            histograms[:, first, :, stat_idx] = joint_histogram.sum(axis=2)
            histograms[:, second, :, stat_idx] = joint_histogram.sum(axis=1)
    return histograms


def _margins(step: _BoostingState, bins: np.ndarray, margins: np.ndarray) -> np.ndarray:
    for tree, weight in step.pending:
        margins = margins + predictions(tree, bins, weight)
    return margins


def _apply_pending_trees(step: _BoostingState, block: _TrainingBlock) -> _TrainingBlock:
    margins = _margins(step, block.bins, block.margins)
    return block._replace(draws=block.draws[: step.draw_byte + 1], margins=margins)
