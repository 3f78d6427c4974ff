"""Gradient-boosted trees trained with aggregations and scored as a single SQL expression.

The trees are symmetric (oblivious): all nodes at a level share the same split. A row's leaf index
is then a sum of comparisons, and scoring is a few array lookups in generated code. Each level takes
one aggregation of the logistic loss derivatives by leaf, feature and bin. Only that histogram,
whose size is independent of the row count, is collected to the driver.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, count_if, expr, percentile

from tallyhouse.functions.values import named, quoted

# Derivatives are summed in fixed point at this resolution, so row order cannot affect a split.
_RESOLUTION = 2**-24


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. `l2` shrinks small leaves; training stops if no split reaches `min_gain`."""

    n_trees: int = 12
    max_depth: int = 3
    learning_rate: float = 0.5
    n_bins: int = 32
    l2: float = 2.0
    min_gain: float = 2.0


class Split(NamedTuple):
    """The split condition `feature > cut`."""

    feature: str
    cut: float


class Tree(NamedTuple):
    """A symmetric tree. The `splits` give the bits of the leaf index, least significant first."""

    splits: tuple[Split, ...]
    leaves: tuple[float, ...]


class Ensemble(NamedTuple):
    """A boosted ensemble. A row's log-odds are `bias` plus its leaf value from every tree."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return an expression for the probability of label 1 based on the feature columns."""
        terms = [f"{self.bias!r}D"]
        for tree in self.trees:
            leaves = ", ".join(f"{value!r}D" for value in tree.leaves)
            terms.append(f"array({leaves})[{_build_leaf_index_sql(tree.splits)}]")
        return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")

    def to_json(self) -> str:
        """Serialize the ensemble to JSON with full floating-point precision."""
        return json.dumps(
            {"bias": self.bias, "trees": [tree._asdict() for tree in self.trees]}
        )

    @classmethod
    def from_json(cls, content: str) -> "Ensemble":
        """Deserialize an ensemble from the output of `to_json`."""
        payload = json.loads(content)
        trees = [
            Tree(
                tuple(
                    Split(feature, float(threshold))
                    for feature, threshold in tree["splits"]
                ),
                tuple(map(float, tree["leaves"])),
            )
            for tree in payload["trees"]
        ]
        return cls(float(payload["bias"]), tuple(trees))


class _Sums(NamedTuple):
    """Sums of residuals (label minus probability) and loss Hessians over a group of rows."""

    residual: float = 0.0
    curvature: float = 0.0

    def plus(self, other: "_Sums", sign: int = 1) -> "_Sums":
        return _Sums(
            self.residual + sign * other.residual,
            self.curvature + sign * other.curvature,
        )


type _Histogram = Mapping[str, Mapping[float, Mapping[int, _Sums]]]


def fit_ensemble(
    train_df: DataFrame,
    features: Sequence[str],
    settings: BoostingSettings = BoostingSettings(),
) -> Ensemble:
    """Fit an ensemble that predicts a 0/1 `label` from finite numeric `features`.

    `train_df` should be a materialized sample of bounded size, since bin edges are exact quantiles.
    Unless both classes are present the ensemble predicts a constant, which is 0.5 for empty input.
    """
    quantile_levels = [step / settings.n_bins for step in range(settings.n_bins + 1)]
    quantiles = [
        array_distinct(percentile(named(name), quantile_levels)) for name in features
    ]
    counts = count("*"), count_if(col("label") == 1)
    n, n_positive, *edges = train_df.agg(*counts, *quantiles).first()
    ensemble = Ensemble(math.log((n_positive + 0.5) / (n - n_positive + 0.5)))
    if n_positive in (0, n):
        return ensemble

    binned_df = _bin_examples(train_df, dict(zip(features, edges))).persist()
    try:
        while len(ensemble.trees) < settings.n_trees:
            tree = _grow_tree(binned_df, features, ensemble, settings)
            if not tree.splits:
                break
            ensemble = ensemble._replace(trees=(*ensemble.trees, tree))
    finally:
        binned_df.unpersist()
    return ensemble


def _bin_examples(
    train_df: DataFrame, edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Map values to their upper bin edges, then count rows and positives per bin combination."""

    def bin_feature(name: str) -> Column:
        *inner, last = sorted(edges[name])
        cases = "".join(
            f"WHEN {quoted(name)} <= {edge!r}D THEN {edge!r}D " for edge in inner
        )
        return expr(
            f"CASE {cases} ELSE {last!r}D END" if inner else f"{last!r}D"
        ).alias(name)

    counts = count("*").alias("n"), F.sum("label").alias("n_positive")
    return train_df.groupBy(*map(bin_feature, edges)).agg(*counts).coalesce(4)


def _grow_tree(
    binned_df: DataFrame,
    features: Sequence[str],
    ensemble: Ensemble,
    settings: BoostingSettings,
) -> Tree:
    def score_leaves(leaves: Iterable[_Sums]) -> float:
        return (
            sum(leaf.residual**2 / (leaf.curvature + settings.l2) for leaf in leaves)
            / 2
        )

    splits, leaves = (), []
    while len(splits) < settings.max_depth:
        histogram = _compute_histogram(binned_df, features, ensemble, splits)
        split, children = max(
            _iter_candidate_splits(histogram, 2 ** len(splits)),
            key=lambda c: score_leaves(c[1]),
        )
        parents = map(_Sums.plus, children, children[len(children) // 2 :])
        if score_leaves(children) - score_leaves(parents) < settings.min_gain:
            break
        splits, leaves = (*splits, split), children
    newton_steps = (leaf.residual / (leaf.curvature + settings.l2) for leaf in leaves)
    return Tree(splits, tuple(settings.learning_rate * step for step in newton_steps))


def _compute_histogram(
    binned_df: DataFrame,
    features: Sequence[str],
    ensemble: Ensemble,
    splits: Sequence[Split],
) -> _Histogram:
    """Sum the loss derivatives under `ensemble` by feature, bin and leaf of the current tree."""
    histogram_df = (
        binned_df.withColumn("p", ensemble.probability())
        .selectExpr(
            f"{_build_leaf_index_sql(splits)} AS leaf",
            f"bigint((n_positive - n * p) / {_RESOLUTION!r}D) AS residual",
            f"bigint(n * p * (1 - p) / {_RESOLUTION!r}D) AS curvature",
            f"array({', '.join(map(quoted, features))}) AS edges",
        )
        .selectExpr(
            "leaf", "residual", "curvature", "posexplode(edges) AS (feature_no, edge)"
        )
        .groupBy("feature_no", "edge", "leaf")
        .sum("residual", "curvature")
    )
    histogram = {name: defaultdict(dict) for name in features}
    for feature_idx, edge, leaf, *sums in histogram_df.collect():
        histogram[features[feature_idx]][edge][leaf] = _Sums(
            *(x * _RESOLUTION for x in sums)
        )
    return histogram


def _iter_candidate_splits(
    histogram: _Histogram, n_leaves: int
) -> Iterator[tuple[Split, list[_Sums]]]:
    """Yield each candidate split with its leaf sums: left children (<= `cut`), then right."""
    for feature, bins in histogram.items():
        left, prefix_sums = [_Sums()] * n_leaves, []
        for edge in sorted(bins):
            left = [
                sums.plus(bins[edge].get(leaf, _Sums()))
                for leaf, sums in enumerate(left)
            ]
            prefix_sums.append((edge, left))
        totals = left
        for edge, left in prefix_sums:
            right = [
                total.plus(left_sums, sign=-1) for total, left_sums in zip(totals, left)
            ]
            yield Split(feature, edge), left + right


def _build_leaf_index_sql(splits: Sequence[Split]) -> str:
    bit_exprs = [
        f"if({quoted(feature)} > {threshold!r}D, {2**level}, 0)"
        for level, (feature, threshold) in enumerate(splits)
    ]
    return " + ".join(["0", *bit_exprs])
