"""Row and feature sampling for gradient boosting.

Uses Spark's random number generators, seeded the same way as in `GBTClassifier`, so that a given
seed produces the same model with either implementation.
"""

from functools import lru_cache
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

TREES_PER_BYTE = 8


def build_subsample_masks(n_trees: int, fraction: float, seed: int) -> list[Column]:
    """Build byte masks with one bit per tree, lowest bit first, set if the tree samples the row."""
    bits = [
        f"if(rand({seed + tree_no + 1}L) < {fraction!r}D, {1 << tree_no % TREES_PER_BYTE}, 0)"
        for tree_no in range(n_trees)
    ]
    return [expr(" | ".join(byte)) for byte in batched(bits, TREES_PER_BYTE)]


@lru_cache(maxsize=1 << 16)
def feature_draw(
    spark: SparkSession, n_features: int, n_drawn: int, seed: int, turn: int
) -> tuple[int, ...]:
    """Select a node's candidate split features by reservoir sampling.

    `turn` is the number of nodes in the tree that have already sampled their features.
    """
    reservoir = list(range(n_drawn))
    if n_drawn < n_features:
        node_seed = (
            spark._jvm.java.util.Random(seed).longs().skip(turn).findFirst().getAsLong()
        )
        rng = _create_rng(spark, node_seed)
        for feature in range(n_drawn, n_features):
            slot = int(rng.nextDouble() * (feature + 1))
            if slot < n_drawn:
                reservoir[slot] = feature
    return tuple(reservoir)


def sample_for_binning(vectors: DataFrame, fraction: float, seed: int) -> np.ndarray:
    """Sample about `fraction` of a vector column into a matrix for computing bin edges."""
    spark = vectors.sparkSession
    if fraction < 1:
        rows = vectors._jdf.javaRDD().sample(
            False, fraction, _create_rng(spark, seed).nextInt()
        )
        sampled_jdf = spark._jsparkSession.createDataFrame(rows, vectors._jdf.schema())
        vectors = DataFrame(sampled_jdf, spark)
    return np.array([vector.toArray() for (vector,) in vectors.collect()])


def _create_rng(spark: SparkSession, seed: int):
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)
