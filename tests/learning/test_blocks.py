"""Tests for how boosting distributes training examples across tasks."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from tallyhouse.learning import boosting
from tallyhouse.learning.estimators import tuned_boosting


@pytest.mark.parametrize("n_partitions", [1, 3])
def test_partitions_are_balanced_regardless_of_input_partitioning(spark, n_partitions):
    n_rows = 6 * boosting._BLOCK_ROWS
    examples = spark.range(n_rows, numPartitions=n_partitions).select(
        array_to_vector(array(col("id") % 3.0)).alias("features"),
        (col("id") % 2).alias("label"),
    )
    boosting.distribute_library(spark)
    blocks = boosting._blocks(
        examples, n_rows, tuned_boosting(2), [np.array([0.5, 1.5])]
    )
    partition_sizes = (
        blocks.map(lambda block: len(block.signs)).glom().map(sum).collect()
    )
    assert sum(partition_sizes) == n_rows and len(set(partition_sizes)) == 1
