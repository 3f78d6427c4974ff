"""Static order lookup tables, hash-partitioned so that small batches can prune partitions."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.sources.workspace import create_temp_folder

ROWS_PER_PARTITION = 1_000_000
_MAX_PARTITIONS = 65_536


@dataclass(frozen=True)
class PartitionedStaticTable:
    """A static table split into `n_parts` partitions by a hash of `order_id`."""

    rows: DataFrame
    n_parts: int

    @classmethod
    def of(cls, df: DataFrame, rows_per_part: int = ROWS_PER_PARTITION) -> Self:
        """Write a partitioned copy of `df`, or use it directly if it fits in one partition."""
        n_partitions = min(math.ceil(df.count() / rows_per_part), _MAX_PARTITIONS)
        if n_partitions <= 1:
            return cls(df, 1)
        path = f"{create_temp_folder(df.sparkSession, 'at-rest')}/rows"
        partitioned_df = df.withColumn("part", _part(n_partitions))
        partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(path)
        return cls(
            df.sparkSession.read.schema(partitioned_df.schema).parquet(path),
            n_partitions,
        )

    def parts_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the table pruned to the partitions that may contain the orders in `batch_df`."""
        if self.n_parts == 1:
            return self.rows
        partition_ids = [
            part
            for (part,) in batch_df.select(_part(self.n_parts)).distinct().collect()
        ]
        return self.rows.filter(col("part").isin(partition_ids)).drop("part")


def _part(n_partitions: int) -> Column:
    return pmod(xxhash64("order_id"), lit(n_partitions))
