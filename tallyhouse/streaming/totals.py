"""Persisted running totals, updated exactly once per micro-batch.

Each batch adds its deltas to the previous totals and publishes the result at a path derived from
its batch ID. Retries are idempotent: a batch replayed after a failure reads the same previous
totals and produces the same result.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.filesystem import list_names
from tallyhouse.sources.versions import find_latest_version, publish, read_published
from tallyhouse.streaming.running import start


class RunningTotalsSpec(NamedTuple):
    """Grouping keys, initial totals and a function that computes each micro-batch's deltas."""

    keys: Sequence[str]
    opening: DataFrame
    deltas: Callable[[DataFrame, int], DataFrame]


def start_running_totals(
    stream: DataFrame, totals: RunningTotalsSpec, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that maintains `totals` under `folder`."""
    spark = stream.sparkSession
    schema = totals.opening.schema
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in schema
        if field.name not in totals.keys
    ]
    get_totals_path = partial(batch_folder, folder, "totals")
    if find_latest_version(spark, get_totals_path(0)) is None:
        publish(totals.opening, get_totals_path(0))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous = read_published(spark, get_totals_path(batch_id), schema)
        merged = previous.unionByName(totals.deltas(batch_df, batch_id))
        publish(
            merged.groupBy(*totals.keys).agg(*sum_exprs), get_totals_path(batch_id + 1)
        )

    writer = stream.writeStream.outputMode("update").foreachBatch(merge_batch)
    return start(spark, writer, f"{folder}/checkpoint", interval)


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals as of the last completed batch."""
    for name in reversed(list_names(spark, f"{folder}/totals")):
        path = find_latest_version(spark, f"{folder}/totals/{name}")
        if path is not None:
            return spark.read.parquet(path)
    raise FileNotFoundError(f"No totals under {folder}")


def batch_folder(folder: str, table: str, number: int) -> str:
    """Return the output path of `table` for a batch number, zero-padded to sort numerically."""
    return f"{folder}/{table}/{number:010d}"
