"""Exact global ranking using Parallel Sorting by Regular Sampling (Shi and Schaeffer, 1992).

1. Sort each partition locally into a run.
2. Sample each run at a fixed stride, then pick evenly spaced splitters from the sample.
3. Range-partition each run into segments at the splitters, and shuffle each segment to one task.
4. Compute a row's rank as its position in the merged segment plus the sizes of earlier segments.

Unlike random sampling, this bounds every segment at about twice the average size. A row's position
in its run is appended to its key as a tiebreaker, so the bound holds even if all keys are equal.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.workspace import stage

SEGMENT_ROWS = 2_000_000
# Each sample shrinks its input by at least this factor, so recursive sampling terminates quickly.
_MIN_SAMPLE_STRIDE = 4
# `monotonically_increasing_id` stores the row number in the low 33 bits, below the partition id.
_ROW_IDS_PER_RUN = 1 << 33


def rank_top_n(
    df: DataFrame,
    sort_key: Column,
    limit: int,
    rank_col: str = "rank",
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add `rank_col`: a 1-based rank for the `limit` rows with the lowest `sort_key`, else null.

    `sort_key` may be a struct, and nulls sort first. Ties get consecutive ranks. Only segments that
    overlap the first `limit` rows are shuffled. `df` is read twice, so materialize it first.
    """
    keyed_df = df.select(
        struct(df.drop(rank_col)["*"]).alias("row"), sort_key.alias("key")
    )
    target_size = min(
        segment_rows, math.ceil(max(limit, 1) / get_shuffle_partitions(df.sparkSession))
    )
    ranked = _rank_by_segments(keyed_df, df.count(), limit, target_size, segment_rows)
    return ranked.select("row.*", col("rank").alias(rank_col))


def find_max_rank_within_budget(
    ranked: DataFrame, cost: Column, budget: int, segment_rows: int = SEGMENT_ROWS
) -> int:
    """Return the highest `rank` whose cumulative `cost` is at most `budget`, or 0 if there is none.

    Ranks must come from `rank_top_n`, and costs must be non-null and non-negative. Prefix sums over
    rank segments locate the one that exceeds the budget, and only that one is summed row by row.
    """
    rank = col("rank")
    segment = expr(f"(rank - 1) DIV {segment_rows}").alias("segment")
    costs = ranked.filter(rank.isNotNull()).select(segment, rank, cost.alias("cost"))
    last_rank = 0
    segment_totals = costs.groupBy("segment").agg(F.sum("cost"), F.max(rank))
    for segment_id, segment_cost, max_rank in sorted(segment_totals.collect()):
        if segment_cost > budget:
            cumulative_cost = (
                F.sum("cost")
                .over(Window.partitionBy("segment").orderBy(rank))
                .alias("spent")
            )
            running_totals = costs.filter(col("segment") == segment_id).select(
                cumulative_cost
            )
            return last_rank + running_totals.filter(col("spent") <= budget).count()
        last_rank = max_rank
        budget = budget - segment_cost
    return last_rank


def build_segmented_runs(
    keyed_df: DataFrame, n_rows: int, n_segments: int, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Sort `row` and `key` into materialized runs, make the keys unique, and add `segment`."""
    sorted_df = keyed_df.coalesce(n_segments).sortWithinPartitions("key")
    unique_key = struct(
        col("key").alias("value"), monotonically_increasing_id().alias("place")
    )
    # Materialize the runs so the generated ids stay stable when a lost task is retried.
    runs = stage(sorted_df.withColumn("key", unique_key))
    splitters = _select_splitters(runs, n_rows, n_segments, segment_rows)
    runs = runs.withColumn("segment", lit(0))
    segment = col("segment")
    for power in reversed(range(n_segments.bit_length())):
        exceeds_splitter = get(splitters, segment + (2**power - 1)) < col("key")
        runs = runs.withColumn(
            "segment", when(exceeds_splitter, segment + 2**power).otherwise(segment)
        )
    return runs


def _rank_by_segments(
    keyed_df: DataFrame, n_rows: int, limit: int, target_size: int, segment_rows: int
) -> DataFrame:
    """Return each `row` with its `rank`, using segments of about `target_size` rows."""
    n_segments = min(
        math.ceil(n_rows / target_size), math.isqrt(n_rows // _MIN_SAMPLE_STRIDE)
    )
    if n_segments <= 1:
        single_segment = keyed_df.repartition(1).withColumn(
            "segment", spark_partition_id()
        )
        return _merge_segments(
            single_segment.withColumn("before", lit(0).cast("bigint")), limit
        )

    runs = build_segmented_runs(keyed_df, n_rows, n_segments, segment_rows)
    segments, sizes = zip(*sorted(runs.groupBy("segment").count().collect()))
    offsets = [
        pair for pair in zip(segments, accumulate(sizes, initial=0)) if pair[1] < limit
    ]
    # Safe to broadcast: one row per segment, and there are fewer than sqrt(n_rows) segments.
    offsets_df = broadcast(
        create_literal_table(keyed_df.sparkSession, offsets, "segment int, before long")
    )
    unranked = runs.join(offsets_df, "segment", "left_anti").select("row")
    ranked = _merge_segments(runs.join(offsets_df, "segment"), limit)
    return ranked.unionByName(unranked, allowMissingColumns=True)


def _select_splitters(
    runs: DataFrame, n_rows: int, n_segments: int, segment_rows: int
) -> Column:
    """Return a sorted array of fewer than `n_segments` splitter keys.

    The sample has about `n_segments ** 2` rows. It is ranked recursively with the same algorithm,
    so it does not need to fit in a single task either.
    """
    stride = max(n_rows // n_segments**2, _MIN_SAMPLE_STRIDE)
    is_sampled = (col("key.place") % _ROW_IDS_PER_RUN + 1) % stride == 0
    sample = runs.filter(is_sampled).select(col("key").alias("row"), "key")
    n_sampled = sample.count()
    spacing = max(math.ceil(n_sampled / n_segments), 1)
    rank = col("rank")
    splitters = (
        _rank_by_segments(sample, n_sampled, n_sampled, segment_rows, segment_rows)
        .filter((rank % spacing == 0) & (rank < n_sampled))
        .agg(sort_array(collect_list("row")).alias("splitters"))
    )
    # Collect the splitters so their query is not replanned at every step of the binary search.
    return runs.sparkSession.createDataFrame(
        splitters.toArrow(), splitters.schema
    ).scalar()


def _merge_segments(segments: DataFrame, limit: int) -> DataFrame:
    """Shuffle and rank each segment. The window sort merges its runs, spilling to disk if needed."""
    rank = col("before") + row_number().over(
        Window.partitionBy("segment").orderBy("key")
    )
    return segments.select("row", when(rank <= limit, rank).alias("rank"))
