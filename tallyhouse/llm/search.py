"""Exact top-k inner product search using the Three-Phase Uniform Threshold (TPUT) algorithm.

An inner product is the sum of the partial products over m slices of the dimensions, so each slice
gives each query a list of partial scores, distributed across tasks.

1. Each task reports the top entries of its lists. The k-th best total among those rows is a
   cutoff: a lower bound on the scores of the true top k.
2. The cutoffs are broadcast. A row can reach a cutoff only if it scores at least cutoff / m in
   some list, so tasks select only those rows as candidates.
3. Exact totals are computed for the candidates, and the top k are kept. A task holds all lists for
   its rows, so it computes the totals locally and emits only k rows per query.
"""

import functools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    transform,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.llm.arrays import ranges
from tallyhouse.llm.tasks import prepare_workers
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources.workspace import create_temp_folder, stage

_MAX_SCORES_PER_BATCH = 1 << 21
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max
_MAX_CONCURRENT_BLOCKS = 4
_MATCH_SCHEMA = "query_no bigint, query_id bigint, vec_id bigint, score bigint"
_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class QueryBlock:
    """A matrix of query vectors, with the cutoff score and id of each query's k-th best match."""

    ids: np.ndarray
    matrix: np.ndarray
    k: int
    n_lists: int
    cutoffs: np.ndarray
    cutoff_ids: np.ndarray

    def partial_scores(self, vectors: pa.Array) -> list[np.ndarray]:
        """Return a queries-by-vectors score matrix for each slice of the dimensions."""
        n_dims = self.matrix.shape[1]
        rows = _to_padded_matrix(vectors, n_dims)
        # Floats are exact only up to 2**53; beyond 2**63, arbitrary-precision integers are needed.
        score_bound = _max_abs_value(self.matrix) * _max_abs_value(rows) * n_dims
        result_dtype = np.int64 if score_bound < 2**63 else object
        compute_dtype = float if score_bound < 2**53 else result_dtype
        queries, rows = self.matrix.astype(compute_dtype), rows.astype(compute_dtype)
        slices = pairwise(n_dims * i // self.n_lists for i in range(self.n_lists + 1))
        return [
            (queries[:, start:end] @ rows[:, start:end].T).astype(result_dtype)
            for start, end in slices
        ]


type Phase = Callable[[QueryBlock, list[np.ndarray], np.ndarray], np.ndarray]


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if x is null or not finite.

    Raises an error if the result does not fit in 64 bits.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = raise_error(
            format_string("The component %s is too large", component)
        )
        quantized = when(F.abs(scaled) < 2.0**63, floor(scaled))
        return quantized.when(F.abs(component) < math.inf, overflow_error)

    return transform(vector, quantize_component)


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_lists: int = 2,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` rows by inner product as `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need an integer `id_col` and an integer array `vector_col`; other columns are
    ignored. A query never matches its own id, and ties go to the smaller id. If there are fewer
    than `k` candidates, all are returned, so empty input returns no rows. Rows with a null id,
    vector or component are skipped. Shorter vectors are zero-padded. Rows are deduplicated by id,
    keeping the vector that sorts first. Scores are exact for vectors of any magnitude; an error is
    raised only if a returned score does not fit in 64 bits.

    Queries are broadcast in blocks of about `queries_per_block`, a few at a time. Each block scans
    the vectors twice without shuffling them. Increasing `n_lists` only loosens the threshold.
    """
    if min(k, n_lists, queries_per_block) < 1:
        raise ValueError("k, n_lists and queries_per_block must be positive")
    spark = vectors.sparkSession
    prepare_workers(spark)
    # Only the first k identical vectors can be returned, plus one more if the query is among them.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = _prepare_vectors(vectors, id_col, vector_col).withColumn(
        "copy", duplicate_rank
    )
    staged_vectors = stage(
        candidates.filter(col("copy") <= k + 1)
        .drop("copy")
        .repartition(get_shuffle_partitions(spark), "vec_id")
    )
    staged_queries = stage(_prepare_vectors(queries, id_col, vector_col))
    n_blocks = math.ceil(staged_queries.count() / queries_per_block)
    output_dir = create_temp_folder(spark, "matches")

    def process_block(block_id: int) -> None:
        block = staged_queries.filter(
            pmod(xxhash64("vec_id"), lit(n_blocks)) == block_id
        ).toArrow()
        if block.num_rows:
            _search_block(staged_vectors, block, k, n_lists, f"{output_dir}/{block_id}")

    run_concurrently(spark, process_block, range(n_blocks), _MAX_CONCURRENT_BLOCKS)
    return (
        spark.read.schema(_RESULT_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(output_dir)
    )


def list_heads(
    block: QueryBlock, lists: list[np.ndarray], ids: np.ndarray
) -> np.ndarray:
    """Phase 1: return a per-query mask of the rows among the top entries of any list."""
    # Take k + 1 entries because the query's own row may be one of them.
    mask = np.zeros(lists[0].shape, bool)
    depth = min(block.k + 1, len(ids))
    for scores in lists:
        np.put_along_axis(
            mask, np.argpartition(scores, -depth)[:, -depth:], True, axis=1
        )
    return mask


def over_threshold(
    block: QueryBlock, lists: list[np.ndarray], ids: np.ndarray
) -> np.ndarray:
    """Phase 2: return a per-query mask of the rows that reach cutoff / `n_lists` in any list."""
    # A row with a larger id than the cutoff match loses ties, so it must score strictly higher.
    win_threshold = (block.cutoffs // block.n_lists + 1)[:, None]
    tie_threshold = win_threshold - (block.cutoffs % block.n_lists == 0)[:, None]
    wins_tie = ids <= block.cutoff_ids[:, None]
    meets_threshold = functools.reduce(np.maximum, lists) >= np.where(
        wins_tie, tie_threshold, win_threshold
    )
    return meets_threshold | (block.cutoffs == _LOWEST)[:, None]


def resolve(
    block: QueryBlock, phase: Phase, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Phase 3: yield each query's partition-local top k by total among rows selected by `phase`.

    Totals that overflow 64 bits are clamped to the int64 range.
    """
    top_k = np.empty((3, 0), np.int64)
    min_scores = block.cutoffs.copy()
    for batch in _slice_batches(block, batches):
        ids, lists = batch["vec_id"].to_numpy(), block.partial_scores(batch["vector"])
        query_indices, row_indices = selected = np.nonzero(phase(block, lists, ids))
        totals = (
            sum(scores[selected] for scores in lists)
            .clip(_LOWEST, _HIGHEST)
            .astype(np.int64)
        )
        is_candidate = (totals >= min_scores[query_indices]) & (
            ids[row_indices] != block.ids[query_indices]
        )
        top_k = np.hstack(
            [
                top_k,
                np.stack([query_indices, ids[row_indices], totals])[:, is_candidate],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = ranges(1, np.bincount(top_k[0]))
        min_scores[top_k[0, ranks == block.k]] = top_k[2, ranks == block.k]
        top_k = top_k[:, ranks <= block.k]
    columns = [top_k[0], block.ids[top_k[0]], top_k[1], top_k[2]]
    yield pa.record_batch(columns, ["query_no", "query_id", "vec_id", "score"])


def _search_block(
    rows: DataFrame, queries: pa.Table, k: int, n_lists: int, output_path: str
) -> None:
    vectors = queries["vector"].combine_chunks()
    matrix = _to_padded_matrix(vectors, pc.max(pc.list_value_length(vectors)).as_py())
    cutoffs = np.full(len(matrix), _LOWEST)
    cutoff_ids = np.full(len(matrix), _HIGHEST)
    block = QueryBlock(
        queries["vec_id"].to_numpy(), matrix, k, n_lists, cutoffs, cutoff_ids
    )
    with _find_top_k_matches(rows, block, list_heads) as initial_matches:
        kth_matches = initial_matches.filter(col("rank") == k).collect()
    for match in kth_matches:
        cutoffs[match.query_no], cutoff_ids[match.query_no] = match.score, match.vec_id

    error_message = format_string(
        "The score of %d for query %d exceeds 64 bits", "vec_id", "query_id"
    )
    overflows = col("score").isin(_LOWEST, _HIGHEST)
    score = (
        when(overflows, raise_error(error_message))
        .otherwise(col("score"))
        .alias("score")
    )
    with _find_top_k_matches(rows, block, over_threshold) as matches:
        matches.select("query_id", "rank", "vec_id", score).write.parquet(output_path)


@contextmanager
def _find_top_k_matches(
    rows: DataFrame, block: QueryBlock, phase: Phase
) -> Iterator[DataFrame]:
    """Yield each query's top k rows selected by `phase`, destroying the block's broadcast on exit."""
    broadcast_block = rows.sparkSession.sparkContext.broadcast(block)
    rank_window = Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    try:
        matches = rows.mapInArrow(
            lambda batches: resolve(broadcast_block.value, phase, batches),
            _MATCH_SCHEMA,
        )
        yield matches.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= block.k
        )
    finally:
        broadcast_block.destroy()


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        named(id_col).cast("bigint").alias("vec_id"),
        named(vector_col).cast("array<bigint>").alias("vector"),
    )
    vectors = vectors.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _slice_batches(
    block: QueryBlock, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_rows = max(_MAX_SCORES_PER_BATCH // (len(block.ids) * block.n_lists), 1)
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def _to_padded_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to `n_dims` components."""
    truncated = pc.list_slice(vectors, 0, max(n_dims, 1))
    matrix = np.zeros((len(truncated), max(n_dims, 1)), np.int64)
    has_value = (
        np.arange(matrix.shape[1]) < pc.list_value_length(truncated).to_numpy()[:, None]
    )
    matrix[has_value] = truncated.flatten().to_numpy()
    return matrix[:, :n_dims]


def _max_abs_value(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
