"""Exact substring deduplication using a distributed sparse suffix array.

Map tasks sort the anchored suffixes of their texts into runs, partition them by a hash of the
leading bytes, and shuffle the front-coded partitions. Reducers merge them with loser trees that
skip known common prefixes, and derive the repeats from those prefixes. Hashes are used only for
partitioning.

A large corpus is merged in several levels. Each level splits a run into at most `fan_out`
partitions and merges about as many. This keeps partitions large and trees small, and deduplicates
copies of a passage at every level instead of sending them all to one task.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    sort_array,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.llm import suffix_sort
from tallyhouse.llm.anchors import fit_anchor_model
from tallyhouse.llm.arrays import mix64, find_run_starts
from tallyhouse.llm.tasks import prepare_workers, records
from tallyhouse.sources.workspace import stage

_MAX_WINDOW = 8192
_RUN_SCHEMA = "bucket bigint, team bigint, tails binary, shared binary, places binary, repeats binary"
_SPAN_SCHEMA = "id bigint, start int, end int"


@dataclass(frozen=True)
class _MergeTopology:
    """Multi-level merge layout. Per level, `bucket` gains a base-`fan_out` digit and `team` loses one."""

    window: int
    gram: int
    n_levels: int
    fan_out: int

    def deal(self, routing_hashes: np.ndarray, level: int) -> list[np.ndarray]:
        """Group the indices of `routing_hashes` by their target partition at this level."""
        partition_ids = routing_hashes // self.fan_out**level % self.fan_out
        return suffix_sort.group_indices_by_partition(partition_ids, self.fan_out)

    def exchange(self, runs: DataFrame, level: int) -> DataFrame:
        """Repartition so that each (`bucket`, `team`) pair is merged by its own task at this level."""
        partition_id = col("bucket") * self.fan_out ** (self.n_levels - level) + col(
            "team"
        )
        return runs.repartitionById(
            self.fan_out**self.n_levels, partition_id.cast("int")
        )


def remove_repeats(
    docs: DataFrame,
    window: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    run_keys: int = 150_000,
    fan_out: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `removed` spans and the `kept` bytes of its UTF-8 text.

    A byte is removed if it lies in a sequence of `window` bytes that also starts earlier, either in
    a document with a smaller integer id or in the same document. Windows are matched against the
    original input and never cross documents. `removed` lists the maximal spans as `start` and
    exclusive `end`. `kept` is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty, texts are never truncated, and empty input returns no rows.
    Duplicate rows count as one document and get the same result. Rows with a null id, and
    conflicting texts under one id, cannot be ordered and are left intact. Other columns are ignored.
    `run_keys` (the number of suffixes a task holds at once) and `fan_out` affect only performance.
    """
    df = docs.select(
        named(id_col).cast("bigint").alias("id"),
        coalesce(named(text_col), lit("")).cast("binary").alias("text"),
    )
    non_null_df = df.filter(col("id").isNotNull())
    digest = xxhash64("text")
    conflict_flags = non_null_df.groupBy("id").agg(
        (F.min(digest) != F.max(digest)).alias("differ")
    )
    valid_df = non_null_df.join(
        stage(conflict_flags.filter("differ")), "id", "left_anti"
    )
    spans = find_repeated_spans(valid_df, window, run_keys, fan_out)
    spans_by_doc = spans.groupBy("id").agg(
        sort_array(collect_list("start")).alias("starts"),
        sort_array(collect_list("end")).alias("ends"),
    )
    # Compress texts before joining them to spans; this saves a third over the fast shuffle codec.
    compressed_df = df.select(
        "id",
        length("text").cast("bigint").alias("n_bytes"),
        arrow_udf(_compress_texts, "binary")("text").alias("text"),
    )
    # Merge spans: with starts and ends sorted separately, a start past the previous end marks a gap.
    return (
        compressed_df.join(spans_by_doc, "id", "left")
        .selectExpr(
            "id",
            "n_bytes",
            "text",
            "coalesce(filter(starts, (at, n) -> n = 0 OR at > ends[n - 1]), array()) AS start",
            "coalesce(filter(ends, (at, n) -> nvl(at < get(starts, n + 1), true)), array()) AS end",
        )
        .select(
            col("id").alias("doc_id"),
            "n_bytes",
            arrays_zip("start", "end").alias("removed"),
            arrow_udf(_remove_spans, "binary")("text", "start", "end").alias("kept"),
        )
    )


def find_repeated_spans(
    texts: DataFrame, window: int, run_keys: int, fan_out: int
) -> DataFrame:
    """Return possibly overlapping spans covering repeated windows, given `id` and binary `text`."""
    if not 1 <= window <= _MAX_WINDOW or run_keys < 1 or fan_out < 2:
        raise ValueError(
            f"Need 1 <= window <= {_MAX_WINDOW}, run_keys >= 1 and fan_out >= 2"
        )
    spark = texts.sparkSession
    prepare_workers(spark)
    anchor_model = fit_anchor_model(texts, window)
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_runs = max(
        math.ceil(2 * n_bytes / (window - anchor_model.gram + 2) / run_keys), 1
    )
    n_levels = max(math.ceil(math.log(n_runs, fan_out)), 1)
    network = _MergeTopology(
        window, anchor_model.gram, n_levels, math.ceil(n_runs ** (1 / n_levels))
    )

    broadcast_model = spark.sparkContext.broadcast(anchor_model)
    runs = texts.mapInArrow(
        partial(_sort_locally, network, broadcast_model, run_keys), _RUN_SCHEMA
    )
    for level in range(1, n_levels):
        shuffled = network.exchange(runs, level)
        runs = shuffled.mapInArrow(
            partial(_merge_and_repartition, network, level), _RUN_SCHEMA
        )
    return network.exchange(runs, n_levels).mapInArrow(
        partial(_merge_and_emit_spans, network), _SPAN_SCHEMA
    )


def _sort_locally(
    network: _MergeTopology,
    anchoring: Broadcast,
    run_keys: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Route duplicates with the key they repeat. A suffix's partition is then independent of the
    # other suffixes in its run, which keeps partitioning deterministic across task retries.
    merge_group = TaskContext.get().partitionId() % network.fan_out ** (
        network.n_levels - 1
    )
    for keys, locations in suffix_sort.iter_anchored_keys(
        batches, anchoring.value, run_keys
    ):
        for bucket, indices in enumerate(
            network.deal(suffix_sort.compute_routing_hashes(keys, network.gram), 0)
        ):
            if len(indices):
                run = suffix_sort.build_sorted_run(
                    [keys[i] for i in indices.tolist()], locations[indices]
                )
                yield _part(bucket, merge_group, *run.without_copies())


def _merge_and_repartition(
    network: _MergeTopology, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket, merge_group, run, repeats in _merge_runs_by_group(batches):
        key_partitions = network.deal(
            suffix_sort.compute_routing_hashes(run.keys, network.gram), level
        )
        repeat_partitions = network.deal(mix64(repeats["id"].astype(np.uint64)), level)
        for digit, (key_indices, repeat_indices) in enumerate(
            zip(key_partitions, repeat_partitions)
        ):
            if len(key_indices) or len(repeat_indices):
                partition_key = (
                    bucket * network.fan_out + digit,
                    merge_group // network.fan_out,
                )
                yield _part(
                    *partition_key, run.take(key_indices), repeats[repeat_indices]
                )


def _merge_and_emit_spans(
    network: _MergeTopology, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, run, repeats in _merge_runs_by_group(batches):
        partial_repeats = suffix_sort.find_repeated_windows(
            run, network.window, network.gram
        )
        yield _locations_to_spans(np.concatenate([repeats, partial_repeats]))


def _locations_to_spans(locations: np.ndarray) -> pa.RecordBatch:
    """Merge overlapping locations into spans, since periodic text yields one location per period."""
    locations = locations[np.lexsort((locations["start"], locations["id"]))]
    ids = locations["id"]
    starts = locations["start"]
    ends = locations["start"] + locations["length"]
    first_indices = find_run_starts(ids, np.cumsum(starts > np.roll(ends, 1)))
    return pa.record_batch(
        {
            "id": ids[first_indices],
            "start": starts[first_indices],
            "end": np.maximum.reduceat(ends, first_indices),
        }
    )


def _merge_runs_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield (bucket, merge group, merged run, repeats found so far) for each `bucket` and `team`."""
    runs = defaultdict(list)
    known_repeats = defaultdict(list)
    for record in records(batches):
        partition_key = record.pop("bucket"), record.pop("team")
        known_repeats[partition_key].append(
            suffix_sort.unpack_array(record.pop("repeats"), suffix_sort.LOCATION_DTYPE)
        )
        runs[partition_key].append(suffix_sort.PackedRun(**record))
    for partition_key in list(runs):
        run, duplicates = suffix_sort.merge_packed(runs.pop(partition_key))
        yield *partition_key, run, np.concatenate(
            [duplicates, *known_repeats.pop(partition_key)]
        )


def _part(
    bucket: int, merge_group: int, run: suffix_sort.Run, repeats: np.ndarray
) -> pa.RecordBatch:
    payload = suffix_sort.pack_run(run)._asdict() | {
        "repeats": suffix_sort.pack_array(repeats)
    }
    return pa.RecordBatch.from_pylist(
        [{"bucket": bucket, "team": merge_group, **payload}]
    )


def _compress_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.to_pylist()), pa.binary()
    )


def _remove_spans(compressed: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    texts = map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    deduplicated = [
        b"".join(
            text[start:end]
            for start, end in zip([0, *span_ends], [*span_starts, len(text)])
        )
        for text, span_starts, span_ends in zip(
            texts, starts.to_pylist(), ends.to_pylist()
        )
    ]
    return pa.array(deduplicated, pa.binary())
