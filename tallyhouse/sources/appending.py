"""Incremental batch appends to clustered tables, without rewriting existing data.

Each batch is written as a part with its own buckets and overflow. A versioned manifest lists the
parts, and their buckets are read as one bucketed table, so joins still need no shuffle. A key
becomes hot once its row count across all parts exceeds the limit. Its existing rows stay in place
until compaction, but are read as part of the overflow. Concurrent writers are not supported.
"""

import json
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.clustered import (
    MAX_HOT_KEYS,
    Clustered,
    Layout,
    count_rows_per_bucket,
    find_hot_keys,
    open_buckets,
    open_overflow,
    write_areas,
)
from tallyhouse.sources.filesystem import read_text, write_text
from tallyhouse.sources.versions import (
    find_latest_version,
    new_version,
    require_latest_version,
)

_MANIFEST_FILE = "manifest.json"


class _Manifest(NamedTuple):
    """Metadata for one committed version of a table.

    `parts` maps each part directory, oldest first, to the keys that were hot when it was written.
    `bucket_rows` holds the row count of each bucket, excluding hot keys.
    """

    columns: str
    key: str
    delivery: int
    parts: dict[str, list[str | None]]
    bucket_rows: list[int]


def append_clustered(
    df: DataFrame, folder: str, layout: Layout, batch_id: int
) -> Clustered:
    """Append `df` to the table under `folder`, creating it if needed, and return the table.

    Batch IDs must increase, as streaming micro-batch IDs do. A `batch_id` at or below the last
    committed one is treated as a replay and skipped. An interrupted append leaves the table
    unchanged. The schema, key and bucket count must stay the same. Existing keys are scanned only
    while a bucket exceeds `max_key_rows`; if that becomes common, compact into more buckets.
    """
    spark = df.sparkSession
    schema_ddl = df.schema.toNullable().toDDL()
    if find_latest_version(spark, f"{folder}/manifests") is None:
        return _add_part(df, folder, layout, batch_id, earlier=None)
    manifest = _read_manifest(spark, folder)
    spec = manifest.columns, manifest.key, len(manifest.bucket_rows)
    if spec != (schema_ddl, layout.key, layout.buckets):
        raise ValueError(
            f"The table under {folder} has these columns, key and buckets: {spec}"
        )
    if batch_id <= manifest.delivery:
        return _open_table(spark, folder, manifest)
    return _add_part(df, folder, layout, batch_id, manifest)


def read_appended(spark: SparkSession, folder: str) -> Clustered:
    """Read a snapshot of all committed batches under `folder`, from any session."""
    return _open_table(spark, folder, _read_manifest(spark, folder))


def compact_clustered(spark: SparkSession, folder: str, layout: Layout) -> Clustered:
    """Compact all parts into one, optionally with a different `layout`.

    Each part adds about one file per bucket. The old parts are retained for active readers.
    """
    manifest = _read_manifest(spark, folder)
    df = _open_table(spark, folder, manifest).rows
    return _add_part(df, folder, layout, manifest.delivery, earlier=None)


def _add_part(
    df: DataFrame, folder: str, layout: Layout, batch_id: int, earlier: _Manifest | None
) -> Clustered:
    spark = df.sparkSession
    existing = (
        _open_table(spark, folder, earlier)
        if earlier
        else Clustered(layout.key, df.limit(0))
    )
    batch = Clustered(layout.key, df).setting_aside(existing.hot_keys)
    batch_sizes = count_rows_per_bucket(df, layout)
    bucket_sizes = Counter(dict(enumerate(earlier.bucket_rows if earlier else ())))
    bucket_sizes += (
        count_rows_per_bucket(batch.buckets, layout)
        if existing.hot_keys
        else batch_sizes
    )

    non_hot = Clustered(layout.key, existing.buckets.union(batch.buckets))
    max_new_keys = MAX_HOT_KEYS - len(existing.hot_keys)
    new_hot_keys = frozenset(
        find_hot_keys(non_hot.buckets, layout, bucket_sizes)[:max_new_keys]
    )
    if new_hot_keys:
        bucket_sizes -= count_rows_per_bucket(
            non_hot.setting_aside(new_hot_keys).overflow, layout
        )
    new_part = batch.setting_aside(existing.hot_keys | new_hot_keys)
    with new_version(spark, f"{folder}/parts") as path:
        write_areas(new_part, path, layout, batch_sizes)

    parts = (earlier.parts if earlier else {}) | {
        path.rpartition("/")[2]: list(new_part.hot_keys)
    }
    bucket_rows = [bucket_sizes[bucket] for bucket in range(layout.buckets)]
    manifest = _Manifest(
        df.schema.toNullable().toDDL(), layout.key, batch_id, parts, bucket_rows
    )
    with new_version(spark, f"{folder}/manifests") as path:
        write_text(spark, f"{path}/{_MANIFEST_FILE}", json.dumps(manifest._asdict()))
    return _open_table(spark, folder, manifest)


def _read_manifest(spark: SparkSession, folder: str) -> _Manifest:
    path = require_latest_version(spark, f"{folder}/manifests")
    return _Manifest(**json.loads(read_text(spark, f"{path}/{_MANIFEST_FILE}")))


def _open_table(spark: SparkSession, folder: str, manifest: _Manifest) -> Clustered:
    layout = Layout(manifest.key, len(manifest.bucket_rows))
    parts_glob = f"{folder}/parts/{{{','.join(manifest.parts)}}}"
    buckets = open_buckets(spark, parts_glob, manifest.columns, layout)
    overflow_paths = [
        f"{folder}/parts/{part}" for part, keys in manifest.parts.items() if keys
    ]
    overflow = (
        open_overflow(spark, overflow_paths, manifest.columns)
        if overflow_paths
        else None
    )
    # Only keys that have been hot since the first part have no rows in any bucket.
    hot_keys_by_part = [*map(frozenset, manifest.parts.values())]
    table = Clustered(
        manifest.key, buckets, overflow, hot_keys_by_part[0], is_bucketed=True
    )
    return table.setting_aside(hot_keys_by_part[-1])
