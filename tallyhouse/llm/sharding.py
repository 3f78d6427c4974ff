"""Partition a corpus into size-limited shards using extendible hashing.

A shard is the set of rows whose key hashes share a bit prefix. Starting from a single shard,
only shards over the limit are split, on the next bit. As the corpus grows, rows therefore move
only out of shards that overflow. The implementation uses only DataFrame operations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.sources.versions import new_version
from tallyhouse.sources.workspace import stage

SHARD_COLUMNS = ("shard_id", "depth", "shard_rows", "shard_bytes", "oversized")

_HASH_BITS = 62
# Extra hash bits added per pass, beyond what evenly sized rows would need.
_SPARE_BITS = 2


@dataclass(frozen=True)
class DirectoryPage:
    """A directory page mapping each `cell` (a hash prefix of length `bits`) to its shard."""

    bits: int
    entries: DataFrame
    n_entries: int


def assign_shards(
    docs: DataFrame,
    max_bytes: int,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
    max_broadcast_entries: int = 4_000_000,
) -> DataFrame:
    """Add each row's `shard_id`, and its shard's `depth`, `shard_rows` and `shard_bytes`.

    In binary, `shard_id` is a 1 followed by the `depth` hash bits that its rows share. Row size is
    the UTF-8 byte length of the text, or 0 if null. Shards hold at most `max_bytes`, with one
    exception: rows with equal keys (including null keys) cannot be split, so if they alone exceed
    the limit they form a shard flagged `oversized`. Add a column to `keys` to split them.

    All rows are preserved, empty input gives empty output, and existing shard columns are replaced.
    Texts are not shuffled as long as every directory page is within `max_broadcast_entries`.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    size = coalesce(octet_length(named(text)), lit(0)).cast("bigint")
    key_hash = shiftrightunsigned(xxhash64(*map(named, keys)), 64 - _HASH_BITS).alias(
        "hash"
    )
    pages = build_directory(docs.select(key_hash, size.alias("size")), max_bytes)

    rows = docs.select(key_hash, struct(*map(named, docs.columns)).alias("row"))
    for page in pages:
        entries = page.entries.toDF(f"cell_{page.bits}", f"shard_{page.bits}")
        if page.n_entries <= max_broadcast_entries:
            entries = broadcast(entries)
        rows = rows.join(
            entries, _hash_prefix(page.bits) == col(f"cell_{page.bits}"), "left"
        )
    shard = coalesce(*[f"shard_{page.bits}" for page in pages])
    passthrough_cols = [
        col("row")[name].alias(name) for name in docs.drop(*SHARD_COLUMNS).columns
    ]
    return rows.select(
        *passthrough_cols, *[shard[name].alias(name) for name in SHARD_COLUMNS]
    )


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Publish the result of `assign_shards` partitioned by `shard_id`, and read it back.

    Rebalancing lets several tasks write an oversized shard.
    """
    spark = sharded.sparkSession
    with new_version(spark, folder) as path:
        sharded.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
            path
        )
    return (
        spark.read.schema(sharded.schema)
        .parquet(path)
        .select(*map(named, sharded.columns))
    )


def build_directory(sizes: DataFrame, max_bytes: int) -> list[DirectoryPage]:
    """Build the extendible hash directory from rows of `hash` and `size`.

    The first page covers all hashes. A cell that still overflows has no entry there and is
    deferred to a page with more bits, so one deep split does not double the whole directory.
    """
    pending, pages, min_depth = stage(sizes), [], 0
    largest_cell_bytes = pending.agg(F.sum("size")).first()[0] or 0
    while largest_cell_bytes is not None:
        required_bits = math.ceil(math.log2(max(largest_cell_bytes / max_bytes, 1)))
        bits = min(
            min_depth + required_bits + _SPARE_BITS * (len(pages) + 1), _HASH_BITS
        )
        cells = stage(_assign_cells_to_buckets(pending, min_depth, bits, max_bytes))
        overflows = col("shard").isNull()
        n_entries, largest_cell_bytes = cells.agg(
            count("shard"), F.max(when(overflows, col("n_bytes")))
        ).first()
        pages.append(
            DirectoryPage(
                bits, cells.filter(~overflows).select("cell", "shard"), n_entries
            )
        )
        pending = pending.join(
            cells.filter(overflows), _hash_prefix(bits) == col("cell"), "semi"
        )
        min_depth = bits + 1
    return pages


def _assign_cells_to_buckets(
    sizes: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Return each non-empty `cell`, its `n_bytes` and its shallowest bucket that needs no split."""
    cells = sizes.groupBy(_hash_prefix(bits).alias("cell")).agg(
        count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    ancestors = cells.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(bits)))
    ).withColumn("shard_id", expr(f"shiftright(cell + {1 << bits}L, {bits} - depth)"))
    candidate_buckets = (
        ancestors.groupBy("shard_id", "depth")
        .agg(
            F.sum("n_rows").alias("shard_rows"),
            F.sum("n_bytes").alias("shard_bytes"),
            (F.sum("n_bytes") > max_bytes).alias("oversized"),
            (F.min("lowest") == F.max("highest")).alias("one_key"),
        )
        .filter(~col("oversized") | col("one_key"))
    )
    shard = when(col("shard_rows").isNotNull(), struct(*SHARD_COLUMNS))
    return (
        ancestors.join(candidate_buckets, ["shard_id", "depth"], "left")
        .groupBy("cell", "n_bytes")
        .agg(F.min(shard).alias("shard"))
    )


def _hash_prefix(bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - bits)
