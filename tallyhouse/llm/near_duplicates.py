"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

DartMinHash signatures are split into LSH bands, and texts with a matching band share a bucket. Two
texts in a bucket get an edge if their exact similarity meets the threshold, and the clusters are
the connected components. Candidate pairs are never materialized, and bucket size is not capped:

1. Compare the members of each bucket in bounded-size blocks, replicating the bucket's
   representative (its smallest id) to every block. This fully resolves buckets that fit in one
   block, and merges a very large group of near-duplicates in linear time.
2. If a larger bucket still contains several clusters, compare the members outside its largest
   cluster with all other members, one block pair at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.llm.arrays import (
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_row_indices,
    find_run_starts,
)
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.darts import compute_signatures
from tallyhouse.llm.membership import with_bloom_filter_match
from tallyhouse.llm.tasks import map_texts, records, sanitize_text
from tallyhouse.llm.words import hash_shingles
from tallyhouse.operators.skew import join_lookups
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import stage

_TILE_KEYS = ("cell", "block", "other_block")


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity, LSH and block size settings for near-duplicate detection.

    A pair with similarity s shares a bucket with probability 1 - (1 - s ** band_size) ** n_bands,
    which is 0.9999 at the default threshold. A block holds about `block_bytes` of text and at most
    about `block_texts` texts; neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_size: int = 5
    block_bytes: int = 2 << 20
    block_texts: int = 1024


def near_duplicate_classes(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per integer id, with `doc_id` and its cluster's smallest id as `class_id`.

    Shingles are built from lowercased alphanumeric words, or from single characters in scripts
    without spaces, and cover the full text regardless of length. A shingle that occurs n times has
    weight 1 + ln n, so a heavily repeated phrase cannot make unrelated texts look similar.

    A text with too few words forms a single shingle. A text with no words matches only identical
    texts, with null treated as empty. Rows that share an id count as one document, which matches
    anything that any of its texts matches. Rows with a null id and all other columns are ignored.
    Empty input returns no rows.
    """
    df = docs.select(
        named(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    df = df.filter(col("id").isNotNull())
    min_size = settings.block_bytes // settings.block_texts
    sketches = stage(
        df.select(
            "id",
            _hash_text().alias("digest"),
            greatest(octet_length("text"), lit(min_size)).alias("size"),
            map_texts(df, "text", "array<bigint>", partial(band_keys, settings)).alias(
                "bands"
            ),
        )
    )
    unique_sketches = stage(
        sketches.groupBy("digest", "size", "bands").agg(F.min("id").alias("id"))
    )
    canonical_ids = unique_sketches.select("digest", col("id").alias("original"))
    exact_matches = join_lookups(
        sketches.select("id", "digest"), {"digest": canonical_ids}
    )
    components = _cluster_duplicates(
        df, unique_sketches, exact_matches.select("id", "original"), settings
    )
    clusters = _with_class_id(sketches.select("id").distinct(), components)
    return clusters.select(col("id").alias("doc_id"), "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each cluster.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are
    always kept. Only rows that might be dropped are shuffled.
    """
    clusters = near_duplicate_classes(docs, settings, id_col, text_col)
    ids_to_drop = stage(
        clusters.filter(col("doc_id") != col("class_id")).selectExpr("doc_id AS id")
    )
    df = docs.select(named(id_col).cast("bigint").alias("id"), struct("*").alias("row"))
    repeated_ids = df.groupBy("id").count().filter(col("count") > 1).select("id")
    flagged = with_bloom_filter_match(df, stage(ids_to_drop.union(repeated_ids)))
    is_candidate = col("is_likely") & col("id").isNotNull()
    row_num = row_number().over(Window.partitionBy("id").orderBy(col("row")[text_col]))
    ranked = (
        flagged.filter(is_candidate)
        .join(ids_to_drop, "id", "anti")
        .withColumn("repeat", row_num)
    )
    return (
        flagged.filter(~is_candidate)
        .select("row.*")
        .union(ranked.filter("repeat = 1").select("row.*"))
    )


def band_keys(
    settings: NearDuplicateSettings, texts: Sequence[str]
) -> list[np.ndarray]:
    """Return the LSH band hashes of each text, or an empty array for a text with no words."""
    shingles, weights, text_indices = _compute_weighted_shingles(
        texts, settings.shingle_words
    )
    signature_size = settings.n_bands * settings.band_size
    signatures = compute_signatures(
        shingles, weights, text_indices, len(texts), signature_size
    )
    keys = mix64(signatures.reshape(len(texts), settings.n_bands, -1).sum(axis=2)).view(
        np.int64
    )
    return [
        row if has_words else row[:0]
        for row, has_words in zip(keys, signatures.any(axis=1))
    ]


def merge_similar_clusters(
    settings: NearDuplicateSettings,
    texts: Sequence[str],
    bands: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Return a block's cluster labels after merging similar texts that share a band.

    A pair is skipped if it is already in the same cluster or its total weights rule out a match.
    """
    shingles, weights, text_indices = _compute_weighted_shingles(
        texts, settings.shingle_words
    )
    unique_shingles, shingles = np.unique(shingles, return_inverse=True)
    lengths = np.bincount(text_indices, minlength=len(texts))
    offsets = lengths_to_offsets(lengths)
    totals = np.bincount(text_indices, weights, len(texts))
    labels = labels.copy()
    current_weights = np.zeros(len(unique_shingles))
    for i in range(1, len(texts)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        upper_bound = np.minimum(totals[candidates], totals[i]) / np.maximum(
            totals[candidates], totals[i]
        )
        candidates = candidates[
            (upper_bound >= settings.threshold)
            & (bands[candidates] == bands[i]).any(axis=1)
        ]
        if not len(candidates):
            continue
        current = slice(*offsets[i : i + 2])
        candidate_positions = ranges(offsets[candidates], lengths[candidates])
        current_weights[shingles[current]] = weights[current]
        overlaps = np.minimum(
            current_weights[shingles[candidate_positions]], weights[candidate_positions]
        )
        current_weights[shingles[current]] = 0
        intersection = np.add.reduceat(
            overlaps, lengths_to_offsets(lengths[candidates])[:-1]
        )
        matches = candidates[
            intersection / (totals[i] + totals[candidates] - intersection)
            >= settings.threshold
        ]
        labels_to_merge = np.append(labels[matches], labels[i])
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels


def _cluster_duplicates(
    df: DataFrame,
    unique_sketches: DataFrame,
    exact_edges: DataFrame,
    settings: NearDuplicateSettings,
) -> DataFrame:
    """Find connected components over `exact_edges` and edges between similar `unique_sketches`."""
    band_entries = unique_sketches.select("id", "size", explode("bands").alias("band"))
    buckets = band_entries.groupBy("band").agg(
        F.min("id").alias("cell"), F.max("id").alias("last")
    )
    shared_buckets = stage(buckets.filter(col("cell") != col("last")).drop("last"))
    members = stage(join_lookups(band_entries, {"band": shared_buckets}))
    candidates = stage(
        unique_sketches.join(members.select("id").distinct(), "id", "semi").drop("size")
    )
    prefiltered = (
        with_bloom_filter_match(df, candidates).filter("is_likely").drop("is_likely")
    )
    with_digest = prefiltered.join(candidates, "id")
    texts = stage(
        with_digest.filter(_hash_text() == col("digest")).drop("digest").distinct()
    )

    # Group buckets with the same representative into one cell, so its texts are shuffled only once.
    cells = members.select("cell", "id", "size").distinct()
    block_counts = stage(
        cells.groupBy("cell").agg(
            _compute_block_count(col("size"), settings).alias("n")
        )
    )
    initial_edges = _find_cluster_edges(
        _build_representative_tiles(cells, block_counts), texts, settings
    )
    components = connected_components(initial_edges.union(exact_edges))

    split_cells = stage(block_counts.filter(col("n") > 1).select("cell"))
    if split_cells.isEmpty():
        return components
    unresolved = stage(
        _with_class_id(
            join_lookups(members, {"cell": split_cells}).drop("cell"), components
        )
    )
    new_edges = stage(
        _find_cluster_edges(
            _build_cross_cluster_tiles(unresolved, settings), texts, settings
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _build_representative_tiles(cells: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Hash-partition each cell into blocks, replicating its representative to every block."""
    blocks = when(col("id") == col("cell"), sequence(lit(0), col("n") - 1))
    return join_lookups(cells, {"cell": block_counts}).select(
        "cell",
        explode(blocks.otherwise(array(_assign_block("n")))).alias("block"),
        lit(0).alias("other_block"),
        "id",
        col("id").alias("class_id"),
    )


def _build_cross_cluster_tiles(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Build block pairs covering every pair in a bucket with at least one non-core member.

    The core is the bucket's largest cluster, and buckets with the same core form one cell. Non-core
    blocks are numbered before core blocks, and are paired with themselves and every later block.
    """
    mixed_buckets = (
        members.groupBy("band", "class_id")
        .count()
        .groupBy("band")
        .agg(
            F.max(struct("count", "class_id")).alias("core"),
            count("*").alias("n_classes"),
        )
        .filter(col("n_classes") > 1)
        .select("band", col("core.class_id").alias("cell"))
    )
    cells = stage(
        join_lookups(members, {"band": stage(mixed_buckets)}).drop("band").distinct()
    )
    in_core = col("class_id") == col("cell")
    block_counts = cells.groupBy("cell").agg(
        _compute_block_count(when(in_core, col("size")), settings).alias("n_core"),
        _compute_block_count(when(~in_core, col("size")), settings).alias("n_outside"),
    )
    n_outside = col("n_outside")
    block_id = when(in_core, n_outside + _assign_block("n_core")).otherwise(
        _assign_block("n_outside")
    )
    n_partners = when(in_core, n_outside).otherwise(n_outside + col("n_core"))
    return (
        join_lookups(cells, {"cell": stage(block_counts)})
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {
                "block": least(block_id, "partner"),
                "other_block": greatest(block_id, "partner"),
            }
        )
        .select(*_TILE_KEYS, "id", "class_id")
    )


def _find_cluster_edges(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare the texts in each tile and return edges between clusters that should be merged."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        edges = [np.empty((2, 0), np.int64)]
        for _, tile in groupby(records(batches), itemgetter(*_TILE_KEYS)):
            tile_texts, bands, labels = zip(
                *map(itemgetter("text", "bands", "class_id"), tile)
            )
            old_labels = np.array(labels)
            new_labels = merge_similar_clusters(
                settings, tile_texts, np.array(bands), old_labels
            )
            edges.append(
                np.stack([old_labels, new_labels])[:, old_labels != new_labels]
            )
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])

    return (
        join_lookups(tiles, {"id": texts})
        .repartition(get_shuffle_partitions(tiles.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(find_partition_edges, "a bigint, b bigint")
    )


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.toDF("id", "class_id"), "id", "left")
    return joined.withColumn("class_id", coalesce("class_id", "id"))


def _hash_text() -> Column:
    return unhex(sha2("text", 256))


def _compute_block_count(size: Column, settings: NearDuplicateSettings) -> Column:
    return ceil(F.sum(size) / settings.block_bytes)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("id"), col(block_count_col))


def _compute_weighted_shingles(
    texts: Sequence[str], shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, weights and text indices of each text's distinct shingles."""
    shingles, lengths = hash_shingles(texts, shingle_words)
    for text_shingles in np.split(shingles, lengths_to_offsets(lengths)[1:-1]):
        text_shingles.sort()
    text_indices = lengths_to_row_indices(lengths)
    run_starts = find_run_starts(shingles, text_indices)
    return (
        shingles[run_starts],
        1 + np.log(np.diff(run_starts, append=len(shingles))),
        text_indices[run_starts],
    )
