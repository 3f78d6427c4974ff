"""Importance resampling: sample the documents whose words best match a target dataset.

Word n-grams are hashed into a fixed number of buckets, and each bucket gets the log ratio of its
relative frequency in the target to that in the corpus. The log ratios fit in one small array, so
weights are computed by array lookup, without a join. Adding Gumbel noise to the weights and taking
the top k samples without replacement. Log ratios and noise are integers in thousandths of a nat,
so sums are exact and the sample is reproducible on any cluster.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    floor,
    lit,
    ln,
    sha2,
    struct,
)

from tallyhouse.functions.values import named
from tallyhouse.llm.regular_sampling import find_max_rank_within_budget, rank_top_n
from tallyhouse.llm.tasks import (
    MAX_CHUNK_CHARS,
    map_texts,
    prepare_workers,
    sanitize_text,
)
from tallyhouse.sources.workspace import stage

RESULT_COLUMNS = ("n_words", "n_features", "weight", "score", "rank")

_STEPS_PER_NAT = 1000
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)


@dataclass(frozen=True)
class ResamplingSettings:
    """Feature hashing and sampling settings.

    Features are word n-grams of each size in `ngram_widths`, hashed into `n_buckets` buckets. The
    sample size is `percent` percent of the documents with at least `min_words` words, rounded down.
    """

    ngram_widths: tuple[int, ...] = (1,)
    n_buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
    key: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `key`, `keep` and `RESULT_COLUMNS` for every row; `rank` is null for unsampled rows.

    `weight` is the mean log ratio over all features of the untruncated text, rounded down; `score`
    adds noise from a hash of the seed and the id. Null or empty text has no features and weight 0.
    Ties are broken by ascending id; a null id sorts first and hashes like an empty string.
    Duplicate rows are counted and ranked separately. An empty target is uniform over the buckets,
    and an empty corpus returns no rows. Result columns replace `keep` columns of the same name.
    """
    log_ratios = compute_bucket_log_ratios(docs, target, settings, text)
    metrics = map_texts(
        docs,
        text,
        "n_words bigint, n_features bigint, weight bigint",
        lambda texts: [
            _compute_importance_weight(doc_text, log_ratios, settings)
            for doc_text in texts
        ],
    )
    passthrough_cols = [
        name
        for name in dict.fromkeys([key, *keep])
        if name.lower() not in RESULT_COLUMNS
    ]
    weighted_df = docs.select(
        struct(*map(named, passthrough_cols)).alias("own"), metrics.alias("measures")
    )
    score = col("weight") + _gumbel_noise(named(key), settings.seed)
    scored_df = stage(
        weighted_df.select("own.*", "measures.*").withColumn("score", score)
    )

    is_eligible = col("n_words") >= settings.min_words
    eligible_df = scored_df.filter(is_eligible)
    sort_key = struct((-col("score")).alias("shortfall"), named(key).alias("id"))
    ranked_df = rank_top_n(
        eligible_df, sort_key, eligible_df.count() * settings.percent // 100
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )


def resample_documents(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
    key: str = "doc_id",
    text: str = "text",
    max_words: int | None = None,
) -> DataFrame:
    """Return the rows sampled by `rank_by_importance`, with all input and result columns.

    If `max_words` is set, the sample stops before the first document that would exceed that word
    budget; texts are never truncated. Texts are staged in the workspace, and only those near the
    top of the ranking are shuffled.
    """
    ranked_df = rank_by_importance(docs, target, settings, key, text, keep=docs.columns)
    sampled_df = ranked_df.filter(col("rank").isNotNull())
    if max_words is None:
        return sampled_df
    staged_df = stage(sampled_df)
    return staged_df.filter(
        col("rank") <= find_max_rank_within_budget(staged_df, col("n_words"), max_words)
    )


def compute_bucket_log_ratios(
    docs: DataFrame, target: DataFrame, settings: ResamplingSettings, text: str = "text"
) -> np.ndarray:
    """Compute each bucket's target-to-corpus log ratio over all features with add-one smoothing."""
    corpus_counts, target_counts = (
        _count_features_by_bucket(df, settings, text) + 1.0 for df in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.floor(_STEPS_PER_NAT * np.log(ratios)).astype(np.int64)


def _count_features_by_bucket(
    docs: DataFrame, settings: ResamplingSettings, text: str
) -> np.ndarray:
    """Count features per bucket. Tasks pre-aggregate, so a hot key shuffles one row per task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.n_buckets, np.int64)
        for batch in batches:
            for doc_text in batch.column(0).to_pylist():
                for _, buckets in _features(doc_text, settings):
                    np.add.at(counts, buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    prepare_workers(docs.sparkSession)
    partial_counts_df = docs.select(sanitize_text(text).alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = map(
        np.asarray, partial_counts_df.groupBy("bucket").sum("n").toArrow().columns
    )
    return np.bincount(buckets, totals, settings.n_buckets)


def _compute_importance_weight(
    text: str, log_ratios: np.ndarray, settings: ResamplingSettings
) -> tuple[int, int, int]:
    n_words = n_features = total = 0
    for n_chunk_words, buckets in _features(text, settings):
        n_words += n_chunk_words
        n_features += len(buckets)
        total += int(log_ratios[buckets].sum())
    return n_words, n_features, total // max(n_features, 1)


def _features(
    text: str, settings: ResamplingSettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bounded-size chunk's word count and the buckets of the n-grams that end in it."""
    normalized = text.encode().translate(_NORMALIZATION_TABLE) + b" "
    start, prev_words = 0, []
    while start < len(normalized):
        end = normalized.index(b" ", min(start + MAX_CHUNK_CHARS, len(normalized) - 1))
        words, ngrams = normalized[start:end].split(), []
        for width in settings.ngram_widths:
            ngrams += (
                words
                if width == 1
                else _iter_ngrams(prev_words[1 - width :] + words, width)
            )
        hashes = np.fromiter(map(zlib.crc32, ngrams), np.uint32, len(ngrams))
        yield len(words), hashes % settings.n_buckets
        max_width = max(settings.ngram_widths)
        start = end + 1
        prev_words = (prev_words + words[-max_width:])[-max_width:]


def _iter_ngrams(words: list[bytes], width: int) -> Iterator[bytes]:
    return map(b" ".join, zip(*(words[offset:] for offset in range(width))))


def _gumbel_noise(key: Column, seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), coalesce(key.cast("string"), lit(""))), 256)
    uniform = (conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return floor(-_STEPS_PER_NAT * ln(-ln(uniform)))
