"""Detect and remove documents that leak benchmark items into a training corpus.

Items are indexed for BM25, and every passage of every document is run as a query using block-max
WAND. Only the retrieved candidates are verified, by n-gram overlap with that passage.
"""

import functools
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    lit,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.llm.arrays import lengths_to_offsets, ranges, lengths_to_row_indices
from tallyhouse.llm.bm25 import Bm25Index, CollectionStats
from tallyhouse.llm.tasks import map_texts, prepare_workers, sanitize_text
from tallyhouse.llm.words import hash_ngrams, segment_unspaced_scripts, hash_words
from tallyhouse.operators.skew import join_lookups
from tallyhouse.sources.workspace import stage

_ANSWER_HEADINGS = ("answer", "solution")
_LETTER_HEADING = re.compile(r"[Aa]:(?<!\w..)")
# Where to split a single-text item into question and answer, in priority order: an answer
# heading, the last question mark, or the last sentence boundary.
_QUESTION_ANSWER_PATTERNS = (
    rf"(?is)^(.*\S)\s+(?:{'|'.join(_ANSWER_HEADINGS)}|a)\s*:\s*(\S.*)$",
    r"(?s)^(.*\?)\s+(\S.*)$",
    r"(?s)^(.*[.!])\s+(\S.*)$",
)
_LEAKS_SCHEMA = """array<struct<
    item_id: bigint, score: double, question_overlap: double, answer_overlap: double>>"""


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds and the index size limit.

    Passages are sliding windows of 2 * `stride` words, starting every `stride` words. Each item is
    indexed in full; its question and answer are also indexed separately if they have at least
    `min_words` words. Each is split into parts of at most `stride` words, so any part found in a
    document fits entirely in some passage. A passage retrieves a part if it contains at least
    `min_score` of the BM25 weight of the part's terms, in any order. A term is an n-gram of
    `term_words` words; unigrams allow far fewer blocks to be skipped.

    A word in a retrieved part overlaps if it belongs to an n-gram of `ngram_words` words shared
    with the passage; headings like `Answer:` are ignored on both sides. The part is a leak if at
    least `min_words` words overlap (or all, if it has fewer) and their terms account for
    `min_overlap` of its total term rarity in the benchmark. This excludes boilerplate phrases,
    which are too short or too common. Items with fewer than `min_item_words` words can match by
    chance and are never reported.

    An index holds about `index_bytes` of items. Larger benchmarks are sharded across indexes, each
    needing its own pass over the corpus. All shards use the term statistics of the full benchmark.
    """

    stride: int = 64
    term_words: int = 2
    min_score: float = 0.4
    ngram_words: int = 4
    min_overlap: float = 0.5
    min_words: int = 8
    min_item_words: int = 3
    index_bytes: int = 8 << 20


class BenchmarkItem(NamedTuple):
    """The concatenated word hashes of a question and its answer."""

    item_id: int | None
    words: np.ndarray
    n_question_words: int

    def parts(self, settings: LeakSettings) -> list[slice]:
        """Return the slices of `words` to index."""
        full_span = range(len(self.words))
        answer_start = self.n_question_words
        qa_spans = [
            span
            for span in (full_span[:answer_start], full_span[answer_start:])
            if len(span) >= settings.min_words
        ]
        return [
            slice(part[0], part[-1] + 1)
            for span in dict.fromkeys([full_span, *qa_spans])
            for part in np.array_split(span, math.ceil(len(span) / settings.stride))
        ]

    def terms(self, part: slice, settings: LeakSettings) -> np.ndarray:
        """Return the hashes of a part's terms, in order."""
        return hash_ngrams(self.words[part], settings.term_words)


def parse_benchmark_items(
    benchmark: DataFrame, key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Parse single-text benchmark items into `item_id`, `question` and `answer` columns.

    The answer is the text after an `Answer:` heading, falling back to the text after the last
    question mark, then to the last sentence. If none applies, the entire text is the question.
    """
    full_text = sanitize_text(text)

    def extract_group(group: int, default: Column) -> Column:
        matches = [
            nullif(regexp_extract(full_text, pattern, group), lit(""))
            for pattern in _QUESTION_ANSWER_PATTERNS
        ]
        return coalesce(*matches, default)

    return benchmark.select(
        named(key), extract_group(1, full_text), extract_group(2, lit(""))
    ).toDF("item_id", "question", "answer")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    text: str = "text",
    output: str = "leaks",
) -> DataFrame:
    """Add an array column `output` listing the items each document leaks, sorted by item id.

    `items` has an integer `item_id`, a `question` and an `answer`; null text is treated as empty,
    and rows are deduplicated. Each leak has the `item_id`, the highest BM25 `score` (0 to 1) among
    the leaking passages, and the fractions of its words that overlap them, as `question_overlap`
    and `answer_overlap` (null if that field has no words). Tied items are all included.

    Rows are evaluated independently and all are kept, including duplicates; a single index needs
    no shuffle. Every passage is queried regardless of text length. The array is empty for null or
    empty text, or if there are no items. Empty input gives empty output, and an existing `output`
    column is replaced.
    """
    leaks_df = _with_leaks(docs, docs.drop(output), items, settings, text)
    return leaks_df.select("row.*", col("leaks").alias(output))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    text: str = "text",
) -> DataFrame:
    """Drop rows flagged by `find_leaks`. Others, including null and empty texts, are unchanged."""
    leaks_df = _with_leaks(docs, docs, items, settings, text)
    return leaks_df.filter(size("leaks") == 0).select("row.*")


class LeakSearcher:
    """Retrieves and verifies candidate leaks using a BM25 index of benchmark items."""

    def __init__(
        self,
        items: Sequence[BenchmarkItem],
        settings: LeakSettings,
        stats: CollectionStats,
    ):
        self._items = items
        self._settings = settings
        self._collection = stats
        parts = [
            (item_idx, part)
            for item_idx, item in enumerate(items)
            for part in item.parts(settings)
        ]
        # Parts of similar length have similar weights, so sorting tightens the block-max bounds.
        self._parts = sorted(parts, key=lambda entry: entry[1].stop - entry[1].start)
        entries = [
            items[item_idx].terms(part, settings) for item_idx, part in self._parts
        ]
        self._index = Bm25Index(entries, stats)

    def leaks(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the verified leaks for each text."""
        scores, overlap_masks = {}, {}
        for text_idx, passage, entry_idx, score in self._retrieve(texts):
            item_idx, part = self._parts[entry_idx]
            item = self._items[item_idx]
            key = (text_idx, item_idx)
            overlap_mask = _mark_shared_ngrams(
                item.words[part], passage, self._settings.ngram_words
            )
            if self._is_leak(item.terms(part, self._settings), overlap_mask):
                scores[key] = max(score, scores.get(key, 0.0))
                overlap_masks.setdefault(key, np.zeros(len(item.words), bool))[
                    part
                ] |= overlap_mask

        leaks_by_text = [[] for _ in texts]
        for (text_idx, item_idx), score in scores.items():
            item = self._items[item_idx]
            qa_masks = np.split(
                overlap_masks[text_idx, item_idx], [item.n_question_words]
            )
            overlaps = [mask.mean() if len(mask) else None for mask in qa_masks]
            leaks_by_text[text_idx].append((item.item_id, score, *overlaps))
        return leaks_by_text

    def _retrieve(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, np.ndarray, int, float]]:
        """Query every passage and yield (text index, passage words, entry index, score) per hit."""
        stride = self._settings.stride
        width = self._settings.term_words
        words, n_words = _hash_words_without_headings(texts)
        n_passages = np.maximum((n_words - 1) // stride, 1)
        text_indices = lengths_to_row_indices(n_passages)
        offsets = lengths_to_offsets(n_words)
        starts = offsets[text_indices] + stride * ranges(0, n_passages)
        ends = np.minimum(starts + 2 * stride, offsets[text_indices + 1])

        positions, terms = self._index.terms.find(hash_ngrams(words, width))
        term_starts = np.searchsorted(positions, starts)
        n_terms = np.maximum(
            np.searchsorted(positions, ends - width, "right") - term_starts, 0
        )
        queries = lengths_to_row_indices(n_terms), terms[ranges(term_starts, n_terms)]
        for passage_idx, entry_idx, score in self._index.search(
            *queries, self._settings.min_score
        ):
            yield text_indices[passage_idx], words[
                starts[passage_idx] : ends[passage_idx]
            ], entry_idx, score

    def _is_leak(self, terms: np.ndarray, overlap_mask: np.ndarray) -> bool:
        if overlap_mask.sum() < min(self._settings.min_words, len(overlap_mask)):
            return False
        rarity = self._collection.rarity(terms)
        shared_rarity = rarity[
            sliding_window_view(overlap_mask, self._settings.term_words).all(axis=1)
        ]
        return (
            round(shared_rarity.sum() / rarity.sum(), 9) >= self._settings.min_overlap
        )


def _mark_shared_ngrams(
    words: np.ndarray, passage: np.ndarray, width: int
) -> np.ndarray:
    width = min(width, len(words))
    is_shared = (hash_ngrams(words, width)[:, None] == hash_ngrams(passage, width)).any(
        axis=1
    )
    return np.convolve(is_shared, np.ones(width)) > 0


def _hash_words_without_headings(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like `hash_words`, but skip answer headings, which a leaked copy may add or omit."""
    cleaned_texts = [
        _LETTER_HEADING.sub(" ", text) if ":" in text else text for text in texts
    ]
    words, counts = hash_words(segment_unspaced_scripts(cleaned_texts))
    headings = np.flatnonzero(np.isin(words, _hash_answer_headings()))
    return np.delete(words, headings), counts - np.diff(
        headings.searchsorted(lengths_to_offsets(counts))
    )


@functools.cache
def _hash_answer_headings() -> np.ndarray:
    return hash_words(_ANSWER_HEADINGS)[0]


def _build_searchers(
    items: DataFrame, settings: LeakSettings
) -> Iterator[LeakSearcher]:
    """Hash-partition the items into index-sized shards and yield a searcher per non-empty shard."""
    items_df = items.select(
        col("item_id").cast("bigint"),
        sanitize_text("question"),
        sanitize_text("answer"),
    ).toDF("item_id", "question", "answer")
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat("question", "answer")))).first()[0] or 0
    )
    n_shards = math.ceil(total_bytes / settings.index_bytes)
    if not n_shards:
        return
    shard_expr = pmod(xxhash64(*items_df.columns), lit(n_shards))
    items_df = stage(items_df.distinct().withColumn("share", shard_expr))
    entries_df = stage(_extract_entry_terms(items_df, settings))
    n_entries, n_terms = entries_df.agg(count("*"), F.sum(size("terms"))).first()
    doc_freqs_df = stage(
        entries_df.select("share", explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n_holders"), collect_set("share").alias("shares"))
    )
    for shard_id in range(n_shards):
        rows = items_df.filter(col("share") == shard_id).toArrow().to_pylist()
        rows.sort(key=lambda row: (row["question"], row["answer"]))
        if indexable_items := [
            item for _, item in _iter_indexable_items(rows, settings)
        ]:
            shard_terms = (
                doc_freqs_df.filter(array_contains("shares", shard_id))
                .drop("shares")
                .toArrow()
            )
            terms = shard_terms["term"].to_numpy().view(np.uint64)
            doc_freqs = shard_terms["n_holders"].to_numpy()
            order = np.argsort(terms)
            stats = CollectionStats(
                n_entries, n_terms / n_entries, terms[order], doc_freqs[order]
            )
            yield LeakSearcher(indexable_items, settings, stats)


def _iter_indexable_items(
    rows: list[dict], settings: LeakSettings
) -> Iterator[tuple[int, BenchmarkItem]]:
    """Yield (shard id, item) for each row with enough words to index."""
    qa_texts = [row[field] for row in rows for field in ("question", "answer")]
    words, counts = _hash_words_without_headings(qa_texts)
    offsets = lengths_to_offsets(counts)[::2]
    for row, start, end, n_question_words in zip(
        rows, offsets, offsets[1:], counts[::2]
    ):
        if end - start >= max(settings.min_item_words, settings.term_words):
            yield row["share"], BenchmarkItem(
                row["item_id"], words[start:end], n_question_words
            )


def _extract_entry_terms(items_df: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return one row per index entry, with its shard id (`share`) and `terms`."""
    prepare_workers(items_df.sparkSession)
    schema = pa.schema({"share": pa.int64(), "terms": pa.list_(pa.int64())})

    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = [
                {"share": shard_id, "terms": item.terms(part, settings).view(np.int64)}
                for shard_id, item in _iter_indexable_items(batch.to_pylist(), settings)
                for part in item.parts(settings)
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)

    return items_df.mapInArrow(extract_entries, "share bigint, terms array<bigint>")


def _with_leaks(
    docs: DataFrame,
    passthrough_df: DataFrame,
    items: DataFrame,
    settings: LeakSettings,
    text: str,
) -> DataFrame:
    """Return each document's `passthrough_df` columns as a `row` struct, along with its `leaks`.

    The first index is applied during the main scan. Each additional index gets its own earlier
    pass, which stages only the digests and leaks of contaminated texts, then frees the broadcast.
    """
    sc = docs.sparkSession.sparkContext
    df = docs.select(
        struct(passthrough_df["*"]).alias("row"), named(text).alias("text")
    )
    digest = unhex(sha2("text", 256)).alias("digest")

    def build_leaks_column(broadcast_searcher: Broadcast) -> Column:
        return map_texts(
            df,
            "text",
            _LEAKS_SCHEMA,
            lambda texts: broadcast_searcher.value.leaks(texts),
        )

    def stage_shard_leaks(searcher: LeakSearcher) -> DataFrame:
        broadcast_searcher = sc.broadcast(searcher)
        contaminated_df = df.withColumn(
            "more", build_leaks_column(broadcast_searcher)
        ).filter(size("more") > 0)
        staged_df = stage(contaminated_df.select(digest, "more").distinct())
        broadcast_searcher.destroy()
        return staged_df

    searchers = _build_searchers(items, settings)
    empty_leaks = array().cast(_LEAKS_SCHEMA)
    first_searcher = next(searchers, None)
    leaks = (
        empty_leaks
        if first_searcher is None
        else build_leaks_column(sc.broadcast(first_searcher))
    )
    if shard_results := list(map(stage_shard_leaks, searchers)):
        by_digest = functools.reduce(DataFrame.union, shard_results).groupBy("digest")
        extra_leaks_df = stage(
            by_digest.agg(flatten(collect_list("more")).alias("more"))
        )
        first_leaks_df = df.select("row", digest, leaks.alias("leaks"))
        df = join_lookups(first_leaks_df, {"digest": extra_leaks_df}, "left")
        leaks = concat("leaks", coalesce("more", empty_leaks))
    return df.select("row", sort_array(leaks).alias("leaks"))
