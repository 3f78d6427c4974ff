import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tallyhouse.llm.importance import (
    ResamplingSettings,
    resample_documents,
    rank_by_importance,
)
from tallyhouse.llm.regular_sampling import (
    find_max_rank_within_budget,
    rank_top_n,
    build_segmented_runs,
)
from tests.llm.corpus import documents, random_text, random_words, with_clashing_columns
from tests.support import assert_rows_equal, rows

SORT_KEY_EXPRESSIONS = {
    "scattered": "hash(id)",
    "already sorted": "id",
    "a third ties": "if(id % 3 = 0, 0, hash(id))",
    "all tie": "7",
}


def brute_force_importance(
    ids: list, texts: list, targets: list, settings=ResamplingSettings()
) -> list:
    """Compute each row's ID, word count, feature count, weight, score and rank in plain Python."""

    def tokenize(text: str | None) -> list[str]:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    def hash_ngrams(text: str | None) -> list[int]:
        words = tokenize(text)
        ngrams = [
            words[i : i + n]
            for n in settings.ngram_widths
            for i in range(len(words) - n + 1)
        ]
        return [
            zlib.crc32(" ".join(ngram).encode()) % settings.n_buckets
            for ngram in ngrams
        ]

    source_counts, target_counts = (
        Counter(b for text in corpus for b in hash_ngrams(text))
        for corpus in (texts, targets)
    )
    source_total = source_counts.total() + settings.n_buckets
    target_total = target_counts.total() + settings.n_buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    scored = []
    for doc_id, text in zip(ids, texts):
        doc_log_ratios = [log_ratios[bucket] for bucket in hash_ngrams(text)]
        weight = sum(doc_log_ratios) // len(doc_log_ratios) if doc_log_ratios else 0
        hash_input = f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
        uniform = (
            int(hashlib.sha256(hash_input).hexdigest()[:8], 16) + 0.5
        ) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append(
            [doc_id, len(tokenize(text)), len(doc_log_ratios), weight, score, None]
        )
    eligible = [row for row in scored if row[1] >= settings.min_words]
    eligible.sort(key=lambda row: (-row[4], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * settings.percent // 100], 1):
        row[5] = rank
    return list(map(tuple, scored))


@pytest.mark.parametrize(
    "settings",
    [ResamplingSettings(), ResamplingSettings((1, 2, 3), 97, 0, percent=100, seed=1)],
)
def test_ranks_match_brute_force_on_edge_cases(spark, settings):
    edge_cases = [
        None,
        "",
        "?!_",
        "ÉCOLE École x\xa0y A_B`c{d 09:",
        "x" * 200_000,
        random_text(5, 45_000),
    ]
    texts = (
        [random_text(n % 40, 15 + n % 13) for n in range(300)]
        + edge_cases
        + [random_text(3, 30)] * 151
    )
    ids = [*range(306), *[999] * 150, None]
    targets = [random_text(3, 30), None, "", random_text(4, 20).upper()]
    docs = documents(spark, texts, ids).repartition(5)
    ranked_df = rank_by_importance(docs, documents(spark, targets), settings)
    assert {dtype for _, dtype in ranked_df.dtypes} == {"bigint"}
    assert_rows_equal(ranked_df, brute_force_importance(ids, texts, targets, settings))


def test_resampling_favours_target_distribution_and_preserves_columns(spark):
    rng = random.Random(1)
    topics = [random_words(seed, 50) for seed in range(5)]
    texts = [" ".join(rng.choices(topics[n % 5], k=40)) for n in range(500)]
    docs = with_clashing_columns(
        documents(spark, texts), "row", "key", "own", "a.b", "Rank"
    )
    sampled = resample_documents(
        docs, documents(spark, [" ".join(topics[0] * 400)])
    ).collect()
    assert sorted(row.rank for row in sampled) == list(range(1, 51))
    assert all(
        row.text == texts[row.doc_id] and row.key == row["a.b"] == "mine"
        for row in sampled
    )
    assert sum(row.doc_id % 5 == 0 for row in sampled) >= 45


def test_ranking_handles_empty_tables_and_corpus_too_small_to_sample(spark):
    texts = [random_text(n, 25) for n in range(9)]
    empty_df = documents(spark, [])
    assert rank_by_importance(empty_df, documents(spark, texts)).count() == 0
    ranked_df = rank_by_importance(documents(spark, texts), empty_df)
    assert_rows_equal(ranked_df, brute_force_importance(list(range(9)), texts, []))


@pytest.mark.parametrize(
    ("limit", "segment_rows"), [(0, 500), (777, 10**6), (9000, 40)]
)
def test_rank_top_n_is_exact_even_with_recursive_sampling(spark, limit, segment_rows):
    df = spark.range(5000, numPartitions=7).selectExpr(
        "id", "nullif(pmod(hash(id), 9), 4) AS v"
    )
    sorted_rows = sorted(rows(df), key=lambda row: (row[1] is not None, row[1], row[0]))
    expected = [
        (*row, rank if rank <= limit else None)
        for rank, row in enumerate(sorted_rows, 1)
    ]
    assert_rows_equal(
        rank_top_n(df, struct("v", "id"), limit, "place", segment_rows), expected
    )


@pytest.mark.parametrize("keys", SORT_KEY_EXPRESSIONS)
def test_no_segment_exceeds_twice_the_average_size(spark, keys):
    keyed_df = spark.range(20_000, numPartitions=40).selectExpr(
        "id AS row", f"{SORT_KEY_EXPRESSIONS[keys]} AS key"
    )
    segments = build_segmented_runs(keyed_df, 20_000, 16).groupBy("segment")
    segment_stats = sorted(rows(segments.agg(count("*"), F.min("key"), F.max("key"))))
    assert (
        len(segment_stats) == 16
        and max(size for _, size, _, _ in segment_stats) <= 2 * 20_000 / 16
    )
    assert all(
        prev[3] < curr[2] for prev, curr in zip(segment_stats, segment_stats[1:])
    )


def test_max_rank_within_budget_matches_cumulative_sum(spark):
    ranked_df = spark.range(1, 61).selectExpr(
        "if(id <= 50, id, NULL) AS rank", "id % 7 AS cost"
    )
    cumsum = list(accumulate(rank % 7 for rank in range(1, 51)))
    for budget in (
        0,
        1,
        cumsum[7],
        cumsum[7] + 1,
        cumsum[20],
        cumsum[-1] - 1,
        cumsum[-1],
        10**6,
    ):
        max_rank = find_max_rank_within_budget(
            ranked_df, col("cost"), budget, segment_rows=8
        )
        assert max_rank == sum(total <= budget for total in cumsum)
    assert find_max_rank_within_budget(ranked_df.limit(0), col("cost"), 5) == 0


def test_resampling_respects_word_budget(spark):
    texts = [random_text(n, 20 + n % 31) for n in range(80)] + [None, ""]
    targets = [random_text(3, 30)]
    settings = ResamplingSettings(percent=50)
    scored_rows = brute_force_importance([*range(82)], texts, targets, settings)
    ranked_rows = sorted((row for row in scored_rows if row[5]), key=lambda row: row[5])
    cumulative_words = accumulate(row[1] for row in ranked_rows)
    expected = [
        (row[0], texts[row[0]])
        for row, total in zip(ranked_rows, cumulative_words)
        if total <= 700
    ]
    docs = documents(spark, texts)
    target_docs = documents(spark, targets)
    sampled_df = resample_documents(docs, target_docs, settings, max_words=700)
    assert 0 < len(expected) < len(ranked_rows)
    assert_rows_equal(sampled_df.select("doc_id", "text"), expected)
