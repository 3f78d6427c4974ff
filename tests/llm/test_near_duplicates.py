import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm.arrays import mix64
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.darts import compute_signatures
from tallyhouse.llm.membership import with_bloom_filter_match
from tallyhouse.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyhouse.sources.tables import create_literal_table
from tests.llm.corpus import (
    collect_column,
    documents,
    random_text,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, rows


def brute_force_clusters(texts: list[str], threshold: float) -> list[int]:
    bags = [
        Counter(zip(*(text.split()[offset:] for offset in range(5)))) for text in texts
    ]
    bags = [
        Counter({shingle: 1 + math.log(n) for shingle, n in bag.items()})
        for bag in bags
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= threshold:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        f"x{rng.getrandbits(32)}" if i in positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("scale", [0.01, 1, 300])
@pytest.mark.parametrize("n_elements", [2, 500])
def test_signature_match_rate_approximates_weighted_jaccard(scale, n_elements):
    weights = scale * (np.random.default_rng(3).random((2, n_elements)) + 0.05)
    elements = np.tile(mix64(np.arange(n_elements, dtype=np.uint64)), 2)
    first, second = compute_signatures(
        elements, weights.ravel(), np.repeat([0, 1], n_elements), 2, 4000
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.03)


def test_signatures_are_fully_populated_and_independent_of_batch():
    elements = mix64(np.arange(200, dtype=np.uint64))
    weights = np.arange(1.0, 201)
    batch_signatures = compute_signatures(
        elements, weights, np.arange(200) // 4, 51, 16
    )
    assert batch_signatures[:50].all() and not batch_signatures[50].any()
    for signature, indices in zip(batch_signatures, np.arange(200).reshape(50, 4)):
        assert (
            compute_signatures(
                elements[indices], weights[indices], np.zeros(4, int), 1, 16
            )
            == signature
        ).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 130)),
        (7, 7),
        (500, 500),
    ]
    expected = [(node, 0) for node in range(1, 24)] + [
        (n, 100) for n in (*range(101, 130), 900)
    ]
    assert_rows_equal(
        connected_components(create_literal_table(spark, edges, "a long, b long")),
        expected,
    )


@pytest.mark.parametrize(("max_words", "most_others"), [(1000, 200), (1, 18_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most_others
):
    flagged_df = with_bloom_filter_match(
        spark.range(20_000), spark.range(0, 20_000, 10), max_words
    )
    hits_by_membership = Counter(
        doc_id % 10 == 0 for doc_id, _ in rows(flagged_df.filter("is_likely"))
    )
    assert hits_by_membership[True] == 2000 and hits_by_membership[False] <= most_others


@pytest.mark.parametrize(
    "choices",
    [{}, {"block_texts": 4}, {"threshold": 0.5, "n_bands": 40, "band_size": 3}],
)
def test_clusters_match_brute_force_across_block_sizes_and_thresholds(spark, choices):
    rng = random.Random(5)
    original = random_words(0, 150)
    variants = [
        replace_random_words(original, rng.randint(1, 5), rng) for _ in range(40)
    ]
    edited_variants = [replace_random_words(words, 2, rng) for words in variants]
    edit_chain = [random_words(1, 150)]
    for _ in range(6):
        edit_chain.append(replace_random_words(edit_chain[-1], 2, rng))
    # Non-duplicates: identical shingles with very different weights, or only boilerplate in common.
    repetitive = [random_words(2, 10) * 3, random_words(2, 10) * 9]
    repetitive += [random_words(seed, 40) + ["buy", "now"] * 400 for seed in (3, 4)]
    unrelated = [random_words(seed, 60) for seed in range(10, 20)]
    texts = [
        " ".join(words)
        for words in variants + edited_variants + edit_chain + repetitive + unrelated
    ]
    texts += texts[::9]
    rng.shuffle(texts)
    settings = NearDuplicateSettings(**choices)
    clusters_df = near_duplicate_classes(documents(spark, texts), settings)
    assert collect_column(clusters_df, "class_id") == brute_force_clusters(
        texts, settings.threshold
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    long_text = random_text(1, 40_000)
    records = [
        (1, None),
        (2, ""),
        (3, "!!"),
        (4, "??"),
        (5, "Two words"),
        (6, "two, WORDS."),
        (7, long_text),
        (8, f"{long_text} and an ending"),
        (9, f"{long_text[: len(long_text) // 2]} {random_text(2, 20_000)}"),
        (10, "the same row twice"),
        (10, "the same row twice"),
        (None, "Two words"),
    ]
    ids, texts = zip(*records)
    docs = with_clashing_columns(
        documents(spark, texts, ids), "id", "class_id", "row", "a.b"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(doc_id, "mine") for doc_id in (1, 3, 4, 5, 7, 9, 10, None)]
    assert_rows_equal(deduplicated_df.select("doc_id", "class_id"), expected)


def test_empty_input_returns_no_clusters(spark):
    assert rows(near_duplicate_classes(documents(spark, []))) == []


def test_finds_near_duplicates_in_script_without_spaces(spark):
    # Synthetic text: consecutive Han characters with no meaning.
    han_text = "".join(map(chr, range(0x4E00, 0x4E00 + 619)))
    docs = documents(
        spark, [han_text, han_text.replace(han_text[300], han_text[0]), han_text[::-1]]
    )
    assert sorted(map(tuple, near_duplicate_classes(docs).collect())) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
