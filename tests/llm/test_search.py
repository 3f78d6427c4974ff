import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.search import quantize, top_k_inner_products
from tallyhouse.sources.tables import create_literal_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, rows

SCHEMA = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        matches += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return matches


@pytest.mark.parametrize(("n_lists", "queries_per_block"), [(2, 100), (5, 25)])
def test_top_k_matches_brute_force_with_ties_and_skew(
    spark, n_lists, queries_per_block
):
    matrix = np.random.default_rng(1).integers(-3, 4, (900, 12))
    matrix[::3], matrix[20], matrix[40] = matrix[0], 0, -3
    vectors = dict(enumerate(matrix.tolist()))
    df = create_literal_table(spark, list(vectors.items()), SCHEMA)
    matches_df = top_k_inner_products(
        df,
        df.filter("vec_id % 20 = 0"),
        n_lists=n_lists,
        queries_per_block=queries_per_block,
    )
    assert_rows_equal(
        matches_df, brute_force_top_k(vectors, list(range(0, 900, 20)), 5)
    )


def test_handles_edge_case_vectors_and_few_candidates(spark):
    valid_vectors = {
        1: [2**30 + 1, 1],
        2: [2**30 + 3, -1],
        3: [],
        4: [-5],
        5: [1, 2, 3],
        8: [2**32],
    }
    ignored_rows = [(6, None), (7, [1, None]), (None, [1]), (5, [1, 2, 3]), (4, [9])]
    df = create_literal_table(spark, [*valid_vectors.items(), *ignored_rows], SCHEMA)
    df = with_clashing_columns(df, "vector", "score", "rank")
    assert_rows_equal(
        top_k_inner_products(df, df),
        brute_force_top_k(valid_vectors, list(valid_vectors), 5),
    )


def test_ranks_large_vectors_and_raises_only_if_returned_score_overflows(spark):
    vectors = {
        0: [256, 256],
        1: [256 * 10**7],
        2: [128],
        3: [2**62, 1 - 2**62],
        4: [-(2**62)],
    }
    df = create_literal_table(spark, list(vectors.items()), SCHEMA)
    query_df = df.filter("vec_id = 0")
    assert_rows_equal(
        top_k_inner_products(df, query_df, k=3), brute_force_top_k(vectors, [0], 3)
    )
    with pytest.raises(Exception, match="score of 4 for query 0 exceeds 64 bits"):
        top_k_inner_products(df, query_df, k=4)


def test_empty_inputs_return_no_matches(spark):
    df = create_literal_table(spark, [(1, [1])], SCHEMA)
    assert rows(top_k_inner_products(df.limit(0), df)) == []
    assert rows(top_k_inner_products(df, df.limit(0))) == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_literal_table(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert rows(df.select(quantize(col("v")))) == [([128, -1, None, None, None],)]
