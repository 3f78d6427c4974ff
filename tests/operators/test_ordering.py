"""Tests for ranking, lag and AUC against brute-force implementations."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, rank

from tallyhouse.operators.evaluation import roc_auc
from tallyhouse.operators.ranking import (
    rank_global,
    rank_within,
    rank_within_large,
    top_k_per_group,
    with_range_buckets,
)
from tallyhouse.operators.sequences import lag_difference, with_lag
from tallyhouse.operators.skew import HOT_KEY_MIN_ROWS
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, get_executed_plan, rows

KEYS = st.sampled_from(["a", "b", None])
VALUES = (
    st.none()
    | st.integers(-3, 3)
    | st.integers(10**15, 10**15 + 5)
    | st.integers(-999, 999)
)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    df = create_literal_table(spark, [(5,), (5,), (3,), (None,), (None,)], "n int")
    assert_rows_equal(
        rank_global(df, "n"), [(5, 1), (5, 1), (3, 3), (None, 4), (None, 4)]
    )


def test_rank_ties_signed_zeros_and_keeps_non_finite_values(spark):
    df = create_literal_table(
        spark, [(0.0,), (-0.0,), (math.nan,), (math.nan,), (-math.inf,)], "x double"
    )
    assert_rows_equal(
        rank_global(df, "x").select("rank"), [(3,), (3,), (1,), (1,), (5,)]
    )


@given(st.lists(st.tuples(KEYS, VALUES), max_size=60), st.booleans())
def test_rank_matches_brute_force(spark, records, descending):
    def get_sort_key(value):
        sort_value = -math.inf if value is None else value
        return -sort_value if descending else sort_value

    expected = [
        (
            key,
            value,
            1
            + sum(
                k == key and get_sort_key(v) < get_sort_key(value) for k, v in records
            ),
        )
        for key, value in records
    ]
    df = create_literal_table(spark, records, "key string, value bigint")
    for rank_fn in (rank_within, rank_within_large):
        assert_rows_equal(
            rank_fn(df, ["key"], "value", descending=descending), expected
        )


def test_ranking_small_groups_shuffles_once_without_materializing(spark):
    df = spark.range(4 * HOT_KEY_MIN_ROWS).selectExpr(
        "id DIV 4 AS key", "id % 2 AS value"
    )
    ranked_df = rank_within(df, ["key"], "value")
    assert (
        get_executed_plan(ranked_df).count("Exchange") == 1
        and not ranked_df.inputFiles()
    )
    assert ranked_df.dtypes[-1] == ("rank", "bigint")
    assert_rows_equal(ranked_df.select("value", "rank").distinct(), [(1, 1), (0, 3)])


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_only_hot_key_rows_are_materialized_and_range_bucketed(spark, hot_key):
    df = spark.range(6 * HOT_KEY_MIN_ROWS).selectExpr(
        f"if(id % 3 = 0, {hot_key}, 10 + id DIV 9) AS key",
        "nullif(hash(id) % 500, 0) AS value",
    )
    ranked_df = rank_within(df, ["key"], "value")
    window_rank = rank().over(Window.partitionBy("key").orderBy(desc("value")))
    assert_rows_equal(ranked_df, rows(df.select("*", window_rank)))
    assert spark.read.parquet(*ranked_df.inputFiles()).count() == 2 * HOT_KEY_MIN_ROWS


@pytest.mark.parametrize(
    "value",
    [
        "timestamp_micros(id)",
        "cast(timestamp_micros(id) AS timestamp_ntz)",
        "date_from_unix_date(id)",
        "format_string('%03d', id)",
        "100000000000000000000.01 + id",
        "struct(id DIV 7 AS week, nullif(id % 7, 0) AS day)",
    ],
)
def test_rank_supports_any_orderable_type(spark, value):
    df = spark.range(300).selectExpr("id", f"{value} AS value")
    assert_rows_equal(
        rank_global(df, "value").drop("value"), [(n, 300 - n) for n in range(300)]
    )


@pytest.mark.parametrize(
    "value", ["1700000000 + id", "if(id % 3 = 0, 7, id)", "nullif(id % 2, 0)"]
)
def test_range_buckets_balance_clustered_and_heavily_tied_values(spark, value):
    bucketed_df = with_range_buckets(
        spark.range(30_000).selectExpr(f"{value} AS value"), "value"
    )
    assert (
        bucketed_df.groupBy("_slice", "_part").count().agg(F.max("count")).first()[0]
        < 30_000 / 8
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_k_df = top_k_per_group(df, ["key"], [desc("id")], 2)
    assert_rows_equal(top_k_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_k_df)


def test_lag_difference_is_null_for_first_row_of_each_group(spark):
    df = create_literal_table(
        spark, [("o", 25), ("o", 10), ("o", 10), ("p", 7)], "key string, price int"
    )
    expected = [
        ("o", 10, None, None),
        ("o", 10, 10, 0),
        ("o", 25, 10, 15),
        ("p", 7, None, None),
    ]
    assert_rows_equal(lag_difference(df, "price", ["key"], ["price"]), expected)


def test_lag_with_hot_keys_matches_plain_window(spark, as_if_large):
    df = spark.range(6 * HOT_KEY_MIN_ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key",
        "md5(string(id)) AS position",
        "nullif(id % 7, 0) AS value",
    )
    actual = with_lag(df, "value", ["key"], ["position"], "previous")
    window_lag = lag("value").over(Window.partitionBy("key").orderBy("position"))
    assert_rows_equal(actual, rows(df.withColumn("previous", window_lag)))
    assert "_range" in get_executed_plan(actual)


def test_lag_difference_handles_hot_key_duplicates_across_partitions(
    spark, as_if_large
):
    price_expr = (
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 30 ELSE 20 END AS price"
    )
    df = spark.range(2 * HOT_KEY_MIN_ROWS, numPartitions=8).selectExpr(
        "'only' AS key", price_expr
    )
    gap_counts_df = (
        lag_difference(df, "price", ["key"], ["price"]).groupBy("gap").count()
    )
    tenth_of_rows = HOT_KEY_MIN_ROWS // 5
    assert_rows_equal(
        gap_counts_df, [(None, tenth_of_rows + 1), (10, 1), (0, 9 * tenth_of_rows - 2)]
    )


@given(st.lists(st.tuples(st.sampled_from([0, 1, 2, None]), VALUES), max_size=60))
def test_auc_matches_pairwise_concordance(spark, records):
    positives, negatives = (
        [
            score
            for label, score in records
            if label == target_label and score is not None
        ]
        for target_label in (1, 0)
    )
    pair_scores = [(p > n) + (p == n) / 2 for p in positives for n in negatives]
    auc = sum(pair_scores) / len(pair_scores) if pair_scores else None
    expected = (
        [("s", len(positives), len(negatives), auc)] if positives or negatives else []
    )
    df = create_literal_table(spark, records, "label int, s bigint")
    assert_rows_equal(roc_auc(df, ["s"], "label"), expected)
