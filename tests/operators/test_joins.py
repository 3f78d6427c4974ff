"""Tests for joins with hot keys, null keys and group aggregates."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.operators.joins import (
    filter_above_group_mean,
    filter_groups_above_mean_total,
    fanout_join,
)
from tallyhouse.operators.sketches import find_frequent_values
from tallyhouse.operators.skew import (
    HOT_KEY_MIN_ROWS,
    build_hot_key_predicates,
    join_lookups,
)
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, get_executed_plan, rows, session_settings

N_FACTS = 6 * HOT_KEY_MIN_ROWS


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    return spark.range(N_FACTS, numPartitions=32).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return spark.range(N_FACTS // 2).selectExpr("id AS key", "id * 2 AS payload")


def test_predicate_matches_only_hot_keys_including_null(facts, as_if_large):
    is_hot = build_hot_key_predicates(facts, {"key": col("key")})["key"]
    assert_rows_equal(facts.filter(is_hot).distinct(), [(7,), (None,)])


def test_detects_hot_key_in_highly_compressed_input(spark, tmp_path):
    spark.range(200_000).selectExpr("'one order' AS key").write.parquet(
        f"{tmp_path}/lines"
    )
    order_items_df = spark.read.parquet(f"{tmp_path}/lines")
    assert build_hot_key_predicates(order_items_df, {"key": col("key")}).keys() == {
        "key"
    }


@pytest.mark.parametrize(("n_tasks", "is_hot"), [(8, False), (4000, True)])
def test_hot_key_threshold_depends_on_shuffle_partitions(spark, n_tasks, is_hot):
    df = spark.range(100 * HOT_KEY_MIN_ROWS, numPartitions=2).selectExpr(
        "if(id % 99 = 0, 0, id) AS key"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(n_tasks)}):
        assert bool(build_hot_key_predicates(df, {"key": col("key")})) == is_hot


@pytest.mark.parametrize("n_rows", [0, N_FACTS])
def test_builds_no_predicates_without_hot_keys(spark, as_if_large, n_rows):
    assert build_hot_key_predicates(spark.range(n_rows), {"id": col("id")}) == {}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_distributes_hot_key_and_preserves_result(
    facts, lookup, as_if_large, how
):
    joined_df = join_lookups(facts, {"key": lookup}, how)
    actual = rows(joined_df.withColumn("task", spark_partition_id()))
    assert_rows_equal(
        [row[:-1] for row in actual], rows(facts.join(lookup, "key", how))
    )
    hot_rows_per_partition = Counter(
        partition_id for key, _, partition_id in actual if key == 7
    )
    assert max(hot_rows_per_partition.values()) < 0.4 * hot_rows_per_partition.total()


def test_small_lookup_is_broadcast_without_salting(facts, lookup):
    plan = get_executed_plan(join_lookups(facts, {"key": lookup}))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_join_types_that_would_duplicate_salted_rows(facts, lookup):
    with pytest.raises(ValueError, match="'inner' or 'left'"):
        join_lookups(facts, {"key": lookup}, "full")


def test_frequent_values_have_no_false_negatives_and_bounded_error(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(100_000, numPartitions=70).selectExpr(value_expr)
    ((_, frequent_value, estimated_count),) = rows(
        find_frequent_values(df, ["value"], 0.01)
    )
    assert frequent_value == -1 and 1000 <= estimated_count < 1500


def test_fanout_join_counts_match_plain_join_multiplicity(spark):
    order_items_df = create_literal_table(
        spark, [("o", "x"), ("o", "x"), ("p", "y")], "id string, item string"
    )
    scores_df = create_literal_table(
        spark, [("o", 5), ("o", 5), ("o", None)], "id string, score int"
    )
    expected = [("o", "x", 5, 2), ("o", "x", None, 1)] * 2
    assert_rows_equal(fanout_join(order_items_df, scores_df, "id"), expected)


def test_filter_above_group_mean_excludes_null_keys(spark):
    records = [("a", 10), ("a", 20), ("a", 30), ("a", None), (None, 10), (None, 30)]
    df = create_literal_table(spark, records, "key string, value int")
    assert_rows_equal(filter_above_group_mean(df, "value", ["key"]), [("a", 30)])


def test_mean_of_group_totals_ignores_null_totals(spark):
    records = [("a", 10), ("b", 20), (None, 15), (None, 15), ("c", None)]
    df = create_literal_table(spark, records, "key string, value int")
    assert_rows_equal(
        filter_groups_above_mean_total(df, "value", ["key"]), [(None, 30)]
    )
