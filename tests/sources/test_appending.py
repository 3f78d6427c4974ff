"""Tests for appending batches to clustered tables."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tallyhouse.sources import appending
from tallyhouse.sources.appending import (
    append_clustered,
    compact_clustered,
    read_appended,
)
from tallyhouse.sources.clustered import Layout
from tests.support import assert_rows_equal, get_executed_plan, rows

LAYOUT = Layout("key", 4, ["a"], max_key_rows=50)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Return three batches: key 7 becomes hot in the first, 8 in the second, null in the third."""
    key_expr = "CASE WHEN n < 60 THEN 7 WHEN n < 90 THEN 8 WHEN n >= 110 THEN id DIV 2 END AS key"
    numbered_df = spark.range(450).selectExpr("id", "id % 150 AS n")
    return [
        numbered_df.filter(f"id DIV 150 = {n}").selectExpr(key_expr, "id AS a")
        for n in range(3)
    ]


@pytest.fixture(scope="module")
def states(deliveries, tmp_path_factory):
    table_dir = str(tmp_path_factory.mktemp("appended"))
    return [
        append_clustered(df, table_dir, LAYOUT, batch_id)
        for batch_id, df in enumerate(deliveries)
    ]


def test_append_detects_hot_keys_by_cumulative_count_without_rewriting_files(
    deliveries, states
):
    assert [snapshot.hot_keys for snapshot in states] == [
        {"7"},
        {"7", "8"},
        {"7", "8", None},
    ]
    assert [snapshot.overflow.count() for snapshot in states] == [60, 180, 330]
    for n_batches, snapshot in enumerate(states, 1):
        assert_rows_equal(
            snapshot.rows, rows(reduce(DataFrame.union, deliveries[:n_batches]))
        )
    first_files, second_files, third_files = (
        set(snapshot.rows.inputFiles()) for snapshot in states
    )
    assert first_files < second_files < third_files
    assert [states[-1].lookup([key]).rows.count() for key in (7, 8, 60, -1)] == [
        180,
        90,
        2,
        0,
    ]


@pytest.mark.parametrize("how", ["inner", "full"])
def test_appended_buckets_join_without_shuffle(
    spark, tmp_path, deliveries, states, as_if_large, how
):
    right_df = spark.range(200).selectExpr("id AS key", "-id AS b")
    joined = states[-1].join(
        append_clustered(right_df, str(tmp_path), Layout("key", 4), 0), how
    )
    assert "Exchange" not in get_executed_plan(joined.buckets)
    assert_rows_equal(
        joined.rows,
        rows(reduce(DataFrame.union, deliveries).join(right_df, "key", how)),
    )


def test_failed_or_replayed_batch_creates_no_duplicates(
    spark, tmp_path, monkeypatch, deliveries
):
    table_dir = str(tmp_path)
    append_clustered(deliveries[0], table_dir, LAYOUT, 0)

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(appending, "write_text", raise_connection_error)
        append_clustered(deliveries[1], table_dir, LAYOUT, 1)
    assert_rows_equal(read_appended(spark, table_dir).rows, rows(deliveries[0]))
    for batch_id in (1, 1, 0):
        table = append_clustered(deliveries[batch_id], table_dir, LAYOUT, batch_id)
    assert_rows_equal(table.rows, rows(deliveries[0].union(deliveries[1])))


def test_compaction_preserves_rows_and_can_change_bucket_count(
    spark, tmp_path, deliveries
):
    table_dir = str(tmp_path)
    new_layout = LAYOUT._replace(buckets=8)
    assert (
        append_clustered(deliveries[0].limit(0), table_dir, LAYOUT, 0).rows.count() == 0
    )
    for batch_id in (1, 2):
        append_clustered(deliveries[batch_id], table_dir, LAYOUT, batch_id)
    assert (
        len(compact_clustered(spark, table_dir, new_layout).buckets.inputFiles()) == 8
    )
    with pytest.raises(ValueError, match="columns, key and buckets"):
        append_clustered(deliveries[0], table_dir, LAYOUT, 3)
    with pytest.raises(ValueError, match="columns, key and buckets"):
        append_clustered(deliveries[0].select("a", "key"), table_dir, new_layout, 3)
    append_clustered(deliveries[2], table_dir, new_layout, 2)
    table = append_clustered(deliveries[0], table_dir, new_layout, 3)
    assert_rows_equal(table.rows, rows(reduce(DataFrame.union, deliveries)))
