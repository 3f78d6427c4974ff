"""Tests for clustered tables: bucketing, hot-key overflow and Bloom filters."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tallyhouse.sources.clustered import (
    Clustered,
    Layout,
    compute_bucket_count,
    write_clustered,
)
from tallyhouse.sources.versions import read_published
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    rows,
    count_scanned_rows,
    session_settings,
    find_shuffled_folders,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("clustered")


@pytest.fixture(scope="module")
def sources(spark):
    """Return two skewed DataFrames.

    Keys 7 and null each make up a third of the left rows; key 8 makes up a fifth of the right.
    """
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id DIV 6 END AS key"
    left_df = spark.range(900).selectExpr(key_expr, "id AS a")
    right_df = spark.range(300).selectExpr(
        "if(id % 5 = 0, 8, nullif(id, 3)) AS key", "id AS b"
    )
    return left_df, right_df


@pytest.fixture(scope="module")
def lopsided(sources, folder):
    layout = Layout("key", 4, max_key_rows=50)
    return [
        write_clustered(df, f"lopsided_{side}", f"{folder}/{side}", layout)
        for side, df in zip(("left", "right"), sources)
    ]


def test_clustered_tables_prune_buckets_and_join_without_shuffle(spark, tmp_path):
    left_df, right_df = (
        write_clustered(
            spark.range(500), name, f"{tmp_path}/{name}", Layout("id", 16)
        ).rows
        for name in ("clustered_left", "clustered_right")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_executed_plan(left_df.join(right_df, "id"))
    with session_settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    ):
        assert "SelectedBucketsCount: 1 out of 16" in get_executed_plan(
            left_df.filter("id = 7")
        )


def test_hot_keys_go_to_overflow_and_all_readers_return_all_rows(
    spark, sources, lopsided, folder
):
    left, right = lopsided
    assert (left.hot_keys, right.hot_keys) == ({"7", None}, {"8"})
    assert (left.buckets.count(), left.overflow.count()) == (298, 602)
    parquet_df = read_published(spark, f"{folder}/left").drop("area")
    for df in (left.rows, spark.table("lopsided_left"), parquet_df):
        assert_rows_equal(df, rows(sources[0]))
    assert spark.sql("SELECT * FROM lopsided_left WHERE key = 7").count() == 302


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_clustered_join_matches_dataframe_join(sources, lopsided, as_if_large, how):
    expected = rows(sources[0].join(sources[1], "key", how))
    assert_rows_equal(lopsided[0].join(lopsided[1], how).rows, expected)
    assert_rows_equal(
        Clustered("key", sources[0]).join(lopsided[1], how).rows, expected
    )


def test_non_hot_keys_join_and_aggregate_without_shuffle(lopsided, as_if_large):
    totals = lopsided[0].join(lopsided[1]).per_key(count("*").alias("n"))
    assert (
        "Exchange" not in get_executed_plan(totals.buckets)
        and totals.buckets.count() > 100
    )
    assert_rows_equal(totals.overflow, [(7, 302), (8, 2 * 61)])
    bucketed_plan = re.split(
        r"\n +\+- \*\(\d+\) HashAggregate", get_executed_plan(totals.rows)
    )[0]
    assert "SortMergeJoin" in bucketed_plan and "Exchange" not in bucketed_plan


def test_lookup_join_does_not_shuffle_left_buckets_or_overflow(
    sources, lopsided, as_if_large
):
    joined = lopsided[0].join_lookup(lopsided[1].per_key(F.max("b").alias("b")), "left")
    expected_df = sources[0].join(sources[1].groupBy("key").max("b"), "key", "left")
    assert_rows_equal(joined.rows, rows(expected_df))
    assert "Exchange" not in get_executed_plan(joined.buckets)
    [shuffled_dir] = find_shuffled_folders(joined.overflow, "key")
    assert re.search("/right/.*/area=overflow", shuffled_dir)


def test_non_hot_key_lookup_scans_one_bucket_and_skips_overflow(lopsided):
    [(scanned_dir, n_rows)] = count_scanned_rows(lopsided[0].lookup([20]).rows).items()
    assert scanned_dir.endswith("buckets") and n_rows < 298 / 2
    assert lopsided[0].lookup([7, 20, None]).rows.count() == 304


def test_join_rejects_mismatched_clustering_keys(sources):
    with pytest.raises(ValueError, match="clustered by key and by b"):
        Clustered("key", sources[0]).join(Clustered("b", sources[1]))


def test_hot_key_is_written_and_read_by_multiple_tasks(spark, tmp_path):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "1 AS key", "md5(string(id)) AS payload"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        table = write_clustered(
            df, "all_hot", str(tmp_path), Layout("key", 16, max_key_rows=999)
        )
    assert table.rows.count() == 60_000 and len(table.overflow.inputFiles()) > 1
    assert table.overflow.select(spark_partition_id()).distinct().count() > 1


def test_bloom_filters_skip_row_groups_not_pruned_by_statistics(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id % 4999 AS key", "md5(string(id)) AS code")
    scanned_counts = []
    for lookup_columns in ([], ["code"]):
        layout = Layout("key", 4, lookup_columns, group_rows=500)
        stored_df = write_clustered(df, "with_codes", str(tmp_path), layout).rows
        filtered_df = stored_df.filter("code = md5('777')")
        scanned_counts.append(count_scanned_rows(filtered_df).total())
        assert rows(filtered_df.select("key")) == [(777,)]
    assert scanned_counts[0] > 19_000 and scanned_counts[1] <= 3 * 500


@pytest.mark.parametrize(
    ("n_rows", "buckets"), [(0, 16), (10**9, 128), (10**13, 65_536)]
)
def test_bucket_count_scales_with_row_count(n_rows, buckets):
    assert compute_bucket_count(n_rows) == buckets
