"""Tests for schema conformance, cleaning, encoding and sampling."""

import math
from collections import Counter

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import col, desc
from pyspark.sql.types import NumericType

from tallyhouse.operators import cleaning, columns, encoding, sampling
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, rows


def test_conform_columns_reorders_and_drops_extras(spark):
    df = create_literal_table(spark, [(1, 2, 3, 4)], "b int, extra int, a int, id int")
    assert rows(columns.conform_columns(df, ["a", "b"], keep=["id"])) == [(4, 3, 1)]


def test_conform_columns_reports_all_missing_columns(spark):
    df = create_literal_table(spark, [], "A int, c int, extra int")
    with pytest.raises(columns.MissingColumnsError, match="a, b") as exc_info:
        columns.conform_columns(df, ["a", "b", "c"])
    assert exc_info.value.columns == ("a", "b")


def test_select_by_type_returns_matching_columns(spark):
    df = create_literal_table(
        spark, [], "a int, b string, c decimal(5,2), d boolean, e double"
    )
    assert columns.select_by_type(df, NumericType).columns == ["a", "c", "e"]


def test_invalid_cast_raises_only_in_strict_mode(spark):
    df = create_literal_table(spark, [("1",), ("one",)], "x string")
    assert rows(columns.cast_columns(df, {"x": "int"}, strict=False)) == [(1,), (None,)]
    with pytest.raises(NumberFormatException):
        columns.cast_columns(df, {"x": "int"}).collect()


def test_clean_table_computes_median_before_dropping_rows(spark):
    records = [
        (10.0, "S", "C1"),
        (20.0, "S", ""),
        (90.0, None, None),
        (math.nan, "Q", None),
    ]
    df = create_literal_table(spark, records, "age double, port string, cabin string")
    cleaned_df = cleaning.clean_table(df, ["age"], {"cabin": "Unknown"}, ["port"])
    assert_rows_equal(
        cleaned_df, [(10.0, "S", "C1"), (20.0, "S", ""), (20.0, "Q", "Unknown")]
    )


def test_fill_group_median_falls_back_to_overall_median(spark):
    records = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", None),
        ("b", math.inf),
        (None, 9.0),
        (None, None),
    ]
    df = create_literal_table(spark, records, "key string, x double")
    expected = [
        ("a", 1.0, "given"),
        ("a", 2.0, "given"),
        ("a", 1.5, "group"),
        ("b", 2.0, "overall"),
        (None, 9.0, "given"),
        (None, 2.0, "overall"),
    ]
    assert_rows_equal(cleaning.fill_group_median(df, "x", ["key"]), expected)


def test_fill_group_median_leaves_all_null_column_unfilled(spark):
    df = create_literal_table(spark, [("a", None)], "key string, x double")
    assert_rows_equal(
        cleaning.fill_group_median(df, "x", ["key"]), [("a", None, "none")]
    )


def test_fill_defaults_imputes_values_and_adds_missing_columns(spark):
    df = create_literal_table(spark, [(1.0,), (None,), (math.nan,)], "a double")
    assert rows(cleaning.fill_defaults(df, {"a": 70, "b": 5})) == [
        (1, 5),
        (70, 5),
        (70, 5),
    ]


def test_only_listed_sentinels_become_null(spark):
    df = create_literal_table(spark, [(-7, -7), (-6, 0), (None, 0)], "a int, b int")
    assert rows(cleaning.sentinels_to_null(df, ["a"], (-7, -8))) == [
        (None, -7),
        (-6, 0),
        (None, 0),
    ]


def test_one_hot_drops_first_sorted_level(spark):
    df = create_literal_table(spark, [("S",), ("C",), ("Q",), (None,)], "port string")
    encoded_df = encoding.one_hot(df, "port", "at")
    assert encoded_df.columns == ["port", "at_Q", "at_S"]
    assert rows(encoded_df) == [("S", 0, 1), ("C", 0, 0), ("Q", 1, 0), (None, 0, 0)]


def test_one_hot_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="levels"):
        encoding.one_hot(spark.range(encoding.MAX_LEVELS + 1), "id", "is")
    with pytest.raises(ValueError, match="more than 2 levels"):
        encoding.one_hot(spark.range(3), "id", "is", max_levels=2)
    assert (
        len(encoding.get_sorted_levels(spark.range(1500), "id", max_levels=1500))
        == 1500
    )


def test_log1p_is_null_where_undefined(spark):
    df = create_literal_table(
        spark, [(0.0,), (-0.5,), (-1.0,), (-9.0,), (math.inf,)], "x double"
    )
    expected = [(0.0,), (math.log(0.5),), (None,), (None,), (None,)]
    assert_rows_equal(encoding.log1p_columns(df, ["x"]), expected)


def test_sample_is_independent_of_row_order_and_partitioning(spark):
    df = spark.range(1000)
    sampled_rows = rows(sampling.sample_rows(df, "id"))
    assert len(set(sampled_rows)) == 20
    assert (
        rows(sampling.sample_rows(df.orderBy(desc("id")).repartition(7), "id"))
        == sampled_rows
    )
    assert sampling.sample_rows(spark.range(3), "id").count() == 3


def test_sampling_is_unbiased_between_table_halves(spark):
    samples = [
        sampling.sample_rows(spark.range(1000), "id", seed=seed) for seed in range(50)
    ]
    sampled_ids = [row.id for sample in samples for row in sample.collect()]
    assert 0.42 <= sum(key < 500 for key in sampled_ids) / len(sampled_ids) <= 0.58


def test_train_test_split_depends_only_on_key_and_seed(spark):
    split = dict(rows(sampling.split_train_test(spark.range(10_000), "id")))
    assert abs(Counter(split.values())["test"] - 2000) <= 201
    subset_split = dict(
        rows(sampling.split_train_test(spark.range(0, 10_000, 3).repartition(5), "id"))
    )
    assert subset_split.items() <= split.items()
    assert (
        dict(rows(sampling.split_train_test(spark.range(10_000), "id", seed=1)))
        != split
    )


def test_stratified_folds_are_balanced_and_deterministic(spark):
    df = spark.range(1003).withColumn("label", (col("id") < 108).cast("int"))
    folds_df = sampling.assign_stratified_folds(df, "label", "id")
    fold_sizes = Counter((label, fold) for _, label, fold in rows(folds_df))
    assert sorted(fold_sizes[1, fold] for fold in range(5)) == [21, 21, 22, 22, 22]
    assert [fold_sizes[0, fold] for fold in range(5)] == [179] * 5
    assert_rows_equal(
        sampling.assign_stratified_folds(df.repartition(3), "label", "id"),
        rows(folds_df),
    )
