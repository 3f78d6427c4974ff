"""Tests that operators treat column names literally, even with dots, spaces and backticks."""

import pytest

from tallyhouse.operators import (
    cleaning,
    correlation,
    crosstabs,
    distributions,
    evaluation,
    independence,
    joins,
    outliers,
    ranking,
    sampling,
    sequences,
)
from tests.support import assert_rows_equal, rows

OPERATORS = {
    "crosstab": lambda df, key, by, x, y: crosstabs.crosstab_percent(df, [by], y),
    "shares": lambda df, key, by, x, y: crosstabs.share_within_group(df, [by], y),
    "target_rate": lambda df, key, by, x, y: crosstabs.target_rate(df, [by], y),
    "log_histogram": lambda df, key, by, x, y: distributions.log_histogram(df, x, by),
    "density": lambda df, key, by, x, y: distributions.estimate_grouped_density(
        df, x, [by]
    ),
    "rank": lambda df, key, by, x, y: ranking.rank_within(df, [by], x),
    "lag": lambda df, key, by, x, y: sequences.lag_difference(df, x, [by], [key]),
    "group_median": lambda df, key, by, x, y: cleaning.fill_group_median(df, x, [by]),
    "group_mean": lambda df, key, by, x, y: joins.filter_above_group_mean(df, x, [by]),
    "totals": lambda df, key, by, x, y: joins.filter_groups_above_mean_total(
        df, x, [by]
    ),
    "outliers": lambda df, key, by, x, y: outliers.count_outliers_by_group(
        df, x, [by], key
    ),
    "auc": lambda df, key, by, x, y: evaluation.roc_auc(df, [x], y, [by]).drop("score"),
    "folds": lambda df, key, by, x, y: sampling.assign_stratified_folds(df, y, key),
    "test": lambda df, key, by, x, y: independence.chi_square(df, [by], y, key).drop(
        "factor"
    ),
    "r": lambda df, key, by, x, y: correlation.target_correlations(df, [x], y).select(
        "r"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_special_characters_in_column_names_do_not_change_results(spark, name):
    df = spark.range(1, 30).selectExpr(
        "id", "id % 3", "double(nullif(id % 7, 2))", "id % 2"
    )
    plain_names = ["key", "group", "x", "y"]
    special_names = ["row.id", "a.b", "unit price.net", "is.`ok`"]
    expected = rows(OPERATORS[name](df.toDF(*plain_names), *plain_names))
    assert_rows_equal(
        OPERATORS[name](df.toDF(*special_names), *special_names), expected
    )
