"""Tests for crosstab margins and percentages."""

import random

import pandas as pd
import pytest

from tallyhouse.operators.crosstabs import crosstab, crosstab_percent, with_margins
from tallyhouse.operators.encoding import MAX_LEVELS
from tallyhouse.sources.tables import create_literal_table
from tests.support import assert_rows_equal, rows

NORMALIZE_BY_BASE = {"row": "index", "column": "columns", "table": "all"}


@pytest.mark.parametrize("of", NORMALIZE_BY_BASE)
def test_percentages_match_pandas(spark, of):
    rng = random.Random(2)
    ports = ["S", "S ", "s", "wholes", None]
    records = [(rng.choice([1, 2, 3, None]), rng.choice(ports)) for _ in range(311)]
    actual = crosstab_percent(
        create_literal_table(spark, records, "a int, b string"), ["a"], "b", of=of
    )
    pdf = pd.DataFrame(records, columns=["a", "b"])
    expected_pdf = (
        100 * pd.crosstab(pdf.a, pdf.b, normalize=NORMALIZE_BY_BASE[of])
    ).round(1)
    assert actual.columns == ["a", "S", "S_2", "s_3", "wholes"]
    assert_rows_equal(
        actual, [(int(a), *cells) for a, *cells in expected_pdf.itertuples()]
    )


def test_margins_match_hand_computed_totals(spark):
    records = [("C", "f", "x"), ("C", "m", "x"), ("C", "m", "Total"), ("S", "f", "x")]
    records.append(("S", None, "x"))
    df = create_literal_table(spark, records, "`a.port` string, sex string, c string")
    actual = with_margins(crosstab(df, ["a.port", "sex"], "c"), ["a.port", "sex"])
    assert actual.columns == ["a.port", "sex", "Total", "x", "total_2", "n_summed"]
    expected = [
        ("C", "f", 0, 1, 1, 0),
        ("C", "m", 1, 1, 2, 0),
        ("C", None, 1, 2, 3, 1),
        ("S", "f", 0, 1, 1, 0),
        ("S", None, 0, 1, 1, 1),
        (None, None, 1, 3, 4, 2),
    ]
    assert_rows_equal(actual, expected)


def test_empty_column_yields_null_percentages_and_empty_table_yields_no_rows(spark):
    df = create_literal_table(spark, [(1, "x")], "a int, b string")
    assert_rows_equal(
        crosstab_percent(df, ["a"], "b", ["x", "y"], of="column"), [(1, 100.0, None)]
    )
    assert not rows(with_margins(crosstab(df.limit(0), ["a"], "b"), ["a"]))
    for base in NORMALIZE_BY_BASE:
        assert not rows(crosstab_percent(df.limit(0), ["a"], "b", of=base))


def test_crosstab_percent_supports_max_levels(spark):
    df = spark.range(2 * MAX_LEVELS).selectExpr("id % 2 AS a", "id DIV 2 AS b")
    expected = [(a, *[100 / MAX_LEVELS] * MAX_LEVELS) for a in (0, 1)]
    assert_rows_equal(crosstab_percent(df, ["a"], "b"), expected)
