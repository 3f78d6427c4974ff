"""Tests for fitting and reusing one-hot encodings."""

import math
import random
from collections import Counter

from tallyhouse.operators.codings import (
    CategoryEncoding,
    apply_encodings,
    fit_encodings,
    load_encodings,
    save_encodings,
)
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.versions import publish
from tests.support import assert_rows_equal, get_executed_plan


def test_saved_encoding_produces_same_columns_on_new_data(spark, tmp_path):
    ports = ["S", "S", "s", "s", "other", "other", "Q", None, None]
    train_df = create_literal_table(
        spark, [(port,) for port in ports], "`the.port` string"
    )
    save_encodings(
        spark, fit_encodings(train_df, ["the.port"], min_rows=2), f"{tmp_path}/codings"
    )

    expected = [
        ("s", 0, 0, 1, 0),
        ("other", 0, 1, 0, 0),
        ("Q", 0, 0, 0, 1),
        ("S ", 0, 0, 0, 1),
        (None, 0, 0, 0, 0),
    ]
    new_df = create_literal_table(
        spark, [row[:1] for row in expected], "`the.port` string"
    )
    encoded_df = apply_encodings(new_df, load_encodings(spark, f"{tmp_path}/codings"))
    assert encoded_df.columns[1:] == [
        f"the.port_{suffix}" for suffix in ("S", "other", "s_2", "other_2")
    ]
    assert "Exchange" not in get_executed_plan(encoded_df)
    assert_rows_equal(publish(encoded_df, f"{tmp_path}/coded"), expected)


def test_selects_exact_top_levels_of_high_cardinality_column(spark):
    rng = random.Random(1)
    tickets = [rng.randrange(3000) for _ in range(6000)] + [7] * 3000
    counts = Counter(map(str, tickets))
    top_levels = sorted(counts, key=lambda level: (-counts[level], level))[:25]
    df = create_literal_table(spark, [(ticket,) for ticket in tickets], "ticket int")
    [encoding] = fit_encodings(df, ["ticket"], max_levels=25)
    assert list(encoding.indicators) == sorted(top_levels)

    *indicator_sums, other_count = (
        apply_encodings(df, [encoding]).drop("ticket").groupBy().sum().first()
    )
    assert indicator_sums == [counts[level] for level in encoding.indicators]
    assert other_count == len(tickets) - sum(indicator_sums)


def test_encodings_avoid_name_collisions_and_skip_missing_values(spark):
    df = create_literal_table(
        spark, [("b_1.0", 1.0), (None, math.nan)], "a string, a_b double"
    )
    encodings = fit_encodings(df, ["a", "a_b"])
    assert [encoding.indicators for encoding in encodings] == [
        {"b_1.0": "a_b_1.0"},
        {"1.0": "a_b_1.0_2"},
    ]
    assert_rows_equal(
        apply_encodings(df, encodings).drop("a", "a_b"), [(1, 0, 1, 0), (0, 0, 0, 0)]
    )


def test_encoding_fitted_on_empty_table_maps_all_levels_to_other(spark):
    df = create_literal_table(spark, [("x",), (None,)], "a string")
    encodings = fit_encodings(df.limit(0), ["a"])
    assert encodings == [CategoryEncoding("a", {}, "a_other")]
    assert_rows_equal(apply_encodings(df, encodings), [("x", 1), (None, 0)])
