"""Hand-computed indicator and crosstab tests for levels differing only in case or whitespace."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.operators.crosstabs import crosstab, crosstab_percent
from tallyhouse.operators.encoding import make_level_column_names, one_hot
from tallyhouse.passengers.queries import passenger_level_tables
from tallyhouse.passengers.sql import LEVEL_COUNTS_BY_SEX_AND_CLASS
from tallyhouse.plans.level_tables import write_level_tables
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.versions import publish, read_published
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    rows,
    write_tables,
)

PORTS = [("f", "S")] * 13 + [
    ("f", "s"),
    ("f", "S "),
    ("f", "C"),
    ("f", None),
    ("m", "s"),
]


@pytest.fixture(scope="module")
def ports(spark):
    return create_literal_table(spark, PORTS, "sex string, port string")


@pytest.mark.parametrize(
    ("levels", "taken", "names"),
    [
        ([1, 2.5, "a b"], [], ["1", "2.5", "a b"]),
        ([" S", "S", "S ", "s"], [], ["S_2", "S", "S_3", "s_4"]),
        (["S", "s", "S_2"], [], ["S", "s_3", "S_2"]),
        (["", " ", "Blank"], [], ["blank_2", "blank_3", "Blank"]),
        (["sex", "\xe9", "e\u0301"], ["Sex"], ["sex_2", "\xe9", "e\u0301_2"]),
    ],
)
def test_column_names_preserve_level_text_where_possible(levels, taken, names):
    assert make_level_column_names(levels, taken=taken) == names


@settings(max_examples=300)
@given(st.lists(st.text("sS _23", max_size=4)), st.sampled_from(["", "s_"]))
def test_column_names_are_unique_after_normalization(levels, prefix):
    names = [*make_level_column_names(levels, prefix, taken=["s_2"]), "s_2"]
    assert len({name.strip().lower() for name in names}) == len(levels) + 1 and all(
        names
    )


def test_one_hot_distinguishes_case_and_whitespace_variants(ports, tmp_path):
    published_df = publish(
        one_hot(ports.selectExpr("port", "7 AS at_s_2"), "port", "at"), str(tmp_path)
    )
    assert published_df.columns == ["port", "at_s_2", "at_S", "at_S_3", "at_s_4"]
    indicators = {
        "C": (0, 0, 0),
        "S": (1, 0, 0),
        "S ": (0, 1, 0),
        "s": (0, 0, 1),
        None: (0, 0, 0),
    }
    assert_rows_equal(published_df, [(port, 7, *indicators[port]) for _, port in PORTS])


def test_crosstabs_with_colliding_level_names_can_be_published(ports, tmp_path):
    counts_df = publish(crosstab(ports, ["sex"], "port"), f"{tmp_path}/counts")
    percentages_df = publish(
        crosstab_percent(ports, ["sex"], "port"), f"{tmp_path}/shares"
    )
    assert (
        counts_df.columns == percentages_df.columns == ["sex", "C", "S", "S_2", "s_3"]
    )
    assert_rows_equal(counts_df, [("f", 1, 13, 1, 1), ("m", 0, 0, 0, 1)])
    assert_rows_equal(
        percentages_df, [("f", 6.2, 81.2, 6.2, 6.2), ("m", 0.0, 0.0, 0.0, 100.0)]
    )


def test_disambiguates_levels_that_collide_under_jvm_case_folding(spark, tmp_path):
    levels = [*"iIıİkK\N{KELVIN SIGN}σςΣ", "key", "a.b", "`", ""]
    df = create_literal_table(
        spark, [("x", level) for level in levels], "key string, level string"
    )
    published_df = publish(crosstab_percent(df, ["key"], "level"), str(tmp_path))
    assert rows(published_df) == [("x", *[7.1] * 14)]


def test_published_mapping_lists_column_names_for_every_level(spark, ports, tmp_path):
    write_level_tables(ports, ["port"], ["sex"], str(tmp_path))
    column_names = ["C", "S", "S_2", "s_3"], [None, "port_S", "port_S_2", "port_s_3"]
    level_mapping = zip(["C", "S", "S ", "s"], *column_names)
    assert_rows_equal(
        read_published(spark, f"{tmp_path}/levels"),
        [("port", *entry) for entry in level_mapping],
    )
    assert read_published(spark, f"{tmp_path}/indicators").count() == len(PORTS)


@pytest.mark.parametrize("tables", ["shared", "odd", "empty"])
def test_passenger_level_tables_match_reference_sql(spark, tmp_path, tables):
    custom_tables = {
        "passengers": (
            generate_edge_case_tables(seed=2)["passengers"] if tables == "odd" else []
        )
    }
    input_dir = (
        data_dir("sf0.01")
        if tables == "shared"
        else write_tables(tmp_path, custom_tables)
    )
    actual = passenger_level_tables(spark, input_dir)
    assert_matches_sql(
        actual.drop("indicator_column"), LEVEL_COUNTS_BY_SEX_AND_CLASS, input_dir
    )
    named_levels = {
        (row[0], row[3], row[7].lower()) for row in rows(actual) if row[6] is not None
    }
    assert len({name for _, _, name in named_levels}) == len(named_levels)
