"""Edge-case tests for the column expressions."""

import csv
import math
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyhouse.functions import dates, numbers, probability, text, values
from tallyhouse.sources.tables import create_literal_table


@pytest.fixture(scope="module")
def apply(spark):
    """Return a helper that evaluates a column function on input rows of the given types."""

    def evaluate(function, types, *inputs):
        ddl = ", ".join(f"c{index} {dtype}" for index, dtype in enumerate(types))
        records = [item if isinstance(item, tuple) else (item,) for item in inputs]
        df = create_literal_table(spark, records, ddl)
        return [row[0] for row in df.select(function(*map(col, df.columns))).collect()]

    return evaluate


def test_days_between_counts_calendar_days(apply):
    start = datetime(2022, 3, 1, 23, 59)
    end = datetime(2022, 3, 2, 0, 1)
    cases = [(start, end), (end, start), (start, None)]
    assert apply(dates.days_between, ["timestamp_ntz"] * 2, *cases) == [1, -1, None]


def test_month_start_returns_date(apply):
    actual = apply(
        dates.month_start, ["timestamp_ntz"], datetime(2024, 2, 29, 23, 59), None
    )
    assert actual == [date(2024, 2, 1), None]


def test_truncated_mean_rounds_toward_zero(apply):
    cases = [(3, 2), (-7, 2), (None, 0), (0, 0)]
    assert apply(numbers.truncated_mean, ["bigint"] * 2, *cases) == [1, -3, None, None]


def test_rounded_percent_rounds_half_to_even(apply):
    cases = [(1, 16), (3, 16), (1, 2000), (3, 2000), (2, 3), (0, 0)]
    assert apply(numbers.rounded_percent, ["bigint"] * 2, *cases) == [
        6.2,
        18.8,
        0,
        0.2,
        66.7,
        None,
    ]


def test_exceeds_mean_does_not_round_the_mean(apply):
    price, count = Decimal("10.00"), 10**9
    cases = [
        (price, price * count + delta, count)
        for delta in map(Decimal, ("-0.01", "0", "0.01"))
    ]
    types = ["decimal(18,2)", "decimal(28,2)", "bigint"]
    assert apply(numbers.exceeds_mean, types, *cases) == [True, False, False]


def test_band_upper_bound_is_inclusive(apply):
    upper_bounds = {"child": 10, "older": math.inf}
    actual = apply(
        lambda age: numbers.band(age, upper_bounds), ["double"], -1.0, 10.0, 10.5, None
    )
    assert actual == ["child", "child", "older", None]


@given(st.lists(st.floats(allow_nan=False), max_size=200))
def test_value_slice_is_monotonic(apply, samples):
    extremes = [
        -math.inf,
        -sys.float_info.max,
        -5e-324,
        0.0,
        5e-324,
        sys.float_info.max,
        math.inf,
    ]
    slices = apply(numbers.value_slice, ["double"], *sorted(samples + extremes))
    assert slices == sorted(slices)


def test_chi_square_tail_matches_closed_forms(apply):
    cases = [(0.0, 3), (3.0, 1), (900.0, 1), (7.0, 2), (5000.0, 2), (0.0, 0)]
    expected = [
        1,
        math.erfc(math.sqrt(1.5)),
        math.erfc(math.sqrt(450)),
        math.exp(-3.5),
        0,
        1,
    ]
    actual = apply(probability.chi_square_tail, ["double", "bigint"], *cases)
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_nullify_non_finite_replaces_nan_and_infinity_but_preserves_strings(spark):
    records = [(1.5, ""), (math.nan, None), (math.inf, " "), (-math.inf, "NaN")]
    df = create_literal_table(spark, records, "`a.b` double, `c``d` string")
    actual = df.select(
        values.nullify_non_finite(df, "a.b"), values.nullify_non_finite(df, "c`d")
    ).collect()
    assert list(map(tuple, actual)) == [
        (1.5, ""),
        (None, None),
        (None, " "),
        (None, "NaN"),
    ]


def test_recode_returns_null_for_unmapped_values(apply):
    actual = apply(
        lambda sex: values.recode(sex, {"male": 0}), ["string"], "male", "Male", None
    )
    assert actual == [0, None, None]


def test_parse_number_requires_full_match(apply):
    cases = [" 12 ", "12\n", "\t12", "1 2", "", None]
    actual = apply(
        lambda field: text.parse_number(field, "[0-9]+", "int"), ["string"], *cases
    )
    assert actual == [12, None, None, None, None, None]


def test_first_character_returns_full_code_point(apply):
    actual = apply(text.first_character, ["string"], "C85", " B", "\N{SHIP}1", "", None)
    assert actual == ["C", " ", "\N{SHIP}", None, None]


def test_percent_label(apply):
    assert apply(text.percent_label, ["double"], 53.0, 99.96, None) == [
        "53.0%",
        "100.0%",
        None,
    ]


def test_csv_lines_drops_only_bom_and_empty_lines(apply):
    cases = ["\ufeff\r\na\r\n\n \nb\rc", "", "\ufeff", None]
    assert apply(text.csv_lines, ["string"], *cases) == [["a", " ", "b\rc"], [], [], []]


@given(
    st.lists(
        st.lists(st.tuples(st.text('a,"\\ \xe9'), st.booleans()), min_size=2),
        min_size=1,
    )
)
def test_csv_fields_matches_stdlib_parser(apply, records):
    def format_field(field, always_quote):
        needs_quotes = always_quote or "," in field or '"' in field
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    lines = [",".join(format_field(*field) for field in record) for record in records]
    assert apply(text.csv_fields, ["string"], *lines) == list(csv.reader(lines))


def test_csv_fields_handles_very_long_quoted_field(apply):
    long_field = 'a,"' * 100_000
    line = '1,"' + long_field.replace('"', '""') + '",2'
    assert apply(text.csv_fields, ["string"], line) == [["1", long_field, "2"]]
