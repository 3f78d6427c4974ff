"""Tests for reading CSV files with non-comma separators, using synthetic data."""

import random

import pytest

from tallyhouse.sources.csv_files import (
    MalformedCsvError,
    read_csv,
    read_csv_as_strings,
)
from tests.sources.csv_samples import (
    TINY_SPLITS_CONF,
    random_csv,
    parse_strict,
    swap_separator,
    write_files,
)
from tests.support import assert_rows_equal, session_settings


@pytest.mark.parametrize("separator", [";", "\t", "|"])
def test_single_line_and_multiline_records_match_strict_parser(
    spark, tmp_path, separator
):
    rng = random.Random(separator)
    contents = {}
    expected = []
    for file_index in range(40):
        characters = rng.choice(['xx", é', 'x",\n\r']) + separator
        content = swap_separator(random_csv(rng, "a,b,c", characters), separator)
        contents[f"{file_index}.csv"] = content
        records, parse_error = parse_strict(content, separator)
        assert parse_error is None
        expected += [tuple(field or None for field in fields) for _, fields in records]
    with session_settings(spark, TINY_SPLITS_CONF):
        actual_df = read_csv_as_strings(
            spark, write_files(tmp_path, contents), (), separator=separator
        )
        assert actual_df.columns == ["a", "b", "c"]
        assert_rows_equal(actual_df, expected)


def test_comma_is_literal_and_does_not_terminate_quoted_field(spark, tmp_path):
    valid_dir = write_files(tmp_path / "sound", {"in.csv": 'n;"a;b"\n1;x, y\n2;NA\n'})
    actual_df = read_csv(spark, valid_dir, separator=";")
    assert actual_df.dtypes == [("n", "bigint"), ("a;b", "string")]
    assert_rows_equal(actual_df, [(1, "x, y"), (2, None)])
    with pytest.raises(MalformedCsvError, match="follows a closing quote"):
        read_csv(
            spark,
            write_files(tmp_path / "bad", {"in.csv": 'a;b\n"x",y\n'}),
            separator=";",
        )


@pytest.mark.parametrize("separator", ["", '"', "\n", ",,"])
def test_rejects_unsupported_separators(spark, tmp_path, separator):
    with pytest.raises(ValueError, match="A separator is one of"):
        read_csv(spark, str(tmp_path), separator=separator)
