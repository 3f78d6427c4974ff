"""Tests for CSV files in single-byte encodings. The undefined bytes are synthetic test data."""

import random

import pytest

from tallyhouse.sources.csv_files import read_csv
from tallyhouse.sources.csv_import import load_csv
from tests.sources.csv_samples import (
    TINY_SPLITS_CONF,
    random_csv,
    parse_strict,
    write_files,
)
from tests.support import assert_rows_equal, session_settings

STRING_SCHEMA = {"a": "string", "b": "string"}


@pytest.mark.parametrize(
    ("encoding", "letters"),
    [("windows-1252", "€ãÃ©œ"), ("iso-8859-1", "ÿ\x85\xa0"), ("windows-1251", "Жя№")],
)
def test_decoded_records_match_strict_parser(spark, tmp_path, encoding, letters):
    rng = random.Random(3)
    contents = {
        f"{i}.csv": random_csv(rng, "a,b", f'x",\n{letters}') for i in range(30)
    }
    input_dir = write_files(
        tmp_path, {name: text.encode(encoding) for name, text in contents.items()}
    )
    records = [
        fields for text in contents.values() for _, fields in parse_strict(text)[0]
    ]
    with session_settings(spark, TINY_SPLITS_CONF):
        loaded_df = load_csv(spark, input_dir, STRING_SCHEMA, encoding=encoding).loaded
    assert len(records) > 50
    assert_rows_equal(
        loaded_df, [tuple(field or None for field in fields) for fields in records]
    )


def test_infers_schema_of_spreadsheet_export(spark, tmp_path):
    content = 'cidade;preço\r\nSão Paulo;1.5\r\n"Goiânia;\n€";NA\r\n'.encode(
        "windows-1252"
    )
    input_dir = write_files(tmp_path, {"cities.csv": content})
    actual_df = read_csv(spark, input_dir, separator=";", encoding="windows-1252")
    assert actual_df.dtypes == [("cidade", "string"), ("preço", "double")]
    assert_rows_equal(actual_df, [("São Paulo", 1.5), ("Goiânia;\n€", None)])


def test_undefined_byte_rejects_record_or_whole_file_if_in_header(spark, tmp_path):
    contents = {
        "record.csv": b"a,b\n\xe9,1\n\xc3\x81,2\n",
        "header.csv": b"a,b,\x9d\n1,2,3\n",
    }
    result = load_csv(
        spark, write_files(tmp_path, contents), STRING_SCHEMA, encoding="windows-1252"
    )
    assert_rows_equal(result.loaded, [("é", "1")])
    expected_reject = (3, "Ã\N{REPLACEMENT CHARACTER},2", "undefined_byte")
    assert_rows_equal(
        result.rejects.select("line", "text", "reason"), [expected_reject]
    )
    assert_rows_equal(
        result.files.select("n_records", "refusal"),
        [(2, None), (None, "undefined_byte")],
    )


def test_rejects_encoding_without_single_byte_newlines(spark, tmp_path):
    with pytest.raises(ValueError, match="An encoding is one of"):
        read_csv(spark, str(tmp_path), encoding="utf-16")
