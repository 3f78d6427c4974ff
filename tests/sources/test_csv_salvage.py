"""Tests for loading a CSV file up to its first quoting error. All malformed data is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, substring_index

from tallyhouse.sources import csv_records
from tallyhouse.sources.csv_import import load_csv
from tests.sources.csv_samples import (
    TINY_SPLITS_CONF,
    random_csv,
    parse_until_error,
    swap_separator,
    write_files,
)
from tests.support import assert_rows_equal, rows, session_settings

AUDIT_COLUMNS = (
    "substring_index(file, '/', -1)",
    "n_records",
    "n_loaded",
    "n_rejected",
    "refusal",
)
NOTES_SCHEMA = {"n": "int", "note": "string"}


@pytest.mark.parametrize(
    ("separator", "settings"), [(",", TINY_SPLITS_CONF), (";", {})]
)
def test_salvage_matches_strict_parser_up_to_first_error(
    spark, tmp_path, separator, settings
):
    rng, contents, expected_loaded, expected_rejects, expected_audit = (
        random.Random(separator),
        {},
        [],
        [],
        [],
    )
    for name in (f"{i}.csv" for i in range(120)):
        generated_csv = random_csv(
            rng, "a,b", rng.choice(['x",;\n\r é', '",\n', "xxx\n"]), damage=0.5
        )
        content = swap_separator(generated_csv, separator)
        records, parse_error = parse_until_error(content, separator)
        if parse_error and parse_error[0] == "bare_return":
            continue
        contents[name] = content
        valid_rows = [
            (*[field or None for field in row], name)
            for _, row in records
            if len(row) == 2
        ]
        lines = enumerate(content.removesuffix("\n").split("\n"), 1)
        rejected_lines = [
            (name, line, text, parse_error[0])
            for line, text in lines
            if parse_error and line >= parse_error[1]
        ]
        n_records = len(records) + len(rejected_lines)
        expected_audit.append(
            (name, n_records, len(valid_rows), n_records - len(valid_rows), None)
        )
        expected_loaded, expected_rejects = (
            expected_loaded + valid_rows,
            expected_rejects + rejected_lines,
        )
    error_counts = Counter(
        reason for _, reason in {(reject[0], reject[3]) for reject in expected_rejects}
    )
    assert len(error_counts) == 2 and min(error_counts.values()) >= 2

    input_dir = write_files(tmp_path, contents)
    schema = {"a": "string", "b": "string"}
    with session_settings(spark, settings):
        result = load_csv(spark, input_dir, schema, True, separator, salvage=True)
    assert_rows_equal(result.files.selectExpr(*AUDIT_COLUMNS), expected_audit)
    assert_rows_equal(
        result.loaded.select("a", "b", substring_index("source_file", "/", -1)),
        expected_loaded,
    )
    quote_rejects_df = result.rejects.filter(col("reason").endswith("_quote"))
    assert_rows_equal(
        quote_rejects_df.selectExpr(AUDIT_COLUMNS[0], "line", "text", "reason"),
        expected_rejects,
    )


def test_repaired_rejects_can_be_reloaded_and_malformed_header_rejects_file(
    spark, tmp_path
):
    malformed_csv = 'n,note\r\n1,"a\r\nb"\r\n2,"Good\r\n\r\nindeed\r\n3,c\r\n'
    input_dir = write_files(
        tmp_path / "in", {"cut.csv": malformed_csv, "head.csv": 'n,"note\n1,a\n'}
    )
    result = load_csv(spark, input_dir, NOTES_SCHEMA, salvage=True)
    expected = [
        ("cut.csv", 5, 1, 4, None),
        ("head.csv", None, None, None, "unclosed_quote"),
    ]
    assert_rows_equal(result.files.selectExpr(*AUDIT_COLUMNS), expected)

    rejected_text = "\n".join(
        text for (text,) in rows(result.rejects.orderBy("line").select("text"))
    )
    repaired_files = {
        "rest.csv": "n,note\n" + rejected_text.replace("indeed", 'indeed"')
    }
    repaired_result = load_csv(
        spark, write_files(tmp_path / "mended", repaired_files), NOTES_SCHEMA
    )
    all_notes = [(1, "a\r\nb"), (2, "Good\r\n\r\nindeed"), (3, "c")]
    assert_rows_equal(result.loaded.union(repaired_result.loaded), all_notes)


def test_rejects_all_lines_after_runaway_quote(spark, tmp_path, monkeypatch):
    content = 'n,note\n1,ok\n2,"Good\n' + "3,swallowed\n" * 30 + '4,5"\n6,ok\n'
    monkeypatch.setattr(csv_records, "_MAX_OVERHANG_BYTES", 200)
    with session_settings(spark, TINY_SPLITS_CONF):
        result = load_csv(
            spark,
            write_files(tmp_path, {"far.csv": content}),
            NOTES_SCHEMA,
            salvage=True,
        )
    assert rows(result.loaded) == [(1, "ok")]
    expected = [(line, "runaway_quote") for line in range(3, 36)]
    assert_rows_equal(result.rejects.select("line", "reason"), expected)
