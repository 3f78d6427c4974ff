"""Tests that CSV reads and writes are lossless."""

import csv
import gzip
import math
import random
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tallyhouse.operators.columns import MissingColumnsError
from tallyhouse.sources.csv_files import (
    MalformedCsvError,
    read_csv,
    read_csv_with_schema,
    write_csv,
)
from tallyhouse.sources.schemas import schema_to_ddl
from tallyhouse.sources.tables import create_literal_table
from tests.sources.csv_samples import (
    TINY_SPLITS_CONF,
    random_csv,
    parse_strict,
    write_files,
)
from tests.support import assert_rows_equal, get_executed_plan, rows, session_settings

STRING_SCHEMA = {"a": "string", "b": "string"}
# Synthetic strings that break naive CSV handling.
EDGE_CASE_STRINGS = [
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    'back\\"slash\\',
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
]
TEXTS = st.text('a ,"\\\r\n\t#\0\x1a\x85\ufeff', min_size=1)


def test_round_trip_preserves_typed_values(spark, tmp_path):
    schema = {
        "text": "string",
        "money": "decimal(18,2)",
        "at": "timestamp_ntz",
        "x": "double",
    }
    timestamp = datetime(2022, 3, 27, 2, 30, 0, 123456)
    texts = [*EDGE_CASE_STRINGS, '"\0', "NA", "\xe9\N{SHIP}" * 20_000]
    records = [(text, Decimal("-0.10"), timestamp, 0.1 + 0.2) for text in texts] + [
        (None,) * 4
    ]
    write_csv(
        create_literal_table(spark, records, schema_to_ddl(schema)),
        str(tmp_path / "out"),
    )
    assert_rows_equal(
        read_csv_with_schema(spark, str(tmp_path / "out"), schema), records
    )


@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=20, max_size=200))
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, records):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(create_literal_table(spark, records, schema_to_ddl(STRING_SCHEMA)), path)
    assert_rows_equal(read_csv_with_schema(spark, path, STRING_SCHEMA), records)


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_files_from_other_writers_are_read_intact(
    spark, tmp_path, line_ending, quoting
):
    records = list(zip(EDGE_CASE_STRINGS, reversed(EDGE_CASE_STRINGS)))
    with open(tmp_path / "in.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_ending, quoting=quoting)
        writer.writerows([("a", "b"), *records])
    assert_rows_equal(
        read_csv_with_schema(spark, str(tmp_path / "in.csv"), STRING_SCHEMA), records
    )


def test_resolves_columns_by_header_per_file(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b\n1,2\n")
    (tmp_path / "other order.csv").write_text("\nb,extra,a,a,A\n4,x,3,9,9\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"b,a\r\n,5"))
    (tmp_path / "empty.csv").write_text("")
    actual_df = read_csv_with_schema(spark, str(tmp_path), {"a": "int", "b": "int"})
    assert_rows_equal(actual_df, [(1, 2), (3, 4), (5, None)])


def test_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("A,c\n1,2\n")
    with pytest.raises(MissingColumnsError, match="a, b"):
        read_csv_with_schema(spark, str(tmp_path), STRING_SCHEMA)


def test_infers_types_after_replacing_null_markers(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "id,fare.paid,flag,code,ticket,blank\n"
        "9007199254740993,NA,True,1,007,\n"
        "null,-Infinity,,1d,08,NaN\n"
        "-2,1.5E-3,false,2,9,\n"
    )
    df = read_csv(spark, str(tmp_path))
    types = [dtype for _, dtype in df.dtypes]
    assert types == ["bigint", "double", "boolean", "string", "bigint", "string"]
    assert rows(df) == [
        (9007199254740993, None, True, "1", 7, None),
        (None, -math.inf, None, "1d", 8, None),
        (-2, 0.0015, False, "2", 9, None),
    ]


def test_raises_on_large_file_without_newlines(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a,b\r" * 100_000)
    with pytest.raises(ValueError, match="No line ends"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("multiline", [None, True])
@pytest.mark.parametrize(
    "content",
    [
        b"id,x\r\n1,2\n3,4\n5,\n",
        b"id,x\n1,2\r\n3,4\r\n5,\r\n",
        b'id,"x"\r\n1,"2"\r\n\r\n3,4\n\n5,',
    ],
)
def test_reads_mixed_line_endings(spark, tmp_path, content, multiline):
    (tmp_path / "in.csv").write_bytes(content)
    assert_rows_equal(
        read_csv(spark, str(tmp_path), multiline=multiline), [(1, 2), (3, 4), (5, None)]
    )


def test_preserves_quoted_newlines_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'a,b\r\n1,"x\r\ny"\n2,"x\ny"\r\n3,z\r\n')
    assert_rows_equal(
        read_csv(spark, str(tmp_path)), [(1, "x\r\ny"), (2, "x\ny"), (3, "z")]
    )


def test_merges_columns_from_all_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x\n1,2\n")
    (tmp_path / "b.csv").write_text(",id,x,x\n3,4,5,6\n")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["id", "x", "column_1", "x_4"]
    assert_rows_equal(df, [(1, 2, None, None), (4, 5, 3, 6)])


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("record", ["3,4,99", "3"])
def test_raises_on_field_count_mismatch(spark, tmp_path, record, multiline):
    (tmp_path / "in.csv").write_text(f"a,b\n1,2\n{record}\n")
    with pytest.raises(
        SparkRuntimeException, match=f"Expected 2 fields in .*in.csv.*: {record}"
    ):
        read_csv_with_schema(spark, str(tmp_path), {"a": "int"}, multiline).count()


def test_file_without_quoted_newlines_is_read_by_multiple_tasks(spark, tmp_path):
    records = "".join(f'{n},"a ""b"", c"{"\r" * (n % 2)}\n' for n in range(5000))
    (tmp_path / "in.csv").write_bytes(f"a,b\n{records}".encode())
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        df = read_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        assert_rows_equal(df, [(n, 'a "b", c') for n in range(5000)])


def test_supports_custom_null_markers_and_long_headers(spark, tmp_path):
    (tmp_path / "in.csv").write_text(f"{'a' * 70_000},b\nn/a,?\nNULL,2\n1,None\n")
    assert_rows_equal(
        read_csv(spark, str(tmp_path)), [(None, "?"), (None, "2"), (1, None)]
    )
    custom_markers_df = read_csv(spark, str(tmp_path), markers=["?", "None"])
    assert_rows_equal(custom_markers_df, [("n/a", None), ("NULL", 2), ("1", None)])


@pytest.mark.parametrize("header", ["a", "a,b,c"])
@pytest.mark.parametrize(
    "characters", ["x,\"\\é'#", 'x ,"\\\r\t\0\x1a\x85\ufeff', 'x ,"\r\n']
)
def test_records_match_strict_parser(spark, tmp_path, header, characters):
    rng = random.Random(header + characters)
    contents = {
        f"[{n}] {{x}}.csv": random_csv(rng, header, characters) for n in range(30)
    }
    records = [
        fields
        for content in contents.values()
        for _, fields in parse_strict(content)[0]
    ]
    schema = dict.fromkeys(header.split(","), "string")
    with session_settings(spark, TINY_SPLITS_CONF):
        actual = rows(
            read_csv_with_schema(spark, write_files(tmp_path, contents), schema)
        )
    assert_rows_equal(
        actual, [tuple(field or None for field in fields) for fields in records]
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        ('x\r\n"a\r"\r\nb\nc\nd\r\n', [("a\r",), ("b",), ("c",), ("d",)]),
        ("\r\nid,x\n1,2\r\n3,4\r\n", [(1, 2), (3, 4)]),
        ("x\r\n \r\n\r\n\t\n", [(" ",), ("\t",)]),
    ],
)
def test_line_ending_is_not_inferred_from_first_line(
    spark, tmp_path, content, expected
):
    assert_rows_equal(
        read_csv(spark, write_files(tmp_path, {"in.csv": content})), expected
    )


@pytest.mark.parametrize(
    ("field", "problem"), [('"Good', "never closes"), ('"Go"od', "closing quote")]
)
def test_malformed_quoting_raises_with_file_and_line_number(
    spark, tmp_path, field, problem
):
    # Deliberately malformed: the second of 100 records has a stray quote.
    records = "".join(f"{n},{field if n == 2 else 'Bad'}\n" for n in range(1, 101))
    with pytest.raises(MalformedCsvError, match=f"{problem} in .*in.csv, from line 3"):
        read_csv(spark, write_files(tmp_path, {"in.csv": f"id,outcome\n{records}"}))


def test_file_with_quoted_newlines_is_read_by_multiple_tasks(spark, tmp_path):
    # The multiline values look like CSV records, and one spans many input splits.
    records = [
        (n, "7,fake\n" * (30_000 if n == 2500 else n % 4) + '"') for n in range(5000)
    ]
    with open(tmp_path / "in.csv", "w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *records])
    spark.sparkContext.setJobGroup(str(tmp_path), "the scan of one large file")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        df = read_csv_with_schema(
            spark, str(tmp_path), {"a": "int", "b": "string"}, multiline=True
        )
    tracker = spark.sparkContext.statusTracker()
    first_job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(str(tmp_path))))
    assert tracker.getStageInfo(first_job.stageIds[0]).numTasks >= 9
    assert_rows_equal(df, records)
    assert "Exchange hashpartitioning" not in get_executed_plan(df)


def test_file_without_quoted_newlines_is_scanned_directly(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"in.csv": 'a,b\r\n"1,\r2", x\r\n\r\n5" disk,""\n'}
    )
    df = read_csv_with_schema(spark, input_dir, STRING_SCHEMA)
    assert df.inputFiles() == [(tmp_path / "in.csv").as_uri()]
    assert_rows_equal(df, [("1,\r2", " x"), ('5" disk', None)])


def test_round_trip_preserves_nulls_in_single_column_file(spark, tmp_path):
    write_csv(
        create_literal_table(spark, [(1,), (None,)], "n int"), str(tmp_path / "out")
    )
    assert_rows_equal(read_csv(spark, str(tmp_path / "out")), [(1,), (None,)])
