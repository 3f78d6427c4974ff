"""Lossless CSV reading and writing.

By default, Spark trims spaces, escapes with backslashes, splits on quoted line breaks, applies a
schema by position and truncates or pads records that do not match it. Here, fields follow RFC 4180,
LF and CRLF line endings can be mixed, and columns are resolved by name from each file's header.
A file is either read in full or rejected; use `csv_import` to quarantine malformed records instead.

An initial scan finds files with one plain record per line, which use Spark's built-in reader.
Other files, such as those with quoted line breaks, fall back to `csv_records`. Both readers split
large files across tasks. `multiline` skips the initial scan and uses `csv_records` for all files.
`separator` must be a comma, semicolon, tab or pipe. `encoding` must be in `csv_records.ENCODINGS`;
encodings other than UTF-8 always use `csv_records`.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    btrim,
    coalesce,
    collect_list,
    expr,
    format_string,
    instr,
    is_valid_utf8,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    rtrim,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.text import csv_fields, matches_fully
from tallyhouse.functions.values import named
from tallyhouse.operators.cleaning import sentinels_to_null
from tallyhouse.operators.columns import (
    cast_columns,
    require_columns,
    normalize_column_names,
)
from tallyhouse.sources.csv_records import (
    REASONS,
    unquote_field,
    validate_separator,
    scan_records,
    build_record_pattern,
)
from tallyhouse.sources.quote_scan import UTF8

# Strings that commonly represent a missing value, in addition to the empty field.
MISSING_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # By default, the reader treats a NUL character next to a quote as an escape character.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_IS_FIRST_SPLIT = "_metadata.file_block_start = 0"
_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_NUMBER_PATTERN = r" *+[+-]?(?:(?:[0-9]++[.]?[0-9]*+|[.][0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf(inity)?)) *+"


class MalformedCsvError(ValueError):
    """Raised when a CSV file cannot be parsed without dropping records or adding spurious ones."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of UTF-8 CSV files, one per partition, each with a header."""
    if len(df.columns) == 1:
        # A single null would become a blank line, which readers skip. An empty string is quoted.
        df = df.select(coalesce(df[0].cast("string"), lit(""))).toDF(*df.columns)
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: Mapping[str, str], multiline: bool = False
) -> DataFrame:
    """Read the columns in `schema` from a CSV file or directory; empty fields become null.

    Extra columns are ignored. A column missing from any file raises an error.
    """
    raw_df = read_csv_as_strings(
        spark, path, markers=(), multiline=multiline, required=list(schema)
    )
    return cast_columns(raw_df.select(*map(named, schema)), schema)


def read_csv(
    spark: SparkSession,
    path: str,
    markers: Collection[str] = MISSING_MARKERS,
    multiline: bool = False,
    separator: str = ",",
    encoding: str = UTF8,
) -> DataFrame:
    """Read with `read_csv_as_strings`, then infer each column's type from all of its values."""
    raw_df = read_csv_as_strings(
        spark, path, markers, multiline, separator=separator, encoding=encoding
    )
    return cast_columns(raw_df, infer_types(raw_df, raw_df.columns))


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    markers: Collection[str] = MISSING_MARKERS,
    multiline: bool = False,
    required: Sequence[str] = (),
    respell: Collection[str] = (),
    separator: str = ",",
    encoding: str = UTF8,
) -> DataFrame:
    """Read all columns of all files as strings, converting empty fields and `markers` to null.

    A column missing from a file is filled with nulls, or raises an error if it is `required`.
    Headers are matched to the names in `respell` regardless of case or missing underscores. Blank
    or duplicate names get a position suffix, as in `column_1` or `price_3`. Invalid quoting fails
    immediately; a record that does not match its header fails when read. Blank files are skipped.
    """
    validate_separator(separator)
    may_be_plain = encoding == UTF8 and not multiline
    dfs, paths_by_header = [], (
        _group_files_by_header(spark, path, separator)
        if may_be_plain
        else {None: [path]}
    )
    for header, paths in paths_by_header.items():
        if header is None:
            dfs.extend(_scan_quoted_files(spark, paths, separator, encoding))
        else:
            dfs.append(_scan_plain_files(spark, paths, header, separator))
    if not dfs:
        raise MalformedCsvError(f"{REASONS['no_header']} in {path}")
    dfs = [normalize_column_names(df, respell) for df in dfs]
    for df in dfs:
        require_columns(df.columns, required)
    combined_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return (
        sentinels_to_null(combined_df, combined_df.columns, markers)
        if markers
        else combined_df
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer each column's narrowest type (bigint, double, boolean or string) in a single pass.

    Spark's schema inference supports only one null marker and infers string if others are present.
    """
    if not columns:
        return {}
    int_bit = 1
    double_bit = 2
    bool_bit = 4
    string_bit = 8
    mask_exprs = [
        bit_or(
            when(col.isNull(), 0)
            .when(
                matches_fully(col, _INTEGER_PATTERN)
                & col.try_cast("bigint").isNotNull(),
                int_bit,
            )
            .when(matches_fully(col, _NUMBER_PATTERN), double_bit)
            .when(col.isin("true", "True", "TRUE", "false", "False", "FALSE"), bool_bit)
            .otherwise(string_bit)
        )
        for col in map(named, columns)
    ]
    types = {
        int_bit: "bigint",
        double_bit: "double",
        int_bit | double_bit: "double",
        bool_bit: "boolean",
    }
    masks = df.agg(*mask_exprs).first()
    return {
        name: types.get(mask, "string")
        for name, mask in zip(columns, masks, strict=True)
    }


def _group_files_by_header(
    spark: SparkSession, path: str, separator: str
) -> dict[tuple[str, ...] | None, list[str]]:
    """Group files with one plain record per line by header, and all other files under None."""
    line = F.col("value")
    row_id = when(expr(_IS_FIRST_SPLIT), monotonically_increasing_id())
    # Aggregating only a hash of the first line keeps this scan in whole-stage codegen.
    header_hash = when(
        bool_and(_is_plain(line, separator)), min_by(xxhash64(line), "place")
    )
    file_groups = (
        spark.read.text(path, lineSep="\n")
        .select("_metadata.file_path", line, row_id.alias("place"))
        .groupBy("file_path")
        .agg(header_hash.alias("kind"))
        .groupBy("kind")
        .agg(sort_array(collect_list("file_path")).alias("uris"))
    )
    paths_by_header = defaultdict(list)
    for row in sorted(file_groups.collect(), key=lambda row: row.uris):
        paths = [*map(as_pattern, row.uris)]
        paths_by_header[
            (
                None
                if row.kind is None
                else _read_header_fields(spark, paths[0], separator)
            )
        ] += paths
    return (
        paths_by_header
        if len(paths_by_header) > 1
        else {header: [path] for header in paths_by_header}
    )


def _read_header_fields(
    spark: SparkSession, path: str, separator: str
) -> tuple[str, ...] | None:
    line = nullif(rtrim("value", lit("\r")), lit(""))
    lines = spark.read.text(path, lineSep="\n").filter(_IS_FIRST_SPLIT)
    fields = lines.select(csv_fields(line, separator)).first()[0]
    return fields and tuple(fields)


def _is_plain(line: Column, separator: str) -> Column:
    """Check whether a line is blank or is a complete record that Spark parses losslessly.

    Spark's reader skips lines of only spaces or control characters, strips a byte order mark from
    the start of any line, and does not report whether a trailing carriage return was quoted.
    """
    has_embedded_cr = line.contains("\r") & (instr(line, "\r") < length(line))
    has_no_quoting = ~line.contains('"') & ~has_embedded_cr
    is_record = has_no_quoting | matches_fully(
        line, rf'{build_record_pattern(separator)}(?<!\r")\r?'
    )
    has_visible_chars = (line >= "!") | line.rlike(r"[^\x00-\x20]")
    is_utf8_without_bom = is_valid_utf8(line) & ~line.startswith("\N{BYTE ORDER MARK}")
    return line.isin("", "\r") | (is_record & has_visible_chars & is_utf8_without_bom)


def as_pattern(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _scan_plain_files(
    spark: SparkSession, paths: list[str], header: Sequence[str], separator: str
) -> DataFrame:
    field_names = [f"field_{position}" for position in range(len(header))]
    # Disable column pruning so that the reader validates each record's field count.
    reader = spark.read.options(**_CSV_OPTIONS, sep=separator, columnPruning=False)
    records = reader.csv(
        paths,
        StructType(
            [StructField(name, StringType()) for name in (*field_names, "malformed")]
        ),
        lineSep="\n",
        columnNameOfCorruptRecord="malformed",
    )
    fields = [*map(F.col, field_names)]
    malformed = F.col("malformed")
    is_blank = (
        btrim(malformed, lit("\r\n")) == "" if len(fields) > 1 else malformed.isNull()
    )
    is_valid = when((fields[0] == "\r") & is_blank, False).when(
        malformed.isNull(), True
    )
    error_expr = _raise_malformed_record(
        len(header), F.col("_metadata.file_path"), malformed
    )
    valid_df = records.filter(is_valid.otherwise(error_expr))
    return valid_df.select(*fields[:-1], _strip_trailing_cr(fields[-1])).toDF(
        *_deduplicate_column_names(header)
    )


def _scan_quoted_files(
    spark: SparkSession, paths: list[str], separator: str, encoding: str
) -> Iterator[DataFrame]:
    """Parse arbitrary CSV files with `csv_records`, yielding one DataFrame per distinct header."""
    scan = scan_records(spark, paths, separator, encoding=encoding)
    file_groups = scan.files.groupBy("header", "refusal").agg(
        F.min(struct("file", "refusal_line"))
    )
    for header, error_code, (file, line) in sorted(
        file_groups.collect(), key=lambda row: row[2].file
    ):
        if error_code == "no_header":
            continue
        if error_code:
            raise MalformedCsvError(
                f"{REASONS[error_code]} in {file}, from line {line}"
            )
        records = scan.records(scan.files.filter(F.col("header") == lit(header)))
        location = format_string("%s, line %d (%s)", "file", "line", "reason")
        is_valid = when(F.col("reason").isNull(), True)
        valid_df = records.filter(
            is_valid.otherwise(
                _raise_malformed_record(len(header), location, F.col("text"))
            )
        )
        fields = [
            unquote_field(F.col("fields")[position]) for position in range(len(header))
        ]
        yield valid_df.select(fields).toDF(*_deduplicate_column_names(header))


def _raise_malformed_record(
    num_fields: int, location: Column, record: Column
) -> Column:
    message_template = (
        f"Expected {num_fields} fields in %s, but found the record: %.200s"
    )
    return raise_error(format_string(message_template, location, record))


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Make column names unique under case-insensitive comparison, as Spark requires."""
    names = {}
    for position, name in enumerate(header, 1):
        name = name or f"column_{position}"
        while name.lower() in names:
            name = f"{name}_{position}"
        names[name.lower()] = name
    return list(names.values())


def _strip_trailing_cr(field: Column) -> Column:
    stripped = nullif(left(field, length(field) - 1), lit(""))
    return when(field.endswith("\r"), stripped).otherwise(field)
