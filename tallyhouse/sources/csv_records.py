"""Split CSV files into records using multiple tasks per file, with support for multiline fields.

1. Each task reads one byte range once and stages it as fragments; see `quote_scan`.
2. A prefix scan over one summary row per range resolves each range's entry state and first line
   number, and each file's record count or the location of its first quoting error.
3. Most fragments are already complete records. Only the rest are shuffled for reassembly.

Fields follow RFC 4180. Records end with LF, preceded by any number of CRs; blank lines are skipped.
Record boundaries are reliable before a quoting error and ambiguous after it.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    input_file_block_start,
    input_file_name,
    is_valid_utf8,
    last,
    length,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    posexplode,
    replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.text import csv_fields, matches_fully, split_raw_csv_fields
from tallyhouse.sources.quote_scan import (
    BROKEN,
    PREVIOUS_RANGE_RECORD,
    INSIDE,
    OUTSIDE,
    FRAGMENT_SCHEMA,
    UTF8,
    split_into_fragments,
)
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.workspace import distribute_library, stage

# Reason codes for rejected files and records.
REASONS = {
    "unclosed_quote": "A quote never closes",
    "stray_quote": "Neither a separator nor the end of the record follows a closing quote",
    "runaway_quote": "A quote stays open for too long to be a field",
    "no_header": "No CSV header found",
    "missing_columns": "The header lacks required columns",
    "not_utf8": "The text is not UTF-8",
    "undefined_byte": "A byte stands for no character in the file's encoding",
    "bare_carriage_return": "No line ends after an unquoted carriage return",
    "surplus_field": "There are more fields than in the header",
    "missing_field": "There are fewer fields than in the header",
    "bad_value": "A field does not fit the type of its column",
}

SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}
# UTF-8 plus the single-byte code pages used by European and American spreadsheet exports.
ENCODINGS = (
    UTF8,
    "windows-1250",
    "windows-1251",
    "windows-1252",
    "iso-8859-1",
    "iso-8859-15",
)

# Covers 128 TB at 128 MB per range. Above this, fragments and ranges use a shuffle join.
_MAX_BROADCAST_RANGES = 1 << 20
# A single task reassembles each record, so limit how far it can extend past its starting range.
_MAX_OVERHANG_BYTES = 256 << 20
_RANGE = ["file_id", "start"]


@dataclass(frozen=True)
class RecordScan:
    """The result of scanning CSV files for record boundaries.

    `files` has one row per file: `file_id`, `file`, `header` as an array of names, and either
    `n_records` (excluding the header) or the rejection reason in `refusal` and the line number of
    the malformed record in `refusal_line`.
    """

    files: DataFrame
    _pieces: DataFrame
    _ranges: DataFrame
    _sewn: DataFrame
    _n_ranges: int
    _separator: str
    _encoding: str
    _salvages: bool

    def records(self, files_df: DataFrame) -> DataFrame:
        """Return the data records of the accepted files in `files_df`, with their file's columns.

        Adds the 1-based starting `line`, the `text`, the raw `fields` and, for malformed records,
        a `reason`. In a salvaged file, each line from the record with the quoting error onward is
        returned as a malformed record with no fields and keeps any trailing carriage return.
        """
        selected_files_df = files_df.withColumn("n_columns", size("header")).drop(
            "header"
        )
        fragments_df = _assign_record_lines(
            self._pieces,
            self._ranges.join(selected_files_df, "file_id"),
            self._n_ranges,
        )
        complete_df = fragments_df.filter(
            "is_certain AND is_whole AND NOT is_header AND NOT is_blank"
        )
        reassembled_df = self._sewn.filter(~col("is_header")).join(
            selected_files_df, "file_id"
        )
        columns = [*selected_files_df.columns, "line", "text"]
        raw_df = complete_df.select(columns).union(reassembled_df.select(columns))
        records_df = raw_df.withColumns(_decode_record(self._separator, self._encoding))

        # Wrap the split in a generator so it runs once, however many filters and columns use it.
        fields = split_raw_csv_fields(col("text"), self._separator)
        split_df = records_df.withColumn("fields", explode(array(fields)))
        field_count_diff = size("fields") - col("n_columns")
        field_count_error = when(field_count_diff > 0, "surplus_field").when(
            field_count_diff < 0, "missing_field"
        )
        validated_df = split_df.withColumn(
            "reason", coalesce("reason", field_count_error)
        )
        if not self._salvages:
            return validated_df
        rejected_lines_df = _reject_lines_from_error(fragments_df).select(
            *columns, "reason"
        )
        return validated_df.unionByName(rejected_lines_df, allowMissingColumns=True)


def scan_records(
    spark: SparkSession,
    paths: list[str],
    separator: str = ",",
    salvage: bool = False,
    encoding: str = UTF8,
) -> RecordScan:
    """Scan CSV files or directories once, staging a compressed copy in the workspace.

    A quoting error rejects the file. With `salvage`, it does so only if it occurs in the header.
    """
    validate_separator(separator)
    if encoding not in ENCODINGS:
        raise ValueError(f"An encoding is one of {list(ENCODINGS)}, not {encoding!r}")
    distribute_library(spark)
    source_df = spark.read.text(paths, lineSep="\n")
    lines_df = source_df.select(
        xxhash64(input_file_name()).alias("file_id"),
        input_file_block_start().alias("start"),
        col("value").cast("binary").alias("text"),
    )
    # Stage the fragments: input splits depend on the available cores, so a rescan could differ.
    fragments_df = stage(
        lines_df.mapInArrow(
            lambda batches: split_into_fragments(batches, separator, encoding),
            FRAGMENT_SCHEMA,
        )
    )
    ranges_df = stage(
        _with_file_totals(
            _resolve_range_states(_summarize_ranges(fragments_df)), salvage
        )
    )
    n_ranges = ranges_df.count()
    reassembled_df = stage(
        _sewn(_assign_record_lines(fragments_df, ranges_df, n_ranges))
    )
    paths_df = create_literal_table(
        spark, [(file,) for file in source_df.inputFiles()], "file string"
    )
    files_df = stage(
        _build_file_summary(paths_df, ranges_df, reassembled_df, separator, encoding)
    )
    return RecordScan(
        files_df,
        fragments_df,
        ranges_df,
        reassembled_df,
        n_ranges,
        separator,
        encoding,
        salvage,
    )


def validate_separator(separator: str) -> None:
    """Raise `ValueError` unless `separator` is one of `SEPARATORS`."""
    if separator not in SEPARATORS.values():
        raise ValueError(
            f"A separator is one of {list(SEPARATORS.values())}, not {separator!r}"
        )


def build_record_pattern(separator: str) -> str:
    """Build a regex matching a record with closed quotes and no unquoted carriage returns."""
    sep = re.escape(separator)
    field = rf'(?:"[^"]*+(?:""[^"]*+)*+"|[^"{sep}\r][^{sep}\r]*+)?+'
    return f"{field}(?:{sep}{field})*+"


def unquote_field(raw_field: Column) -> Column:
    """Unquote and unescape a raw CSV field. Empty fields, quoted or not, become null."""
    content = replace(
        substr(raw_field, lit(2), length(raw_field) - 2), lit('""'), lit('"')
    )
    unquoted = when(raw_field.startswith('"'), content).otherwise(raw_field)
    return when(~raw_field.isin("", '""'), unquoted)


def _summarize_ranges(fragments_df: DataFrame) -> DataFrame:
    """Aggregate each range's fragments for both possible entry states.

    Computes the last record, the exit state, the number of new records and the number of bytes
    that continue a record from an earlier range.
    """
    line = col("line")
    is_non_blank = ~col("is_blank")
    first_non_blank = F.min(when(is_non_blank, line)).alias("first_filled")
    aggregations = [F.sum("n_lines").alias("n_lines"), first_non_blank]
    for suffix in ("if_outside", "if_inside"):
        record = col(f"record_{suffix}")
        aggregations += [
            F.max(record).alias(f"record_{suffix}"),
            max_by(f"exit_{suffix}", line).alias(f"exit_{suffix}"),
            count_if((record == line) & is_non_blank).alias(f"n_records_{suffix}"),
            F.sum(when(record == PREVIOUS_RANGE_RECORD, col("n_bytes"))).alias(
                f"inherited_{suffix}"
            ),
        ]
    return fragments_df.groupBy(_RANGE).agg(*aggregations)


def _resolve_range_states(summaries_df: DataFrame) -> DataFrame:
    """Resolve each range's entry state and line numbers, and its file's first quoting error."""
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1
    )

    # A range preserves the quote state, flips it, or resets it regardless of its entry state. Each
    # entry state is therefore the last reset state, flipped once per flipping range since then.
    enters_quote = col("exit_if_outside") == INSIDE
    stays_in_quote = col("exit_if_inside") == INSIDE
    n_flips = count_if(enters_quote & ~stays_in_quote).over(preceding_window)
    reset_state = when(
        enters_quote == stays_in_quote, enters_quote.cast("int") + col("flips")
    )
    starts_inside = (
        zeroifnull(last(reset_state, True).over(preceding_window)) + col("flips")
    ) % 2 == 1

    first_line = col("first_line")
    record = _select_by_entry_state("record")
    last_record = when(record != PREVIOUS_RANGE_RECORD, first_line + record)
    is_last_range = col("start") == F.max("start").over(file_window)
    continuation_bytes = F.sum(_select_by_entry_state("inherited")).over(
        Window.partitionBy("file_id", "open_record")
    )
    ends_open_record = (record != PREVIOUS_RANGE_RECORD) | (
        _select_by_entry_state("exit") == OUTSIDE
    )
    quote_error = (
        when(
            ends_open_record & (continuation_bytes > _MAX_OVERHANG_BYTES),
            "runaway_quote",
        )
        .when(_select_by_entry_state("exit") == BROKEN, "stray_quote")
        .when(
            (_select_by_entry_state("exit") == INSIDE) & is_last_range, "unclosed_quote"
        )
    )
    error_range_start = when(col("fault").isNotNull(), col("start"))
    # No new record starts after a quoting error, so the last record is the malformed one.
    error_line = coalesce(
        when(col("fault") != "runaway_quote", last_record), "open_record"
    )
    return (
        summaries_df.withColumn("flips", n_flips)
        .withColumn(
            "first_line", zeroifnull(F.sum("n_lines").over(preceding_window)) + 1
        )
        .withColumn("starts_inside", starts_inside)
        .withColumn("open_record", F.max(last_record).over(preceding_window))
        .withColumn("fault", quote_error)
        .withColumns(
            {
                "header_line": F.min(first_line + col("first_filled")).over(
                    file_window
                ),
                "file_fault": min_by("fault", error_range_start).over(file_window),
                "broken_line": min_by(error_line, error_range_start).over(file_window),
            }
        )
    )


def _with_file_totals(ranges_df: DataFrame, salvage: bool) -> DataFrame:
    """Select each range's position columns and add a file-level summary struct, `of_file`."""
    file_window = Window.partitionBy("file_id")
    error_line = col("broken_line")
    # The malformed record is the last to start in its range; each later line counts as one record.
    is_reached = error_line.isNull() | (col("first_line") <= error_line)
    n_started = F.sum(when(is_reached, _select_by_entry_state("n_records"))).over(
        file_window
    )
    n_lines_after_error = zeroifnull(F.sum("n_lines").over(file_window) - error_line)
    is_salvaged = lit(salvage) & (col("header_line") < error_line)
    file_summary = struct(
        (n_started - 1 + n_lines_after_error).alias("n_records"),
        col("file_fault").alias("fault"),
        error_line.alias("line"),
        when(~is_salvaged, col("file_fault")).alias("refusal"),
    )
    position_cols = "starts_inside", "first_line", "open_record", "header_line"
    return ranges_df.select(*_RANGE, *position_cols, file_summary.alias("of_file"))


def _select_by_entry_state(prefix: str) -> Column:
    """Select `<prefix>_if_inside` or `<prefix>_if_outside` based on the range's entry state."""
    return expr(f"if(starts_inside, {prefix}_if_inside, {prefix}_if_outside)")


def _assign_record_lines(
    fragments_df: DataFrame, ranges_df: DataFrame, n_ranges: int
) -> DataFrame:
    """Set each fragment's `line` to its record's first line, dropping files rejected for quoting."""
    valid_ranges_df = ranges_df.filter(col("of_file.refusal").isNull())
    record = _select_by_entry_state("record")
    fragment_line = col("first_line") + col("line")
    record_line = when(record == PREVIOUS_RANGE_RECORD, col("open_record")).otherwise(
        col("first_line") + record
    )
    position_cols = {
        "is_whole": (record == col("line"))
        & (_select_by_entry_state("exit") == OUTSIDE),
        "is_header": record_line == col("header_line"),
        "is_certain": col("of_file.line").isNull()
        | (fragment_line < col("of_file.line")),
        "piece_line": fragment_line,
        "line": record_line,
    }
    hinted_ranges_df = (
        broadcast(valid_ranges_df)
        if n_ranges <= _MAX_BROADCAST_RANGES
        else valid_ranges_df.hint("shuffle_hash")
    )
    return fragments_df.join(hinted_ranges_df, _RANGE).withColumns(position_cols)


def _sewn(fragments_df: DataFrame) -> DataFrame:
    """Reassemble all headers and any records that span multiple fragments."""
    fragment = struct("piece_line", col("text").cast("string").alias("text"))
    sorted_fragments = sort_array(collect_list(fragment))
    return (
        fragments_df.filter("is_certain AND (is_header OR NOT is_whole)")
        .groupBy("file_id", "line", "is_header")
        .agg(array_join(sorted_fragments["text"], "\n").cast("binary").alias("text"))
    )


def _reject_lines_from_error(fragments_df: DataFrame) -> DataFrame:
    """Return every line, even blank, from the malformed record on, with the error as `reason`."""
    line_texts = split(make_valid_utf8(col("text").cast("string")), "\n")
    lines_df = fragments_df.filter("NOT is_certain").select(
        "*", posexplode(line_texts).alias("step", "written")
    )
    line = col("piece_line") + col("step")
    return lines_df.withColumns(
        {"line": line, "text": col("written"), "reason": col("of_file.fault")}
    )


def _decode_record(separator: str, encoding: str) -> dict[str, Column]:
    """Build columns for the decoded `text`, without its line ending, and any rejection `reason`."""
    raw_text = col("text").cast("string")
    valid_text = make_valid_utf8(raw_text)
    text = when(valid_text.endswith("\r"), rtrim(valid_text, lit("\r"))).otherwise(
        valid_text
    )
    has_bare_cr = text.contains("\r") & ~matches_fully(
        text, build_record_pattern(separator)
    )
    reason = when(
        ~is_valid_utf8(raw_text), "not_utf8" if encoding == UTF8 else "undefined_byte"
    )
    return {"text": text, "reason": reason.when(has_bare_cr, "bare_carriage_return")}


def _build_file_summary(
    paths_df: DataFrame,
    ranges_df: DataFrame,
    reassembled_df: DataFrame,
    separator: str,
    encoding: str,
) -> DataFrame:
    headers_df = reassembled_df.filter("is_header").withColumns(
        _decode_record(separator, encoding)
    )
    reject_reason = coalesce(
        "of_file.refusal", "reason", when(col("text").isNull(), "no_header")
    )
    return (
        paths_df.withColumn("file_id", xxhash64("file"))
        .join(ranges_df.filter(col("first_line") == 1), "file_id", "left")
        .join(headers_df, "file_id", "left")
        .select(
            "file_id",
            "file",
            when(reject_reason.isNull(), csv_fields(col("text"), separator)).alias(
                "header"
            ),
            when(reject_reason.isNull(), col("of_file.n_records")).alias("n_records"),
            reject_reason.alias("refusal"),
            when(reject_reason.isNotNull(), coalesce("of_file.line", "line")).alias(
                "refusal_line"
            ),
        )
    )
