"""Number parsing, CSV parsing and label formatting for string columns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    trim,
    when,
)

# Matches a separator followed by a field: an optional quoted section, which may contain separators
# and escaped (doubled) quotes, then any remaining characters up to the next separator.
_FIELD_PATTERN = r'{mark}((?:"[^"]*+(?:""[^"]*+)*+"?)?[^{mark}]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_HEADER_PATTERN = rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\n]*?)(?=\r?\n|\z)"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`; unlike `$`, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column, pattern: str, data_type: str) -> Column:
    """Trim `text` and cast it to `data_type` if it matches `pattern`; otherwise return null."""
    trimmed = trim(text)
    return when(matches_fully(trimmed, pattern), trimmed.cast(data_type))


def first_character(text: Column) -> Column:
    """Return the first code point, or null for an empty string."""
    return when(text != "", substring(text, 1, 1))


def percent_label(percentage: Column) -> Column:
    """Format a percentage for display (e.g. `53.0%`), preserving nulls."""
    return when(percentage.isNotNull(), format_string("%.1f%%", percentage))


def csv_lines(text: Column) -> Column:
    """Split CSV text into non-empty lines on LF or CRLF, stripping any leading byte order mark."""
    content = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(
        text
    )
    lines = split(replace(content, lit("\r\n"), lit("\n")), "\n")
    return coalesce(array_remove(lines, ""), array())


def extract_csv_header(text: Column) -> Column:
    """Return the first line of `csv_lines`, or null, without splitting the rest of the text."""
    return nullif(regexp_extract(text, _HEADER_PATTERN, 1), lit(""))


def strip_csv_header(text: Column) -> Column:
    """Return the text after the CSV header, starting with the header's line ending."""
    return substr(text, length(regexp_extract(text, _HEADER_PATTERN, 0)) + 1)


def csv_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV record into a variable-length array of unquoted fields."""
    unquoted = transform(_split_quote_aware(line, separator), _unquote)
    return when(line.contains('"'), unquoted).otherwise(
        split(line, re.escape(separator))
    )


def split_raw_csv_fields(line: Column, separator: str = ",") -> Column:
    """Split a CSV record into raw fields, preserving their quotes."""
    raw_fields = _split_quote_aware(line, separator)
    return when(line.contains('"'), raw_fields).otherwise(
        split(line, re.escape(separator))
    )


def _split_quote_aware(line: Column, separator: str) -> Column:
    pattern = _FIELD_PATTERN.format(mark=re.escape(separator))
    return regexp_extract_all(concat(lit(separator), line), lit(pattern))


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), content).otherwise(field)
