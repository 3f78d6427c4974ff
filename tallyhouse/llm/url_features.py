"""The parts of a URL and what can be measured on its letters alone, as SQL expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)


def parse_url_parts(url: Column) -> dict[str, Column]:
    """The `url` itself, its `host`, `path` and `query`; whatever is null or absent is empty.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A to Z in lower case. The
    path runs from there to the next `?` or `#`. Without `://`, there is neither.
    """
    text = make_valid_utf8(coalesce(url, lit("")))
    host = regexp_extract(text, "://([^/?#]*+)", 1)
    return {
        "url": text,
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": regexp_extract(text, "://[^/?#]*+([^?#]*+)", 1),
        "query": regexp_extract(text, r"\A[^?#]*+\?([^#]*+)", 1),
    }


def extract_suffixes() -> dict[str, Column]:
    """Of the columns of `url_parts`: the last label of the host, and the file type of the path."""
    file_name = substring_index("path", "/", -1)
    file_type = when(file_name.contains("."), substring_index(file_name, ".", -1))
    return {
        "domain": substring_index(substring_index("host", ".", -1), ":", 1),
        "file_type": lower(file_type.otherwise("")),
    }


def extract_lexical_features() -> dict[str, Column]:
    """Numbers that describe the columns of `url_parts`. None of them is ever null."""
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    features = {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "query_length": F.length(query),
        "domain_length": F.length(extract_suffixes()["domain"]),
        "host_depth": _count(host, "[^.]++"),
        "path_depth": _count(path, "[^/]++"),
        "host_hyphens": _count(host, "-"),
        "url_digit_ratio": _digit_ratio(url),
        "host_digit_ratio": _digit_ratio(host),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": _count(query, "[^&;]++"),
        "n_escapes": _count(url, r"%\p{XDigit}{2}"),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _digit_ratio(text: Column) -> Column:
    return F.length(regexp_replace(text, "[^0-9]++", "")) / greatest(
        F.length(text), lit(1)
    )


def _entropy(text: Column) -> Column:
    """Bits per character. Sorting gathers equal characters, so that one search counts them all."""
    gathered = array_join(sort_array(split(text, "")), "")
    runs = regexp_extract_all(gathered, lit(r"(?s)(.)\1*+"), 0)
    total = aggregate(
        runs, lit(0.0), lambda so_far, run: so_far + _n_log_n(F.length(run))
    )
    length = greatest(F.length(text), lit(1))
    return (_n_log_n(length) - total) / length


def _n_log_n(count: Column) -> Column:
    return count * log2(count)
