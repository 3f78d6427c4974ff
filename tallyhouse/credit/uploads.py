"""Validate and parse uploaded applicant CSV files, stored one file per row in `csv_text`.

Each file has its own header, which may list features in any order and include extra columns. A
file is accepted if its header has an exact match for every required feature. All transformations
also support streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    get,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    xxhash64,
    zip_with,
)

from tallyhouse.functions.text import (
    strip_csv_header,
    csv_fields,
    extract_csv_header,
    csv_lines,
    parse_number,
)
from tallyhouse.functions.values import recode, string_array_literal
from tallyhouse.sources.schemas import CREDIT_FEATURES

# Feature values must be plain decimal numbers; anything else, such as NA or ?, is parsed as null.
_NUMBER_PATTERN = r"-?[0-9]+([.][0-9]+)?"
_RECORDS_PER_BLOCK = 1_000


def read_upload_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read the `.csv` files in a directory, using a hash of each path as its `upload_id`."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(directory)
    )
    return files.select(
        xxhash64("path").alias("upload_id"),
        col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").cast("string").alias("csv_text"),
    )


def normalize_headers(
    uploads: DataFrame, features: Sequence[str] = CREDIT_FEATURES
) -> DataFrame:
    """Map headers like `MaxDelqEver` to canonical feature names, ignoring case and underscores."""
    name_map = {name.replace("_", "").lower(): name for name in features}

    def normalize_name(name: Column) -> Column:
        canonical = coalesce(recode(lower(replace(name, lit("_"))), name_map), name)
        return format_string('"%s"', replace(canonical, lit('"'), lit('""')))

    text = col("csv_text")
    rewritten = concat(
        array_join(transform("header", normalize_name), ","), strip_csv_header(text)
    )
    return (
        _with_header(uploads, extract_csv_header(text))
        .withColumn("csv_text", rewritten)
        .drop("header")
    )


def validate_columns(uploads: DataFrame, form_fields: DataFrame) -> DataFrame:
    """Report each upload's missing form fields, extra column count and record count."""
    required = form_fields.agg(sort_array(collect_set("feature"))).scalar()
    missing = array_except("required", "header")
    extra = F.filter("header", lambda name: ~array_contains("required", name))
    return _split(uploads.withColumn("required", required)).select(
        "upload_id",
        (size(missing) == 0).alias("accepted"),
        size(missing).alias("n_missing"),
        array_join(missing, ",").alias("missing_columns"),
        size(extra).alias("n_extra"),
        greatest(size("lines") - 1, lit(0)).cast("bigint").alias("n_records"),
    )


def get_accepted_uploads(
    uploads: DataFrame, features: Sequence[str] = CREDIT_FEATURES
) -> DataFrame:
    """Return uploads that have all `features`, with `csv_text` split into `lines` and `header`."""
    return _split(uploads).filter(size(_find_missing_columns(features)) == 0)


def get_rejected_uploads(
    uploads: DataFrame, features: Sequence[str] = CREDIT_FEATURES
) -> DataFrame:
    """Return uploads that lack a feature, adding `missing_columns` and dropping `csv_text`."""
    return (
        _with_header(uploads, extract_csv_header(col("csv_text")))
        .withColumn("missing_columns", array_join(_find_missing_columns(features), ","))
        .filter(col("missing_columns") != "")
        .drop("csv_text", "header")
    )


def parse_accepted_uploads(
    uploads: DataFrame,
    features: Sequence[str] = CREDIT_FEATURES,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse accepted uploads into rows of `upload_id`, `row_no`, `keep_cols` and `features`."""
    records = _parse_records(
        get_accepted_uploads(uploads, features), features, keep_cols
    )
    values = [
        col("values")[position].alias(name) for position, name in enumerate(features)
    ]
    return records.select("upload_id", "row_no", *keep_cols, *values)


def parse_uploads_with_defaults(
    uploads: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Parse uploads that have at least one feature, filling missing values from `defaults`.

    The schema matches `parse_accepted_uploads`, plus `n_defaulted`: the number of features filled
    in each record.
    """
    usable = _split(uploads).filter(
        arrays_overlap("header", string_array_literal(CREDIT_FEATURES))
    )
    fill_values = lit([defaults.get(name) for name in CREDIT_FEATURES]).cast(
        "array<double>"
    )
    filled = col("completed")
    return (
        _parse_records(usable, CREDIT_FEATURES)
        .withColumn(
            "completed", zip_with("values", fill_values, lambda x, y: coalesce(x, y))
        )
        .select(
            "upload_id",
            "row_no",
            *[
                filled[position].alias(name)
                for position, name in enumerate(CREDIT_FEATURES)
            ],
            (_count_non_null(filled) - _count_non_null(col("values"))).alias(
                "n_defaulted"
            ),
        )
    )


def _parse_records(
    uploads: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per CSV record, with a `values` array in the order of `features`.

    File sizes can be heavily skewed, so files are split into blocks of lines and repartitioned
    before the expensive field parsing and any downstream processing.
    """
    passthrough_cols = ["upload_id", *keep_cols, "places"]
    positions = array(*[array_position("header", name) for name in features]).cast(
        "array<int>"
    )
    # Record n is on line n + 1 because of the header.
    blocks = transform(
        sequence(lit(1), size("lines"), lit(_RECORDS_PER_BLOCK)),
        lambda start: struct(start, F.slice("lines", start + 1, _RECORDS_PER_BLOCK)),
    )
    values = transform(
        "places",
        lambda pos: parse_number(get("fields", pos - 1), _NUMBER_PATTERN, "double"),
    )
    return (
        uploads.withColumn("places", positions)
        .select(*passthrough_cols, inline(blocks).alias("first_row_no", "block"))
        .repartition("upload_id", "first_row_no")
        .select(
            *passthrough_cols,
            "first_row_no",
            posexplode(_parse_csv_lines(col("block"))).alias("offset", "fields"),
        )
        .select(
            "upload_id",
            (col("first_row_no") + col("offset")).alias("row_no"),
            *keep_cols,
            values.alias("values"),
        )
    )


def _split(uploads: DataFrame) -> DataFrame:
    """Replace `csv_text` with its `lines` and parsed `header` fields."""
    lines = uploads.withColumn("lines", csv_lines(col("csv_text"))).drop("csv_text")
    return _with_header(lines, get("lines", 0))


def _with_header(uploads: DataFrame, first_line: Column) -> DataFrame:
    header = transform(
        array(first_line), lambda line: coalesce(csv_fields(line), array())
    )
    # Explode so the header is evaluated once; a plain projection would be recomputed per filter.
    return uploads.withColumn("header", explode(header))


def _find_missing_columns(required: Sequence[str]) -> Column:
    return array_except(string_array_literal(sorted(required)), "header")


def _count_non_null(values: Column) -> Column:
    return size(array_compact(values))


def _parse_csv_lines(lines: Column) -> Column:
    return transform(lines, lambda line: csv_fields(line, ","))
