"""Import CSV exports as typed tables and reconcile the record counts.

Each record is loaded, rejected with its location and reason, or rejected along with its file. A
file is rejected if its quoting is malformed, which makes record boundaries ambiguous, or if its
header is invalid. See `csv_records.REASONS` for the reason codes. Records before a quoting error
can be salvaged, so that one truncated record does not invalidate a large export.
"""

import logging
from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    raise_error,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallyhouse.functions.values import string_array_literal
from tallyhouse.session import run_concurrently
from tallyhouse.sources.catalog import save_tables
from tallyhouse.sources.csv_files import MalformedCsvError
from tallyhouse.sources.csv_records import unquote_field, scan_records
from tallyhouse.sources.quote_scan import UTF8
from tallyhouse.sources.versions import publish_tables
from tallyhouse.sources.workspace import stage

SOURCE_COLUMN = "source_file"

_log = logging.getLogger(__name__)


class CsvLoadResult(NamedTuple):
    """The result of loading a set of CSV files.

    - `loaded`: the typed rows.
    - `rejects`: one row per rejected record, with `file`, `line`, `text`, `reason` and, for a
      failed cast, `column_name`.
    - `files`: one row per `file`, with either `n_records`, `n_loaded` and `n_rejected`, or the
      rejection reason in `refusal` and, where applicable, `refusal_line` and `missing_columns`.
    """

    loaded: DataFrame
    rejects: DataFrame
    files: DataFrame


def load_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: Mapping[str, str],
    with_source: bool = False,
    separator: str = ",",
    salvage: bool = False,
    encoding: str = UTF8,
) -> CsvLoadResult:
    """Load CSV files or directories using `schema`, separating valid and rejected records.

    Columns are matched by name against each file's header; extra columns are ignored. Empty fields,
    quoted or not, become null, and duplicates are kept. `with_source` adds each row's file path as
    `SOURCE_COLUMN`. Records are counted during the quote scan and again after parsing, and an error
    is raised if the counts differ for any file.

    With `salvage`, a quoting error after the header does not reject the file. Records before the
    malformed one are processed normally. Each remaining line counts as one record and is rejected
    verbatim, with the quoting error as its reason, so it can be corrected and imported later.
    """
    if with_source and SOURCE_COLUMN in map(str.lower, schema):
        raise ValueError(
            f"The column name {SOURCE_COLUMN} is needed for each row's file"
        )
    paths = [path] if isinstance(path, str) else path
    scan = scan_records(spark, paths, separator, salvage, encoding)
    files_df = _resolve_column_positions(scan.files, list(schema))
    valid_files_df = files_df.filter(col("refusal").isNull()).select(
        "file_id", "file", "header", "positions"
    )
    records_df = _cast_records(scan.records(valid_files_df), schema)

    # Capture rejects and count valid records in one pass; valid records form one group per file.
    is_rejected = col("reason").isNotNull()
    reject = when(is_rejected, struct("line", "text", "reason", "column_name")).alias(
        "reject"
    )
    counts_df = stage(records_df.groupBy("file", reject).count())
    rejects_df = counts_df.filter(col("reject").isNotNull()).select("file", "reject.*")
    source_cols = [col("file").alias(SOURCE_COLUMN)] if with_source else []
    loaded_df = records_df.filter(~is_rejected).select("values.*", *source_cols)
    return CsvLoadResult(
        loaded_df, rejects_df, stage(_reconcile_record_counts(files_df, counts_df))
    )


def import_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    output_dir: str,
    separator: str = ",",
    salvage: bool = False,
    encoding: str = UTF8,
) -> CsvLoadResult:
    """Publish the three `load_csv` tables under `output_dir`, replacing any previous output."""
    read_options = {"separator": separator, "salvage": salvage, "encoding": encoding}
    result = load_csv(spark, path, schema, with_source=True, **read_options)
    return CsvLoadResult(**publish_tables(spark, result._asdict(), output_dir))


def outcomes(result: CsvLoadResult) -> DataFrame:
    """Return `file`, `outcome` and any values for each record or rejected file of `import_csv`."""
    loaded_df = result.loaded.select(
        col(SOURCE_COLUMN).alias("file"),
        lit("loaded").alias("outcome"),
        struct(result.loaded.drop(SOURCE_COLUMN)["*"]).alias("values"),
    )
    rejected_files_df = result.files.filter(col("refusal").isNotNull()).select(
        "file", "refusal"
    )
    rejects_df = result.rejects.select("file", col("reason").alias("outcome")).union(
        rejected_files_df
    )
    outcomes_df = loaded_df.unionByName(rejects_df, allowMissingColumns=True)
    return outcomes_df.select("file", "outcome", "values.*")


def load_tables(
    spark: SparkSession,
    csv_dir: str,
    schemas: Mapping[str, Mapping[str, str]],
    file_names: Mapping[str, str] | None = None,
) -> dict[str, CsvLoadResult]:
    """Load each table from `<csv_dir>/<name>.csv`, unless `file_names` overrides the file name."""
    table_files = {name: f"{name}.csv" for name in schemas} | dict(file_names or {})

    def load_table(name: str) -> CsvLoadResult:
        return load_csv(spark, f"{csv_dir}/{table_files[name]}", schemas[name])

    return dict(zip(schemas, run_concurrently(spark, load_table, schemas), strict=True))


def save_load_results(
    spark: SparkSession,
    results: Mapping[str, CsvLoadResult],
    database: str,
    target_dir: str,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Save the loaded tables as `<database>.<name>` and return them.

    The `rejects` and `files` of all results are tagged with `table_name` and written to the audit
    tables `<database>.import_rejects` and `<database>.import_files`. These are saved first, so they
    are available even if a `strict` import fails. With `strict`, any rejected record or file raises
    an error before a data table is replaced.
    """

    def union_results(field: str) -> DataFrame:
        dfs = [
            getattr(result, field).select(lit(name).alias("table_name"), "*")
            for name, result in results.items()
        ]
        return reduce(DataFrame.unionByName, dfs)

    audit_tables = {
        f"import_{field}": union_results(field) for field in ("rejects", "files")
    }
    files_df = save_tables(spark, audit_tables, database, target_dir)["import_files"]
    n_rejected_files, n_rejected_records = files_df.agg(
        count("refusal"), zeroifnull(F.sum("n_rejected"))
    ).first()
    if n_rejected_files or n_rejected_records:
        message = (
            f"{n_rejected_files} files were refused and {n_rejected_records} records set aside; "
            f"see import_files and import_rejects under {target_dir}"
        )
        if strict:
            raise MalformedCsvError(message)
        _log.warning(message)
    return save_tables(
        spark, {name: results[name].loaded for name in results}, database, target_dir
    )


def import_tables(
    spark: SparkSession,
    csv_dir: str,
    schemas: Mapping[str, Mapping[str, str]],
    database: str,
    target_dir: str,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Import a directory of exports as catalog tables via `load_tables` and `save_load_results`."""
    return save_load_results(
        spark, load_tables(spark, csv_dir, schemas), database, target_dir, strict
    )


def _resolve_column_positions(files_df: DataFrame, columns: list[str]) -> DataFrame:
    """Add the `positions` of `columns` in each header and reject files with missing columns."""
    missing_columns = array_except(string_array_literal(columns), "header")
    has_missing_columns = array_size(missing_columns) > 0
    positions = transform(
        string_array_literal(columns), lambda name: array_position("header", name)
    )
    return files_df.withColumns(
        {
            "positions": positions.cast("array<int>"),
            "missing_columns": when(
                has_missing_columns, array_join(missing_columns, ", ")
            ),
            "refusal": when(has_missing_columns, "missing_columns").otherwise(
                col("refusal")
            ),
        }
    )


def _cast_records(records_df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast fields into a `values` struct and set `reason` on records where a cast fails."""
    values = []
    cast_failures = [lit(None).cast("string")]
    for index, (name, data_type) in enumerate(schema.items()):
        text = unquote_field(expr(f"try_element_at(fields, positions[{index}])"))
        values.append(text.try_cast(data_type).alias(name))
        if data_type != "string":
            cast_failures.append(
                when(text.try_cast(data_type).isNull() & text.isNotNull(), name)
            )
    failed_column = when(col("reason").isNull(), coalesce(*cast_failures))
    reason = when(col("column_name").isNotNull(), "bad_value").otherwise(col("reason"))
    typed_df = records_df.withColumns(
        {"values": struct(*values), "column_name": failed_column}
    )
    return typed_df.withColumn("reason", reason)


def _reconcile_record_counts(files_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Build a per-file summary that fails on evaluation if loaded + rejected != `n_records`."""
    file_counts_df = counts_df.groupBy("file").agg(
        F.sum(when(col("reject").isNull(), col("count"))).alias("n_loaded"),
        count("reject").alias("n_rejected"),
    )
    count_cols = ("n_records", "n_loaded", "n_rejected")
    is_accepted = col("refusal").isNull()
    has_mismatch = col("n_loaded") + col("n_rejected") != col("n_records")
    mismatch_error = raise_error(concat(lit("The records do not add up in "), "file"))
    return (
        files_df.join(file_counts_df, "file", "left")
        .withColumns({name: when(is_accepted, zeroifnull(name)) for name in count_cols})
        .withColumn(
            "n_records", when(has_mismatch, mismatch_error).otherwise(col("n_records"))
        )
        .select("file", *count_cols, "refusal", "refusal_line", "missing_columns")
    )
