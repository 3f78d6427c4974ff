"""Incremental ingestion of a directory of CSV exports, skipping files already imported.

New and modified files are imported in batches, each written to its own directory. A ledger has one
entry per imported file, with its size, modification time, load statistics and batch. A batch is
committed only when a ledger version referencing it is published, so an interrupted run loses at
most the in-progress batch and creates no duplicates.
Concurrent runs on the same table are not supported.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    input_file_name,
    isnull,
    lit,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.functions.values import quoted
from tallyhouse.sources.csv_files import as_pattern
from tallyhouse.sources.csv_import import SOURCE_COLUMN, CsvLoadResult, load_csv
from tallyhouse.sources.filesystem import read_text, write_text
from tallyhouse.sources.quote_scan import UTF8
from tallyhouse.sources.tables import create_literal_table
from tallyhouse.sources.versions import (
    find_latest_version,
    new_version,
    require_latest_version,
)
from tallyhouse.sources.workspace import stage

BATCH_COLUMN = "source_batch"

_COLUMNS_FILE = "_COLUMNS"
_DELIVERY = "file string, n_bytes bigint, changed_ms bigint"
_LEDGER = f"""
    {_DELIVERY}, n_records bigint, n_loaded bigint, n_rejected bigint, refusal string,
    refusal_line bigint, missing_columns string, batch int, batch_folder string, is_current boolean
"""
_REJECTS = "file string, line bigint, text string, reason string, column_name string, batch int"


def import_new_files(
    spark: SparkSession,
    inbox: str,
    schema: Mapping[str, str],
    output_dir: str,
    separator: str = ",",
    salvage: bool = False,
    encoding: str = UTF8,
    files_per_batch: int = 10_000,
) -> CsvLoadResult:
    """Import new or modified files under `inbox` with `load_csv` and return `read_imported`.

    A file counts as modified if its size or modification time has changed. Its new content replaces
    all rows previously imported from it, so a corrected export can be resubmitted. If the new
    content is rejected, the file has no rows until it is fixed. Removing a file from the inbox does
    not delete its rows. Names starting with a dot or underscore are ignored, so a file can be
    uploaded under such a name and then renamed. Every run must use the same `schema`.
    """
    _ensure_ledger(spark, output_dir, schema)
    ledger = read_ledger(spark, output_dir)
    listing = _list_file_metadata(spark, inbox)
    # Safe to collect: one small row per new file, and Spark has already listed them on the driver.
    pending = listing.join(
        ledger.filter("is_current"), listing.columns, "left_anti"
    ).collect()
    first_batch = ledger.agg(zeroifnull(F.max("batch")) + 1).first()[0]
    read_options = {"separator": separator, "salvage": salvage, "encoding": encoding}
    for batch, batch_files in enumerate(
        batched(sorted(pending), files_per_batch), first_batch
    ):
        paths = [as_pattern(file_info.file) for file_info in batch_files]
        load_result = load_csv(spark, paths, schema, with_source=True, **read_options)
        entries = _write_batch(load_result, batch_files, batch, output_dir)
        _publish_ledger(
            _merge_ledger_entries(read_ledger(spark, output_dir), entries),
            output_dir,
            schema,
        )
    return read_imported(spark, output_dir)


def read_imported(spark: SparkSession, output_dir: str) -> CsvLoadResult:
    """Read the latest content of every imported file, as in `import_csv`, from any session.

    The batch number is included as `BATCH_COLUMN` in loaded rows and as `batch` in the other
    tables. Batches with no superseded files are read without a join.
    """
    version = require_latest_version(spark, f"{output_dir}/ledger")
    ledger = spark.read.schema(_LEDGER).parquet(version)
    is_stale = ~col("is_current") & (zeroifnull("n_records") > 0)
    has_stale_rows = dict(
        ledger.groupBy("batch_folder").agg(bool_or(is_stale)).collect()
    )
    stale = ledger.filter(is_stale).select("file", "batch")

    def read_current_rows(
        table: str, schema_ddl: str, join_keys: list[str]
    ) -> DataFrame:
        paths = {False: [], True: []}
        for folder, needs_filtering in sorted(has_stale_rows.items()):
            paths[needs_filtering].append(f"{output_dir}/batches/{folder}/{table}")
        current = spark.read.schema(schema_ddl).parquet(*paths[False])
        if not paths[True]:
            return current
        unfiltered = spark.read.schema(schema_ddl).parquet(*paths[True])
        return current.unionByName(
            unfiltered.join(stage(stale.toDF(*join_keys)), join_keys, "left_anti")
        )

    storage_ddl = read_text(spark, f"{version}/{_COLUMNS_FILE}")
    return CsvLoadResult(
        read_current_rows("loaded", storage_ddl, [SOURCE_COLUMN, BATCH_COLUMN]),
        read_current_rows("rejects", _REJECTS, ["file", "batch"]),
        ledger.filter("is_current").drop(
            "n_bytes", "changed_ms", "batch_folder", "is_current"
        ),
    )


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the full file import history. Superseded entries have `is_current` set to false."""
    return spark.read.schema(_LEDGER).parquet(
        require_latest_version(spark, f"{output_dir}/ledger")
    )


def _ensure_ledger(
    spark: SparkSession, output_dir: str, schema: Mapping[str, str]
) -> None:
    """Create an empty ledger if none exists, or validate `schema` against the stored schema."""
    if {SOURCE_COLUMN, BATCH_COLUMN} & set(map(str.lower, schema)):
        raise ValueError(
            f"The column names {SOURCE_COLUMN} and {BATCH_COLUMN} are reserved"
        )
    version = find_latest_version(spark, f"{output_dir}/ledger")
    if version is None:
        _publish_ledger(create_literal_table(spark, [], _LEDGER), output_dir, schema)
    elif (
        existing_ddl := read_text(spark, f"{version}/{_COLUMNS_FILE}")
    ) != _build_storage_ddl(schema):
        raise ValueError(
            f"The table under {output_dir} has other columns: {existing_ddl}"
        )


def _build_storage_ddl(schema: Mapping[str, str]) -> str:
    columns = {**schema, SOURCE_COLUMN: "string", BATCH_COLUMN: "int"}
    ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
    return StructType.fromDDL(ddl).toDDL()


def _list_file_metadata(spark: SparkSession, inbox: str) -> DataFrame:
    """List each file's size and modification time without opening it. Both are 0 if it is empty."""
    files = spark.read.load(inbox, format="binaryFile", recursiveFileLookup=True)
    non_empty_files = files.select(
        input_file_name().alias("file"),
        col("length").alias("n_bytes"),
        unix_millis("modificationTime").alias("changed_ms"),
    )
    all_files = create_literal_table(
        spark, [(file,) for file in files.inputFiles()], "file string"
    )
    return all_files.join(non_empty_files, "file", "left").fillna(0)


def _write_batch(
    load_result: CsvLoadResult,
    batch_files: Sequence[tuple],
    batch: int,
    output_dir: str,
) -> DataFrame:
    """Write a batch's loaded and rejected rows, and return its ledger entries."""
    spark = load_result.files.sparkSession
    with new_version(spark, f"{output_dir}/batches") as path:
        load_result.loaded.withColumn(BATCH_COLUMN, lit(batch)).write.parquet(
            f"{path}/loaded"
        )
        load_result.rejects.withColumn("batch", lit(batch)).write.parquet(
            f"{path}/rejects"
        )
    batch_metadata = {
        "batch": batch,
        "batch_folder": path.rpartition("/")[2],
        "is_current": True,
    }
    entries = create_literal_table(spark, batch_files, _DELIVERY).join(
        load_result.files, "file"
    )
    return entries.withColumns(
        {name: lit(value) for name, value in batch_metadata.items()}
    )


def _merge_ledger_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    joined = ledger.join(
        entries.select("file", lit(True).alias("is_renewed")), "file", "left"
    )
    updated_ledger = joined.withColumn(
        "is_current", col("is_current") & isnull("is_renewed")
    )
    return updated_ledger.drop("is_renewed").unionByName(entries)


def _publish_ledger(
    ledger: DataFrame, output_dir: str, schema: Mapping[str, str]
) -> None:
    with new_version(ledger.sparkSession, f"{output_dir}/ledger") as path:
        ledger.hint("rebalance").write.parquet(path)
        write_text(
            ledger.sparkSession, f"{path}/{_COLUMNS_FILE}", _build_storage_ddl(schema)
        )
