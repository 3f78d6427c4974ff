"""External tables in the session catalog, stored at a caller-specified location."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import qualify_path
from tallyhouse.sources.versions import new_version


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create a database located at `folder` if it does not already exist."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
        args={"database": database, "folder": qualify_path(spark, folder)},
    )


def save_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], database: str, target_dir: str
) -> dict[str, DataFrame]:
    """Create or replace each table as `<database>.<name>` under `<target_dir>/<name>`."""
    create_database(spark, database, target_dir)

    def save_table(name: str) -> DataFrame:
        with replacing_table(spark, f"{database}.{name}", f"{target_dir}/{name}") as (
            staging_table,
            path,
        ):
            tables[name].write.saveAsTable(staging_table, format="parquet", path=path)
        return spark.table(f"{database}.{name}")

    return dict(zip(tables, run_concurrently(spark, save_table, tables), strict=True))


def table_path(spark: SparkSession, table: str) -> str | None:
    """Return the table's storage location, or None if it does not exist or is a view."""
    if not spark.catalog.tableExists(table):
        return None
    metadata_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args={"table": table}
    )
    location = json.loads(metadata_df.first()[0]).get("location")
    return location and unquote(location)


@contextmanager
def replacing_table(
    spark: SparkSession, table: str, folder: str
) -> Iterator[tuple[str, str]]:
    """Yield the name and path for a staging table that replaces `table` if the block succeeds.

    The path is a new version under `folder`. No files are deleted.
    """
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is not an external table; replacing it could destroy its data"
        )
    table_names = {"table": table, "draft": f"{table}_{uuid.uuid4().hex[:8]}"}
    with new_version(spark, folder) as path:
        # The catalog resolves relative paths against the database, not the working directory.
        yield table_names["draft"], qualify_path(spark, path)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args=table_names)
    spark.sql(
        "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:table)", args=table_names
    )


@contextmanager
def passing_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, dropped from the catalog on exit."""
    name = f"passing_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", args={"table": name})
