"""Batch and streaming readers for the input tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import SCHEMAS, schema_to_ddl
from tallyhouse.sources.versions import find_latest_version

_EXPORT_SUFFIX = ".parquet"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the latest version under `<data_dir>/<name>`, or else the export path."""
    return (
        find_latest_version(spark, f"{data_dir}/{name}")
        or f"{data_dir}/{name}{_EXPORT_SUFFIX}"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Exports use the declared schema to avoid a schema inference job."""
    location = table_location(spark, data_dir, name)
    if location.endswith(_EXPORT_SUFFIX):
        return spark.read.schema(schema_to_ddl(SCHEMAS[name])).parquet(location)
    return spark.read.parquet(location)


def read_parquet_stream(
    spark: SparkSession, inbox: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the rows of table `name` from Parquet files arriving in the `inbox` directory."""
    return (
        spark.readStream.schema(schema_to_ddl(SCHEMAS[name]))
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(inbox)
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, e.g. for model coefficients."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
