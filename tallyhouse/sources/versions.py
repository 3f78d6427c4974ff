"""Versioned outputs that can be replaced safely.

Each write goes to a new numbered subdirectory and is committed with a completion marker; readers
use the latest complete version. A rerun therefore replaces the output without duplicating it, an
interrupted run leaves the previous version readable, and a job can read the table it is replacing.
Older versions remain until the storage retention policy removes them.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import get_parquet_codec, run_concurrently
from tallyhouse.sources.filesystem import exists, list_names, write_text

_VERSION = re.compile(r"v(\d{6})-[0-9a-f]{8}")
_MARKER = "_COMPLETE"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused path under `folder` and mark it complete if the block succeeds."""
    next_version = 1 + max(
        (int(version[1]) for version in _list_versions(spark, folder)), default=0
    )
    # The random suffix prevents path collisions between concurrent runs.
    path = f"{folder}/v{next_version:06d}-{uuid.uuid4().hex[:8]}"
    yield path
    write_text(spark, f"{path}/{_MARKER}", "")


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version under `folder`, or None if there is none."""
    paths = (
        f"{folder}/{version[0]}" for version in reversed(_list_versions(spark, folder))
    )
    return next((path for path in paths if exists(spark, f"{path}/{_MARKER}")), None)


def require_latest_version(spark: SparkSession, folder: str) -> str:
    """Like `find_latest_version`, but raise `FileNotFoundError` if nothing has been published."""
    path = find_latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"No complete version under {folder}")
    return path


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as a new Parquet version under `folder` and return the stored rows."""
    spark = df.sparkSession
    with new_version(spark, folder) as path:
        df.write.parquet(path, compression=get_parquet_codec(spark))
    return spark.read.schema(df.schema).parquet(path)


def publish_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Publish multiple tables concurrently, each under `<folder>/<name>`."""
    published_dfs = run_concurrently(
        spark, lambda name: publish(tables[name], f"{folder}/{name}"), tables
    )
    return dict(zip(tables, published_dfs, strict=True))


def read_published(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the latest version published under `folder`. Pass `schema` to skip schema inference."""
    return spark.read.load(
        require_latest_version(spark, folder), format="parquet", schema=schema
    )


def _list_versions(spark: SparkSession, folder: str) -> list[re.Match]:
    return [
        match
        for name in list_names(spark, folder)
        if (match := _VERSION.fullmatch(name))
    ]
