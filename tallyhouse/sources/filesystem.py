"""Helpers for any Hadoop-compatible file system. None of them deletes or overwrites data."""

import hashlib
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a location, including its scheme."""
    filesystem, path = resolve(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    filesystem, path = resolve(spark, directory)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def write_bytes(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Create a small file, failing if it exists."""
    filesystem, path = resolve(spark, file_path)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it exists."""
    write_bytes(spark, file_path, text.encode())


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    filesystem, path = resolve(spark, file_path)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def fingerprint(spark: SparkSession, location: str) -> str:
    """Return a short hash of a location's path, modification time, file count and size."""
    filesystem, path = resolve(spark, location)
    status = filesystem.getFileStatus(path)
    summary = filesystem.getContentSummary(path)
    path_and_mtime = (status.getPath().toString(), status.getModificationTime())
    size_stats = (summary.getFileCount(), summary.getLength())
    return hashlib.sha256(repr((path_and_mtime, size_stats)).encode()).hexdigest()[:16]


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
