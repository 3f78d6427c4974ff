"""Shared scratch storage that survives executor loss.

The workspace root is `spark.checkpoint.dir`, falling back to the directory passed to
`setCheckpointDir`. One of the two must be set unless Spark runs in local mode.
"""

import atexit
import io
import shutil
import tempfile
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_parquet_codec
from tallyhouse.sources.filesystem import resolve, write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_library = weakref.WeakSet()
_distribution_lock = threading.Lock()


def get_shared_folder(spark: SparkSession, name: str) -> str:
    """Return the deterministic path of the library's workspace folder `name`."""
    return f"{_get_workspace_root(spark)}/tallyhouse/{name}"


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the workspace."""
    return get_shared_folder(spark, f"{prefix}-{uuid.uuid4().hex}")


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a workspace folder that is deleted when the application exits."""
    path = new_unique_path(spark, prefix)
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that its partitioning and row order stay fixed."""
    sc = df.sparkSession.sparkContext
    root = _get_workspace_root(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet so that the planner has accurate size statistics.

    A join then broadcasts it only if it is below the session's broadcast threshold. Otherwise
    Spark uses a regular shuffle join, whose skewed partitions AQE can split.
    """
    path = f"{create_temp_folder(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path, compression=get_parquet_codec(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per context so Python workers can import it."""
    with _distribution_lock:
        # If the library was imported from an archive, --py-files has already distributed it.
        if spark.sparkContext in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                name = source.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        zip_path = f"{create_temp_folder(spark, 'code')}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex[:8]}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_library.add(spark.sparkContext)


def _get_workspace_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        sc.setCheckpointDir(_get_local_root())
        return sc.getCheckpointDir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _get_local_root() -> str:
    folder = tempfile.mkdtemp(prefix="tallyhouse-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
