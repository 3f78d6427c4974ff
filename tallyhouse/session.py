"""SparkSession configuration and concurrent execution of independent Spark jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing each expression's Python call site makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
# The JVM never JIT-compiles a method whose bytecode exceeds this size, however often it runs.
_MAX_COMPILED_BYTES = 8_000
_limit_holders: list[SparkSession] = []
_limit_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; `spark-submit` may supply the master."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, else zstd, which compresses IDs unlike snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Limit generated methods to a JIT-compilable size for jobs started in this context.

    By default, whole-stage codegen turns a stage with many expressions into one huge method, which
    is interpreted for every row. A limit already set on the session is preserved. Otherwise, the
    limit is unset again when the last active context exits, on any thread.
    """
    with _limit_lock:
        owns_limit = (
            spark in _limit_holders
            or spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None
        )
        if owns_limit:
            spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_COMPILED_BYTES)
            _limit_holders.append(spark)
    try:
        yield
    finally:
        with _limit_lock:
            if owns_limit:
                _limit_holders.remove(spark)
                if spark not in _limit_holders:
                    spark.conf.unset(_HUGE_METHOD_LIMIT_KEY)


def run_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run `job` on each item in a thread pool and return the results in input order.

    This lets one job's straggler tasks overlap with the next job's first stage. The threads inherit
    the caller's job group and scheduler pool, and the first exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
