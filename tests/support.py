"""Helpers for building small tables and for comparing results."""

import math
import os
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from types import ModuleType

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import SCHEMAS, schema_to_ddl

type Query = Callable[[SparkSession, str], DataFrame]

# Disable auto-broadcast joins and partition coalescing so Spark plans small tables like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as `sf0.01`."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_input_df(
    spark: SparkSession, table_name: str, records: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling omitted columns with nulls."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), schema_to_ddl(SCHEMAS[table_name])
    )


def write_table(path: Path, table_name: str, records: Sequence[dict]) -> None:
    """Write records to a single Parquet file, filling omitted columns with nulls."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, records), path)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write one Parquet file per input table and return the directory path."""
    for table_name, records in tables.items():
        write_table(output_dir / f"{table_name}.parquet", table_name, records)
    return str(output_dir)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Sequence[tuple]
) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""
    actual_rows = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual_rows) == len(expected)
    for got, wanted in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"


def assert_close_in_rank(quartiles: Sequence[float], values: np.ndarray) -> None:
    """Assert that each estimated quartile of `values` is within 0.5% rank error, plus one row."""
    assert values.min() <= quartiles[0] <= quartiles[1] <= quartiles[2] <= values.max()
    for estimate, p in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
        assert (values < estimate).sum() <= (p + 0.005) * len(values) + 1
        assert (values <= estimate).sum() >= (p - 0.005) * len(values) - 1


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    values = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(values[is_positive, None] - values[~is_positive]).mean() + 1) / 2
    )


def run_sql(query: str, input_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in `input_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(input_dir) / f"{table_name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'"
            )
    return connection.sql(query)


def assert_matches_sql(df: DataFrame, query: str, input_dir: str) -> None:
    """Assert that `df` has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(query, input_dir)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (column, _SPARK_TYPE_NAMES.get(dtype, dtype))
        for column, dtype in zip(expected.columns, duckdb_types)
    ]
    assert_rows_equal(df, expected.fetchall())


def pair_queries_with_sql(
    query_module: ModuleType, sql_module: ModuleType
) -> dict[str, tuple[Query, str]]:
    """Pair each public query in a module with its matching uppercase SQL constant, if any."""
    return {
        name: (query, getattr(sql_module, name.upper()))
        for name, query in vars(query_module).items()
        if getattr(query, "__module__", None) == query_module.__name__
        and not name.startswith("_")
        and hasattr(sql_module, name.upper())
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def record_method_limits(
    spark: SparkSession, monkeypatch, target: object, function_name: str
) -> list[int]:
    """Patch a function so each call appends the current `hugeMethodLimit` to the returned list."""
    original_function = getattr(target, function_name)
    limits = []

    def spy(*args, **kwargs):
        limits.append(int(spark.conf.get(METHOD_LIMIT_KEY)))
        return original_function(*args, **kwargs)

    monkeypatch.setattr(target, function_name, spy)
    return limits


def count_scanned_rows(df: DataFrame) -> Counter[str]:
    """Execute `df` and count the output rows of its file scans, grouped by source path."""
    df.collect()
    counts = Counter()
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            source_path = node.relation().location().rootPaths().head().toString()
            counts[source_path] += node.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        for subplans in (node.children(), node.subqueries()):
            nodes += [subplans.apply(index) for index in range(subplans.size())]
    return counts


def find_shuffled_folders(df: DataFrame, key: str) -> set[str]:
    """Return the source paths of scans whose nearest downstream shuffle partitions by `key`.

    Scans with a pushed-down IN filter on the key are excluded.
    """
    source_paths = set()
    nodes = [(df._jdf.queryExecution().executedPlan(), False)]
    while nodes:
        node, is_shuffled = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            is_shuffled = f"{key}#" in node.outputPartitioning().toString()
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append((node.initialPlan(), is_shuffled))
        elif node_type == "FileSourceScanExec" and is_shuffled:
            if not re.search(
                rf"(?<!Not\()In\({key},", node.metadata().apply("PushedFilters")
            ):
                source_paths.add(
                    node.relation().location().rootPaths().head().toString()
                )
        children = node.children()
        nodes += [
            (children.apply(index), is_shuffled) for index in range(children.size())
        ]
    return source_paths


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(table_name: str, records: Sequence[dict]) -> pa.Table:
    assert all(record.keys() <= SCHEMAS[table_name].keys() for record in records)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.7e}" for value in row if isinstance(value, float)
    ]


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
