"""Tables optimized for joins and lookups on a single, possibly skewed, key.

Rows are bucketed and sorted by the key, so a lookup reads one bucket, and tables with the same
key and bucket count join without a shuffle. A bucketed join reads each bucket in a single task, so
rows with hot keys are stored separately, in an overflow area that many tasks can read in
parallel. Parquet Bloom filters let a lookup on another column skip nearly all row groups.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    broadcast,
    col,
    desc,
    lit,
    pmod,
    struct,
)
from pyspark.sql.types import ArrayType

from tallyhouse.functions.values import named, quoted
from tallyhouse.operators.skew import join_lookups
from tallyhouse.session import get_parquet_codec
from tallyhouse.sources.catalog import passing_table, replacing_table
from tallyhouse.sources.filesystem import qualify_path, exists, read_text, write_text
from tallyhouse.sources.workspace import stage

_MIN_BUCKETS = 16
_ROWS_PER_BUCKET = 8_000_000
MAX_KEY_ROWS = 2 * _ROWS_PER_BUCKET
# The largest power of two within Spark's default limit of 100,000 buckets.
_MAX_BUCKETS = 65_536
MAX_HOT_KEYS = _MAX_BUCKETS
_DESCRIPTION_FILE = "_CLUSTERING.json"
# Named like partitions, so a plain Parquet read of the table directory includes both areas.
_BUCKETS = "area=buckets"
_OVERFLOW = "area=overflow"


class Layout(NamedTuple):
    """Bucketing and Parquet settings for a clustered table.

    A `key` value, including null, is hot if it has more than `max_key_rows` rows. Each column in
    `lookup_columns` gets a Bloom filter per row group. At the default `group_rows`, a filter takes
    1 MB and has a 1% false positive rate.
    """

    key: str
    buckets: int
    lookup_columns: Sequence[str] = ()
    max_key_rows: int = MAX_KEY_ROWS
    group_rows: int = 800_000


@dataclass(frozen=True)
class Clustered:
    """A table split into two areas with disjoint keys: `buckets` and `overflow`.

    `overflow` holds the rows for `hot_keys`, which are given as strings. Processing each area
    separately preserves the bucket partitioning, which a union would lose. Wrap an unbucketed
    DataFrame as `Clustered(key, df)` to use it with clustered tables.
    """

    key: str
    buckets: DataFrame
    overflow: DataFrame | None = None
    hot_keys: frozenset[str | None] = frozenset()
    is_bucketed: bool = False

    @property
    def rows(self) -> DataFrame:
        """The union of the bucketed and overflow rows."""
        return (
            self.buckets if self.overflow is None else self.buckets.union(self.overflow)
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply `transform` to each area. It must keep the key and not combine rows across keys."""
        overflow = None if self.overflow is None else transform(self.overflow)
        return replace(self, buckets=transform(self.buckets), overflow=overflow)

    def per_key(self, *agg_exprs: Column) -> Self:
        """Aggregate by key. Only the partial aggregates for hot keys are shuffled."""
        return self.map(lambda df: df.groupBy(named(self.key)).agg(*agg_exprs))

    def staged(self) -> Self:
        """Materialize rows for reuse, except bucketed rows, which would lose their partitioning."""
        buckets = self.buckets if self.is_bucketed else stage(self.buckets)
        overflow = None if self.overflow is None else stage(self.overflow)
        return replace(self, buckets=buckets, overflow=overflow)

    def lookup(self, values: Collection) -> Self:
        """Look up a few keys, scanning only their buckets, plus the overflow if any key is hot."""
        matches = self.map(lambda df: df.filter(named(self.key).isin(list(values))))
        if not self.hot_keys:
            return matches
        array_type = ArrayType(self.buckets.schema[self.key].dataType)
        requested, hot = (
            lit(list(keys)).try_cast(array_type) for keys in (values, self.hot_keys)
        )
        # The optimizer constant-folds this predicate and prunes the scan unless it is true.
        return replace(
            matches, overflow=matches.overflow.filter(arrays_overlap(requested, hot))
        )

    def join(self, other: Self, how: str = "inner") -> Self:
        """Join on the key. Only keys that are hot on either side bypass the bucketed join."""
        left, right = self._aligned(other)
        buckets = left.buckets.join(right.buckets, self.key, how)
        overflow = (
            left.overflow.join(right.overflow, self.key, how) if left.hot_keys else None
        )
        return replace(left, buckets=buckets, overflow=overflow)

    def join_lookup(self, lookup: Self, how: str = "inner") -> Self:
        """Join a lookup table with one row per key, salting hot keys if this table is unbucketed.

        The overflow is not shuffled. Its lookup rows are broadcast, since there is one row per hot
        key and a table has at most 65,536 hot keys.
        """
        left, right = self._aligned(lookup)
        overrides = {}
        if left.hot_keys:
            overrides["overflow"] = left.overflow.join(
                broadcast(right.overflow), self.key, how
            )
        if not left.is_bucketed:
            overrides["buckets"] = join_lookups(
                left.buckets, {self.key: right.buckets}, how
            )
        return replace(left.join(right, how), **overrides)

    def _aligned(self, other: Self) -> tuple[Self, Self]:
        """Return both tables with the union of their hot keys moved to the overflow."""
        if other.key != self.key:
            raise ValueError(
                f"The tables are clustered by {self.key} and by {other.key}"
            )
        hot_keys = self.hot_keys | other.hot_keys
        return self.setting_aside(hot_keys), other.setting_aside(hot_keys)

    def setting_aside(self, hot_keys: frozenset[str | None]) -> Self:
        """Return the table with the rows of any new `hot_keys` moved to the overflow."""
        if hot_keys == self.hot_keys:
            return self
        is_hot = _build_key_filter(self.buckets, self.key, hot_keys - self.hot_keys)
        hot_df = self.buckets.filter(is_hot)
        non_hot_df = self.buckets.filter(~is_hot.eqNullSafe(True))
        overflow = hot_df if self.overflow is None else self.overflow.union(hot_df)
        return replace(self, buckets=non_hot_df, overflow=overflow, hot_keys=hot_keys)


class _ClusteringMetadata(NamedTuple):
    columns: str
    key: str
    buckets: int
    hot_keys: list[str | None]
    source: str | None


def compute_bucket_count(num_rows: int) -> int:
    """Return a power-of-two bucket count that keeps each bucket small enough for one task."""
    required_buckets = max(_MIN_BUCKETS, num_rows / _ROWS_PER_BUCKET)
    return min(_MAX_BUCKETS, 2 ** math.ceil(math.log2(required_buckets)))


def write_clustered(
    df: DataFrame,
    table: str,
    folder: str,
    layout: Layout,
    fingerprint: str | None = None,
) -> Clustered:
    """Write `df` under `folder` and register all its rows as the bucketed table `table`.

    `fingerprint` identifies the source data and is checked by `read_clustered`.
    """
    spark = df.sparkSession
    bucket_sizes = count_rows_per_bucket(df, layout)
    hot_keys = find_hot_keys(df, layout, bucket_sizes)
    clustered = Clustered(layout.key, df).setting_aside(frozenset(hot_keys))
    schema_ddl = df.schema.toNullable().toDDL()
    metadata = _ClusteringMetadata(
        schema_ddl, layout.key, layout.buckets, hot_keys, fingerprint
    )
    with replacing_table(spark, table, folder) as (staging_table, path):
        write_areas(clustered, path, layout, bucket_sizes)
        write_text(spark, f"{path}/{_DESCRIPTION_FILE}", json.dumps(metadata._asdict()))
        _create_bucketed_table(spark, staging_table, path, schema_ddl, layout)
    return read_clustered(spark, path, fingerprint)


def read_clustered(
    spark: SparkSession, path: str, fingerprint: str | None
) -> Clustered | None:
    """Read the clustered table version at `path`, from any session.

    Return None if its metadata is missing or its source does not match `fingerprint`.
    """
    if not exists(spark, f"{path}/{_DESCRIPTION_FILE}"):
        return None
    metadata = _ClusteringMetadata(
        **json.loads(read_text(spark, f"{path}/{_DESCRIPTION_FILE}"))
    )
    if metadata.source != fingerprint:
        return None
    buckets = open_buckets(
        spark, path, metadata.columns, Layout(metadata.key, metadata.buckets)
    )
    overflow = (
        open_overflow(spark, [path], metadata.columns) if metadata.hot_keys else None
    )
    return Clustered(
        metadata.key, buckets, overflow, frozenset(metadata.hot_keys), is_bucketed=True
    )


def write_areas(
    clustered: Clustered, path: str, layout: Layout, bucket_sizes: Mapping[int, int]
) -> None:
    """Write the buckets and any overflow under `path`, sizing Bloom filters from `bucket_sizes`."""
    options = _parquet_options(layout, max(bucket_sizes.values(), default=1))
    _write_area(clustered.buckets, f"{path}/{_BUCKETS}", layout, options)
    if clustered.hot_keys:
        _write_area(clustered.overflow, f"{path}/{_OVERFLOW}", layout, options)


def open_buckets(
    spark: SparkSession, path_glob: str, schema_ddl: str, layout: Layout
) -> DataFrame:
    """Read the buckets written by `write_areas` under `path_glob` as one bucketed table."""
    # Spark gets the bucket spec only from the catalog, but retains it once the table is resolved.
    with passing_table(spark) as name:
        _create_bucketed_table(
            spark,
            name,
            qualify_path(spark, f"{path_glob}/{_BUCKETS}"),
            schema_ddl,
            layout,
        )
        return spark.table(name).select("*")


def open_overflow(
    spark: SparkSession, paths: Sequence[str], schema_ddl: str
) -> DataFrame:
    """Read the overflow areas written by `write_areas` under `paths` as one DataFrame."""
    return spark.read.schema(schema_ddl).parquet(
        *(f"{path}/{_OVERFLOW}" for path in paths)
    )


def count_rows_per_bucket(df: DataFrame, layout: Layout) -> Counter[int]:
    """Count the rows of `df` that hash to each bucket."""
    return Counter(dict(df.groupBy(_compute_bucket_id(layout)).count().collect()))


def find_hot_keys(
    df: DataFrame, layout: Layout, bucket_sizes: Mapping[int, int]
) -> list[str | None]:
    """Return the hot keys as strings, counting keys only in buckets large enough to contain one.

    If there are more than `MAX_HOT_KEYS`, those with the fewest rows stay in their buckets.
    """
    large_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size > layout.max_key_rows
    ]
    if not large_buckets:
        return []
    candidates_df = df.filter(_compute_bucket_id(layout).isin(large_buckets))
    bucket_sizes = candidates_df.groupBy(named(layout.key).alias("key")).count()
    hot_df = bucket_sizes.filter(col("count") > layout.max_key_rows).orderBy(
        desc("count"), "key"
    )
    return [
        row.key for row in hot_df.select(col("key").cast("string")).take(MAX_HOT_KEYS)
    ]


def _compute_bucket_id(layout: Layout) -> Column:
    return pmod(F.hash(named(layout.key)), layout.buckets)


def _build_key_filter(
    df: DataFrame, key: str, key_strings: Collection[str | None]
) -> Column:
    """Build a key predicate that Spark can use to prune buckets and row groups."""
    literals = [
        lit(value).try_cast(df.schema[key].dataType)
        for value in key_strings
        if value is not None
    ]
    return named(key).isin(literals) | (named(key).isNull() & lit(None in key_strings))


def _parquet_options(layout: Layout, max_bucket_rows: int) -> dict[str, object]:
    options = {"parquet.block.row.count.limit": layout.group_rows}
    expected_ndv = min(layout.group_rows, max_bucket_rows)
    for name in layout.lookup_columns:
        options[f"parquet.bloom.filter.enabled#{name}"] = True
        options[f"parquet.bloom.filter.expected.ndv#{name}"] = expected_ndv
    return options


def _write_area(
    df: DataFrame, path: str, layout: Layout, options: Mapping[str, object]
) -> None:
    """Write `df` as Parquet, bucketed and sorted by the key.

    Rebalancing produces about one file per bucket, but splits a very large bucket across tasks.
    """
    with_bucket_id = df.select(
        struct("*").alias("row"), _compute_bucket_id(layout).alias("bucket")
    )
    writer = (
        with_bucket_id.hint("rebalance", "bucket")
        .select("row.*")
        .write.options(**options)
    )
    with passing_table(df.sparkSession) as name:
        bucketed_writer = writer.bucketBy(layout.buckets, layout.key).sortBy(layout.key)
        codec = get_parquet_codec(df.sparkSession)
        bucketed_writer.saveAsTable(
            name, format="parquet", path=path, compression=codec
        )


def _create_bucketed_table(
    spark: SparkSession, table: str, path: str, schema_ddl: str, layout: Layout
) -> None:
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({schema_ddl}) USING parquet "
        "OPTIONS (recursiveFileLookup true) "
        f"CLUSTERED BY ({quoted(layout.key)}) INTO {layout.buckets} BUCKETS LOCATION :path",
        args={"table": table, "path": path},
    )
