"""Hot key detection and salted joins for skewed data."""

import math
import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyhouse.functions.values import named
from tallyhouse.operators.sketches import MIN_FREQUENT_SHARE, find_frequent_values
from tallyhouse.session import get_shuffle_partitions

# A key is hot if it reaches both this row count and this fraction of an average shuffle task's
# rows. The second threshold allows at most eight hot keys per task, regardless of table size.
HOT_KEY_MIN_ROWS = 5_000
HOT_KEY_TASK_FRACTION = 0.25
# Salts are hash-partitioned, so the load is only balanced with several salts per task.
_SALTS_PER_TASK = 4
_SIZE_PATTERN = r"(-?[0-9.]+(?:E\+[0-9]+)?) ?([kmgtpe]?)"


def build_hot_key_predicates(
    df: DataFrame, keys: Mapping[str, Column]
) -> dict[str, Column]:
    """For each named key that has hot values, build a predicate matching the rows with them.

    Scans the key columns once and shuffles no rows. A predicate only selects between two exact
    code paths, so estimation error cannot affect the result.
    """
    hot_keys = _find_hot_key_hashes(df, keys)
    return {
        name: xxhash64(keys[name]).isin(list(row_counts))
        for name, row_counts in hot_keys.items()
    }


def join_lookups(
    facts: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join `facts` to each lookup table in turn. Each lookup must be unique on its join key.

    A lookup under the session's broadcast threshold is joined directly, and Spark broadcasts it.
    For a larger one, rows with hot keys are salted across all tasks, and only those keys' lookup
    rows are replicated. Unlike AQE skew join handling, this also works when the lookup has just
    been aggregated by its join key. Prune `facts` to the required columns first.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A lookup join is 'inner' or 'left', not {how!r}")
    shuffle_keys = {
        key: named(key)
        for key, lookup in lookups.items()
        if not _fits_broadcast(lookup)
    }
    hot_keys = _find_hot_key_hashes(facts, shuffle_keys)
    if hot_keys:
        # The input partition ID distinguishes duplicate rows across partitions and, unlike a
        # random number, is stable across task retries.
        facts = facts.withColumn("_spread", F.hash("*", spark_partition_id()))
    for key, lookup in lookups.items():
        if key in hot_keys:
            facts = _salted_join(facts, lookup, key, hot_keys[key], how)
        else:
            facts = facts.join(lookup, key, how)
    return facts.drop("_spread")


def _find_hot_key_hashes(
    df: DataFrame, keys: Mapping[str, Column]
) -> dict[str, dict[int, int]]:
    """For each named key that has hot values, map their hashes to estimated row counts."""
    if not keys:
        return {}
    min_share = max(
        HOT_KEY_TASK_FRACTION / get_shuffle_partitions(df.sparkSession),
        MIN_FREQUENT_SHARE,
    )
    hashes = df.select(*map(xxhash64, keys.values())).toDF(*keys)
    frequent = find_frequent_values(hashes, list(keys), min_share).filter(
        col("n") >= HOT_KEY_MIN_ROWS
    )
    hot_keys = defaultdict(dict)
    for name, key_hash, n_rows in frequent.collect():
        hot_keys[name][key_hash] = n_rows
    return dict(hot_keys)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    row_counts: Mapping[int, int],
    how: str,
) -> DataFrame:
    """Join on a salted key, allocating salts to hot keys by row count to limit lookup replication."""
    salts_per_row = (
        _SALTS_PER_TASK
        * get_shuffle_partitions(facts.sparkSession)
        / sum(row_counts.values())
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, n_rows in row_counts.items():
        hashes_by_salt_count[
            1 << math.ceil(n_rows * salts_per_row).bit_length()
        ].append(key_hash)
    cases = [
        when(xxhash64(named(key)).isin(hashes), n)
        for n, hashes in hashes_by_salt_count.items()
    ]
    n_salts = coalesce(*cases, lit(1))
    salted_facts = facts.withColumn("_salt", pmod("_spread", n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    spark = df.sparkSession
    # Passing a cached DataFrame directly to `spark.sql` would uncache it, hence the extra column.
    plan = spark.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=df.select("*", lit(True))
    )
    estimate = re.search(f"sizeInBytes={_SIZE_PATTERN}", plan.first()[0], re.IGNORECASE)
    threshold = re.match(
        _SIZE_PATTERN,
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold"),
        re.IGNORECASE,
    )
    return estimate is not None and _to_bytes(*estimate.groups()) <= _to_bytes(
        *threshold.groups()
    )


def _to_bytes(number: str, unit: str) -> float:
    return float(number) * 1024 ** " kmgtpe".index(unit.lower())
