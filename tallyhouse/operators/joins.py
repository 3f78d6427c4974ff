"""Joins and filters based on group-level aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from tallyhouse.functions.numbers import exceeds_mean
from tallyhouse.functions.values import named
from tallyhouse.sources.workspace import stage


def join_groups_null_safe(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join group-level columns onto each row. Null keys match each other, as in `groupBy`."""
    aliases = {key: f"_group_{i}" for i, key in enumerate(keys)}
    key_conditions = [
        named(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    # A sort-merge join sorts by its first key, and hashes compare much faster than long decimals.
    hash_condition = xxhash64(*map(named, keys)) == xxhash64(*aliases.values())
    joined_df = df.join(
        groups_df.withColumnsRenamed(aliases), [hash_condition, *key_conditions]
    )
    return joined_df.drop(*aliases.values())


def fanout_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many join on `key`, pre-aggregating duplicate right rows into a count.

    Each output row represents `n_pairs` rows of the plain join. Project `right` to the key and
    low-cardinality columns, such as a score, so the output scales with `left` rather than with
    the product of both sides.
    """
    return left.join(
        right.groupBy(*right.columns).agg(count("*").alias("n_pairs")), key
    )


def filter_above_group_mean(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Keep rows whose value is strictly above their group's mean, excluding null keys."""
    grouped = df.groupBy(*map(named, by))
    value_col = named(value)
    totals = grouped.agg(
        F.sum(value_col).alias("_total"), count(value_col).alias("_count")
    )
    return (
        df.join(stage(totals), list(by))
        .filter(exceeds_mean(value_col, col("_total"), col("_count")))
        .select(*map(named, df.columns))
    )


def filter_groups_above_mean_total(
    df: DataFrame, value: str, by: Sequence[str], name: str = "total"
) -> DataFrame:
    """Return the groups whose total is strictly above the mean of the non-null group totals."""
    totals = df.groupBy(*map(named, by)).agg(F.sum(named(value)).alias(name))
    total = named(name)
    overall = totals.agg(
        struct(F.sum(total).alias("sum"), count(total).alias("n"))
    ).scalar()
    return totals.filter(exceeds_mean(total, overall["sum"], overall["n"]))
