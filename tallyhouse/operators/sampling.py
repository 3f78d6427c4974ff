"""Deterministic sampling and splitting based on a hash of the row key and a seed.

Unlike `sample` and `randomSplit`, the results do not depend on row order, file layout or task
retries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftrightunsigned, when, xxhash64

from tallyhouse.functions.values import named
from tallyhouse.operators.ranking import with_running_totals

_SAMPLING_BUCKETS = 1_000_000


def sample_rows(df: DataFrame, key: str, size: int = 20, seed: int = 42) -> DataFrame:
    """Sample exactly `size` rows without replacement; each task emits only its top `size` rows."""
    return df.orderBy(_lot(key, "sample", seed), named(key)).limit(size)


def sample_fraction(
    df: DataFrame, key: str, fraction: float, seed: int = 42
) -> DataFrame:
    """Return the rows for approximately `fraction` of the keys, without a shuffle."""
    return df.filter(
        shiftrightunsigned(_lot(key, "share", seed), 1) < fraction * 2.0**63
    )


def split_train_test(
    df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a `split` column: `test` for about `test_share` of the keys, `train` for the rest."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"The test share must lie between 0 and 1: {test_share}")
    is_test = (
        pmod(_lot(key, "split", seed), lit(_SAMPLING_BUCKETS))
        < test_share * _SAMPLING_BUCKETS
    )
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def get_train_test_splits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame that has a `split` column."""
    return df.filter(col("split") == "train"), df.filter(col("split") == "test")


def assign_stratified_folds(
    df: DataFrame, label: str, key: str, k: int = 5, seed: int = 42
) -> DataFrame:
    """Add `fold`, from 0 to k - 1, assigned round-robin within each label in pseudorandom order.

    `key` must be unique. Within a label, fold sizes differ by at most one row.
    """
    if k < 2:
        raise ValueError(f"There must be at least two folds: {k}")
    hashed = df.withColumns({"_lot": _lot(key, "folds", seed), "_one": lit(1)})
    ranked = with_running_totals(hashed, [label], "_lot", "_one")
    fold = (col("weight_before") % k).cast("int")
    return ranked.select(*map(named, df.columns), fold.alias("fold"))


def _lot(key: str, salt: str, seed: int) -> Column:
    """Hash the key to a uniform value. The salt keeps samples with the same seed independent."""
    return xxhash64(lit(f"{salt}:{seed}"), named(key))
