"""One-hot encodings that are fitted once and produce the same columns for any later input.

`encoding.one_hot` creates a column per observed level, so its schema depends on the data and it
cannot handle high-cardinality factors. A fitted encoding has fixed columns for the most frequent
levels and pools all others, including levels unseen during fitting, in one additional column.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, posexplode

from tallyhouse.functions.values import nullify_non_finite
from tallyhouse.operators.encoding import MAX_LEVELS, make_level_column_names
from tallyhouse.sources.filesystem import read_text, write_text
from tallyhouse.sources.versions import new_version, require_latest_version
from tallyhouse.sources.workspace import stage

_ENCODINGS_FILE = "codings.json"


class CategoryEncoding(NamedTuple):
    """A factor's indicator column names by string level, and the pooled column for other levels."""

    factor: str
    indicators: dict[str, str]
    pooled: str


def fit_encodings(
    df: DataFrame,
    factors: Sequence[str],
    max_levels: int = MAX_LEVELS,
    min_rows: int = 1,
) -> list[CategoryEncoding]:
    """Fit encodings for each factor's `max_levels` most frequent levels with at least `min_rows`.

    All levels are counted exactly in one scan. Levels are compared as strings, with ties broken
    in ascending order. Generated column names never collide with each other or with the columns
    of `df`; see `make_level_column_names`.
    """
    values = array(*[_level_as_string(df, factor) for factor in factors]).cast(
        "array<string>"
    )
    levels = df.select(posexplode(values).alias("factor_no", "level")).dropna()
    counts = stage(
        levels.groupBy("factor_no", "level").count().filter(col("count") >= min_rows)
    )
    encodings, used_names = [], list(df.columns)
    for index, factor in enumerate(factors):
        sorted_counts = counts.filter(col("factor_no") == index).orderBy(
            desc("count"), "level"
        )
        top_levels = sorted(row.level for row in sorted_counts.take(max_levels))
        names = make_level_column_names(top_levels, f"{factor}_", used_names)
        [pooled] = make_level_column_names(["other"], f"{factor}_", used_names + names)
        used_names += [*names, pooled]
        encodings.append(CategoryEncoding(factor, dict(zip(top_levels, names)), pooled))
    return encodings


def apply_encodings(df: DataFrame, encodings: Sequence[CategoryEncoding]) -> DataFrame:
    """Add each encoding's 0/1 indicators without a shuffle, replacing columns of the same name.

    A non-missing value sets exactly one of its factor's indicators; a missing value sets none.
    """
    flags = {}
    for factor, indicators, pooled in encodings:
        level = _level_as_string(df, factor)
        flags |= {name: level.eqNullSafe(value) for value, name in indicators.items()}
        flags[pooled] = level.isNotNull() & ~level.isin(list(indicators))
    return df.withColumns({name: flag.cast("int") for name, flag in flags.items()})


def save_encodings(
    spark: SparkSession, encodings: Sequence[CategoryEncoding], store_dir: str
) -> None:
    """Save encodings as a new version under `store_dir`."""
    with new_version(spark, store_dir) as path:
        write_text(
            spark,
            f"{path}/{_ENCODINGS_FILE}",
            json.dumps([*map(CategoryEncoding._asdict, encodings)]),
        )


def load_encodings(spark: SparkSession, store_dir: str) -> list[CategoryEncoding]:
    """Load the latest complete version written by `save_encodings` under `store_dir`."""
    json_text = read_text(
        spark, f"{require_latest_version(spark, store_dir)}/{_ENCODINGS_FILE}"
    )
    return [CategoryEncoding(**fields) for fields in json.loads(json_text)]


def _level_as_string(df: DataFrame, factor: str) -> Column:
    return nullify_non_finite(df, factor).cast("string")
