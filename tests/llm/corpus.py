"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "ü")
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words, varied enough that different seeds share no phrases."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence | None = None,
    **extra_columns,
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and extra string columns; IDs default to 0, 1, ..."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    for name, values in {"text": texts, **extra_columns}.items():
        columns[name] = pa.array(values, pa.string())
    return spark.createDataFrame(pa.table(columns))


def with_clashing_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return docs.selectExpr("*", *[f"'mine' AS `{name}`" for name in names])


def collect_column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
