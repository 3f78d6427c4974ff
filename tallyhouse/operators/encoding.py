"""Categorical encoding and log transforms for skewed numeric columns."""

import unicodedata
from collections.abc import Collection, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import log1p

from tallyhouse.functions.values import named, nullify_non_finite, recode

# Cardinality limit for categorical columns, since each level becomes an output column.
MAX_LEVELS = 1000


def map_values(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Replace a column's values using `mapping`; unmapped values become null."""
    return df.withColumn(column, recode(named(column), mapping))


def get_sorted_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list:
    """Return the sorted distinct non-missing values of a categorical column.

    Raises ValueError if there are more than `max_levels`. For a high-cardinality column, increase
    the limit here and pass the result to the operator as `levels`.
    """
    levels = (
        df.select(nullify_non_finite(df, column).alias("level")).dropna().distinct()
    )
    rows = levels.orderBy("level").take(max_levels + 1)
    if len(rows) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return [row.level for row in rows]


def make_level_column_names(
    levels: Sequence, prefix: str = "", taken: Collection[str] = ()
) -> list[str]:
    """Generate a unique column name for each level, avoiding collisions with `taken`.

    Spark and most file formats and catalogs are case-insensitive, and surrounding whitespace is
    invisible or lost. Each name is therefore `prefix` plus the stripped level, or `blank` if that
    is empty. On a collision, the first level keeps the name and the rest get a numeric suffix:
    `S`, `S ` and `s` become `S`, `S_2` and `s_3`. A level actually called `S_2` takes precedence
    over a generated name.
    """
    base_names = [prefix + (str(level).strip() or "blank") for level in levels]
    used, names = set(map(_normalize_name, taken)), {}

    def try_reserve(name: str) -> bool:
        is_available = _normalize_name(name) not in used
        used.add(_normalize_name(name))
        return is_available

    # Prioritize levels whose names needed no sanitizing.
    for i in sorted(
        range(len(levels)), key=lambda i: base_names[i] != f"{prefix}{levels[i]}"
    ):
        if try_reserve(base_names[i]):
            names[i] = base_names[i]
    return [
        names.get(i)
        or next(filter(try_reserve, (f"{base_name}_{suffix}" for suffix in count(2))))
        for i, base_name in enumerate(base_names)
    ]


def one_hot(
    df: DataFrame,
    column: str,
    prefix: str,
    levels: Sequence | None = None,
    drop_first: bool = True,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Add a 0/1 column `<prefix>_<level>` per level; unknown and missing values are all zeros.

    The first level is dropped by default, since the others imply it. Passing `levels` saves a
    scan and keeps the output schema stable. Otherwise, a column with more than `max_levels` levels
    raises ValueError. `make_level_column_names` resolves name collisions among the new columns
    and with the columns of `df`.
    """
    if levels is None:
        levels = get_sorted_levels(df, column, max_levels)
    indicators = [
        named(column).eqNullSafe(level).cast("int").alias(name)
        for level, name in zip(
            levels, make_level_column_names(levels, f"{prefix}_", df.columns)
        )
    ]
    return df.select("*", *indicators[1:] if drop_first else indicators)


def log1p_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace x with ln(1 + x). Missing values and values <= -1 become null."""
    return df.withColumns(
        {name: log1p(nullify_non_finite(df, name)) for name in columns}
    )


def _normalize_name(name: str) -> str:
    """Normalize case and Unicode form. The JVM treats both dotted and dotless I as i."""
    casefolded = unicodedata.normalize("NFD", name).upper().casefold()
    return casefolded.replace("i\N{COMBINING DOT ABOVE}", "i")
