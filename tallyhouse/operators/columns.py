"""Select, validate, cast and reshape columns."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    posexplode,
    stack,
    struct,
)
from pyspark.sql.types import DataType

from tallyhouse.functions.values import named, nullify_non_finite, string_array_literal


class MissingColumnsError(ValueError):
    """Raised when a table lacks required columns; `columns` lists all the missing names."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"Missing columns: {', '.join(columns)}")
        self.columns = tuple(columns)


def require_columns(available: Collection[str], required: Sequence[str]) -> None:
    """Raise `MissingColumnsError` if any required column is missing (case-sensitive)."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(missing)


def conform_columns(
    df: DataFrame, required: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Validate and select the `keep` columns followed by the `required` columns, in order."""
    require_columns(df.columns, [*keep, *required])
    return df.select(*map(named, [*keep, *required]))


def normalize_column_names(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Rename columns to their match in `names`, ignoring case and underscores (e.g. `OrderId`)."""

    def normalize(name: str) -> str:
        return name.replace("_", "").lower()

    canonical_names = {
        normalize(name): name for name in names if name not in df.columns
    }
    return df.toDF(*[canonical_names.pop(normalize(name), name) for name in df.columns])


def columns_of_type(df: DataFrame, dtype: type[DataType]) -> list[str]:
    """Return the names of columns of the given type, such as `NumericType` or `StringType`."""
    return [field.name for field in df.schema if isinstance(field.dataType, dtype)]


def select_by_type(df: DataFrame, dtype: type[DataType]) -> DataFrame:
    """Select only the columns of the given type."""
    return df.select(*map(named, columns_of_type(df, dtype)))


def cast_columns(
    df: DataFrame, dtypes: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast columns to `dtypes`. Invalid values raise an error, or become null if not `strict`."""
    cast_fn = Column.cast if strict else Column.try_cast
    return df.withColumns(
        {name: cast_fn(named(name), dtype) for name, dtype in dtypes.items()}
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], build_aggs: Callable[[str], Sequence[Column]]
) -> DataFrame:
    """Return one row per column with `column_name` and the aggregates from `build_aggs`.

    All columns are aggregated in a single scan. Empty input still yields one row per column.
    """
    if not columns:
        raise ValueError("There are no columns to measure")
    structs = [
        struct(lit(name).alias("column_name"), *build_aggs(name)) for name in columns
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def unpivot_numeric(
    df: DataFrame, values: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null values into rows of `keep`, zero-based `column_no` and `value`.

    Grouping by index is much cheaper than by name; `column_name_at` restores the name afterwards.
    """
    value_array = array(*[value.cast("double") for value in values])
    stacked = df.select(
        *map(named, keep), posexplode(value_array).alias("column_no", "value")
    )
    return stacked.filter(col("value").isNotNull())


def column_name_at(columns: Sequence[str], index_column: str = "column_no") -> Column:
    """Look up a column name by its zero-based index."""
    return string_array_literal(columns)[col(index_column)]


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-missing values into rows of `keep`, `factor` and `level` (as a string)."""
    pairs = [
        (lit(name), nullify_non_finite(df, name).cast("string")) for name in columns
    ]
    stacked = stack(lit(len(pairs)), *[expr for pair in pairs for expr in pair])
    levels = df.select(*map(named, keep), stacked.alias("factor", "level"))
    return levels.filter(col("level").isNotNull())


def add_missing_rows(report: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Reindex a report with one row per `key` to `names`, filling missing rows with nulls."""
    expected = report.sparkSession.range(1, numPartitions=1).select(
        explode(string_array_literal(names)).alias(key)
    )
    return expected.join(broadcast(report), key, "left")
