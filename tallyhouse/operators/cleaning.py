"""Normalize, impute and drop missing values (null, NaN or infinite)."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DecimalType

from tallyhouse.functions.values import double, named, nullify_non_finite
from tallyhouse.operators.quantiles import column_quantiles, grouped_quantiles
from tallyhouse.sources.workspace import stage

_MAX_DECIMAL_PRECISION = 38


def missing_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every column."""
    return df.select(*[nullify_non_finite(df, name).alias(name) for name in df.columns])


def sentinels_to_null(
    df: DataFrame, columns: Sequence[str], sentinels: Collection
) -> DataFrame:
    """Replace sentinel values in `columns` with null."""
    return df.withColumns(
        {name: when(~named(name).isin(*sentinels), named(name)) for name in columns}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of `columns`."""
    for name in columns:
        df = df.filter(nullify_non_finite(df, name).isNotNull())
    return df


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill missing values with per-column defaults, adding any columns that `df` lacks."""
    fill_exprs = {name: lit(default) for name, default in defaults.items()}
    for name in fill_exprs.keys() & set(df.columns):
        fill_exprs[name] = coalesce(nullify_non_finite(df, name), fill_exprs[name])
    return df.withColumns(fill_exprs)


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the exact column median.

    Decimal columns stay decimal, with one extra digit of scale for an interpolated median. All
    other columns become doubles.
    """
    decimal_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, DecimalType)
    ]
    other_columns = [name for name in columns if name not in decimal_columns]
    quantiles = column_quantiles(df, other_columns, [0.5]) if other_columns else {}
    medians = {name: double(median) for name, (median,) in quantiles.items()}
    medians |= {name: _decimal_median(df, name) for name in decimal_columns}
    return df.withColumns(
        {
            name: coalesce(nullify_non_finite(df, name), medians[name])
            for name in columns
        }
    )


def fill_group_median(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Impute missing values with the exact group median, falling back to the overall median.

    Rows with a null grouping key belong to no group. `<column>_source` records each value's source:
    `given`, `group`, `overall` or `none`.
    """
    medians = grouped_quantiles(df, column, by, {"_group_median": 0.5})
    candidates = {
        "given": nullify_non_finite(df, column),
        "group": col("_group_median"),
        "overall": double(column_quantiles(df, [column], [0.5])[column][0]),
    }
    sources = [when(value.isNotNull(), source) for source, value in candidates.items()]
    fill_exprs = {
        column: coalesce(*candidates.values()),
        f"{column}_source": coalesce(*sources, lit("none")),
    }
    lookup = stage(medians.select(*map(named, by), "_group_median"))
    joined = df.join(lookup, list(by), "left")
    return joined.withColumns(fill_exprs).select(
        *map(named, [*df.columns, f"{column}_source"])
    )


def clean_table(
    df: DataFrame,
    medians: Sequence[str] = (),
    constants: Mapping[str, object] | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Impute the `medians` and `constants` columns, then drop rows missing a `required` value.

    Remaining missing values become null. Medians are computed before any rows are dropped.
    """
    imputed = fill_median(df, medians) if medians else df
    return missing_to_null(
        drop_missing(fill_defaults(imputed, constants or {}), required)
    )


def _decimal_median(df: DataFrame, column: str) -> Column:
    """Return the median as a decimal literal, computed without casting to double."""
    dtype = df.schema[column].dataType
    extra_scale = min(1, _MAX_DECIMAL_PRECISION - dtype.precision)
    median = grouped_quantiles(df, column, [], {"median": 0.5}).first()["median"]
    return lit(median).cast(
        DecimalType(dtype.precision + extra_scale, dtype.scale + extra_scale)
    )
