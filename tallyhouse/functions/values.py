"""Helpers for column references, typed literals and missing values.

Expressions repeated for every column of a wide table are built from SQL strings, which take a
single JVM call, whereas each `Column` operator takes several.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import DoubleType, FloatType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def double(value: float | None) -> Column:
    """Create a literal of type double, even if `value` is None."""
    return lit(None).cast("double") if value is None else lit(float(value))


def string_array_literal(strings: Iterable[str]) -> Column:
    """Create a literal of type `array<string>`, even if `strings` is empty."""
    return lit(list(strings)).cast("array<string>")


def nullify_non_finite(df: DataFrame, name: str) -> Column:
    """Return a column of `df` with NaN and infinite values replaced by null."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        # Spark orders NaN above infinity, so one comparison rejects both.
        return expr(f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)")
    return named(name)


def recode(value: Column, mapping: Mapping) -> Column:
    """Map values using a small lookup dictionary; unmapped values become null."""
    return coalesce(*[when(value == old, new) for old, new in mapping.items()])
