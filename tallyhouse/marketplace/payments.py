"""Parse payment amounts from raw strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when
from pyspark.sql.types import NumericType

from tallyhouse.functions.text import parse_number
from tallyhouse.sources.schemas import MONEY

# A valid amount has at most 12 integer digits and 2 decimal places, so the cast never rounds.
AMOUNT_PATTERN = r"-?[0-9]{1,12}([.][0-9]{1,2})?"


def parse_payment_amount(payments: DataFrame) -> Column:
    """Convert a string or numeric `payment_value` to `MONEY`, returning null if invalid."""
    if isinstance(payments.schema["payment_value"].dataType, NumericType):
        return col("payment_value").cast(MONEY)
    return parse_number(col("payment_value"), AMOUNT_PATTERN, MONEY)


def with_amount(payments: DataFrame) -> DataFrame:
    """Add the numeric `amount` column."""
    return payments.withColumn("amount", parse_payment_amount(payments))


def with_conversion_outcome(payments: DataFrame) -> DataFrame:
    """Add `amount` and the conversion `outcome`: `ok`, `missing` (null or blank) or `invalid`."""
    outcome = (
        when(col("amount").isNotNull(), "ok")
        .when(trim("payment_value") != "", "invalid")
        .otherwise("missing")
    )
    return with_amount(payments).withColumn("outcome", outcome)
