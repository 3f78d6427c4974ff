"""Date arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import datediff, trunc


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days from `start` to `end`; 23:59 to 00:01 counts as one day."""
    return datediff(end, start)


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(moment, "month")
