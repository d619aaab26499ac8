"""Date expressions. Registry dates are stored as strings and may be malformed."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    dayofweek,
    floor,
    weekday,
    when,
)

# Weekdays are numbered from Monday = 0, matching `weekday` in both Spark and Python.
SATURDAY = 5

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(col_name: str) -> Column:
    """Parse a strict `yyyy-MM-dd` string, returning null for malformed or invalid dates."""
    date_str = col(col_name)
    return when(date_str.rlike(_ISO_DATE), date_str.try_cast("date"))


def week_ending(date_col: Column | str) -> Column:
    """Return the Saturday that ends the Sunday-to-Saturday week containing `date_col`."""
    return date_add(date_col, 7 - dayofweek(date_col))


def count_saturdays_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the Saturdays from `start_date` to `end_date`, inclusive."""
    return floor(datediff(end_date, week_ending(start_date)) / 7) + 1


def is_on_weekdays(date_col: Column | str, weekdays: Collection[int]) -> Column:
    """Return whether `date_col` falls on one of `weekdays`."""
    return weekday(date_col).isin(*weekdays)
