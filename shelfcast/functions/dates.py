"""Date and week arithmetic. Each week is identified by the date of its Monday."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofyear,
    extract,
    lit,
    trunc,
    unix_date,
    weekofyear,
    when,
)

_EPOCH = datetime.date(1970, 1, 1)

# Supported date range (years 1 to 9999), in days since 1970-01-01.
FIRST_DAY = (datetime.date.min - _EPOCH).days
LAST_DAY = (datetime.date.max - _EPOCH).days


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before ``date_col``."""
    return trunc(date_col, "week")


def monday_of_year(monday: Column | str) -> Column:
    """Return the 1-based index of ``monday`` among the Mondays of its calendar year. This is not the ISO week."""
    return ((dayofyear(monday) + 6) / 7).cast("int")


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, e.g. 2025 for 2024-12-30."""
    return extract(lit("YEAROFWEEK"), date_col)


def iso_week_code(date_col: Column | str) -> Column:
    """Encode the ISO year and week as an integer, e.g. 202501. Subtract 100 for the same week a year earlier."""
    return iso_year(date_col) * 100 + weekofyear(date_col)


def to_epoch_day(date_col: Column | str) -> Column:
    """Return days since 1970-01-01 as a bigint, so that adding any int cannot overflow."""
    return unix_date(date_col).cast("bigint")


def from_epoch_day(epoch_day: Column) -> Column:
    """Convert a ``to_epoch_day`` value back to a date, or null outside the years 1 to 9999."""
    return when(
        epoch_day.between(FIRST_DAY, LAST_DAY),
        date_from_unix_date(epoch_day.cast("int")),
    )
