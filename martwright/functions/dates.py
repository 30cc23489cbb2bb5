"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    extract,
    lit,
    make_dt_interval,
    month,
    substring,
    trunc,
    year,
)

from martwright.functions.numeric import ColumnOrName, column


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed days, floored: 23:00 to 01:00 is 0 days and minus two hours is -1."""
    elapsed = column(end) - column(start)
    truncated = extract(lit("day"), elapsed)
    return truncated.cast("long") - (elapsed < make_dt_interval(truncated)).cast("long")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date, timestamp or 'YYYY-MM' key to the first day of the month."""
    return trunc(column(date_col).cast("date"), "month")


def month_key(date_col: ColumnOrName) -> Column:
    """Format the month as 'YYYY-MM'."""
    return substring(column(date_col).cast("date").cast("string"), 1, 7)


def months_since(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")
