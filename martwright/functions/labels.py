"""Format values as display labels. Labels are locale-independent, and null input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    date_format,
    format_number,
    lit,
    substring,
)

from martwright.functions.numeric import ColumnOrName, column

CURRENCY = "R$"


def _round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round half to even, first casting to six decimals to remove float noise and negative zero."""
    return bround(column(value).cast("decimal(38,6)"), digits)


def count_label(value: ColumnOrName) -> Column:
    """Format as an integer with thousands separators: '1,234'."""
    return format_number(_round_half_even(value, 0), 0)


def money_label(value: ColumnOrName) -> Column:
    """Format as whole currency units: 'R$1,234' or 'R$-1,234'."""
    return concat(lit(CURRENCY), count_label(value))


def millions_label(value: ColumnOrName) -> Column:
    """Format as currency in millions with one decimal place: 'R$1234.5M'."""
    millions = (_round_half_even(value, -5) / 1_000_000).cast("decimal(38,1)")
    return concat(lit(CURRENCY), millions.cast("string"), lit("M"))


def percent_label(value: ColumnOrName, digits: int = 0) -> Column:
    """Format as a percentage without thousands separators: '12%' or '12.3%'."""
    return concat(_round_half_even(value, digits).cast("string"), lit("%"))


def month_label(date_col: ColumnOrName) -> Column:
    """Format as an abbreviated English month and year: 'Sep 2018'."""
    return date_format(date_col, "MMM yyyy")


def short_id_label(identifier: ColumnOrName) -> Column:
    """Truncate an id for display: '1a2b3c4d...'."""
    return concat(substring(identifier, 1, 8), lit("..."))
