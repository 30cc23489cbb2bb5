"""Exact monetary sums, safe division and rounding.

Monetary amounts are summed as decimals, so totals never depend on how rows are partitioned. They
are cast to double only for division, and division by zero always returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log10,
    min_by,
    rint,
    try_divide,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate: return the mean of decimals at full double precision (`avg` keeps six places)."""
    return ratio(F.sum(value), count(value))


def first_non_null(value_col: str, order_col: str) -> Column:
    """Aggregate: return the first non-null `value_col` by `order_col`, regardless of row order."""
    return min_by(value_col, when(col(value_col).isNotNull(), col(order_col)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision; return null if the denominator is 0."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return ratio(part, whole) * 100


def growth(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change from `previous`, or null if `previous` is null or 0."""
    return percent(column(current) - column(previous), previous)


def round_scaled(value: ColumnOrName, digits: int) -> Column:
    """Scale, round half to even and scale back, as NumPy does.

    Spark's `round` and `bround` use the decimal string representation of a double instead, so
    their results differ from NumPy's on values such as 0.545.
    """
    scale = 10**digits
    return rint(column(value) * scale) / scale + 0.0


def round_significant(value: ColumnOrName, digits: int) -> Column:
    """Round to `digits` significant digits so that floating-point noise does not break ties."""
    number = column(value).cast("double")
    decimals = digits - 1 - floor(log10(F.abs(number)))
    # Negative powers of ten are inexact as doubles, so both branches use a non-negative exponent.
    scale = F.pow(10.0, F.abs(decimals))
    return (
        when(decimals >= 0, rint(number * scale) / scale)
        .when(decimals < 0, rint(number / scale) * scale)
        .otherwise(number + 0.0)
    )


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(condition, 1).otherwise(0).cast("long")
