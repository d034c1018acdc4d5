"""Null-safe arithmetic. The library always represents missing numeric values as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    pmod,
    stddev_samp,
    try_divide,
    when,
)


def as_column(value: Column | str | float) -> Column:
    """Convert a column, column name or numeric literal to a Column."""
    return col(value) if isinstance(value, str) else lit(value)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column | str) -> Column:
    """Check whether the value is finite and positive. Supports Parquet predicate pushdown."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value < math.inf)


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return when(is_positive(value), as_column(value))


def pct_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if the base is 0 or either input is null."""
    return try_divide(value, base) - 1


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def sample_stddev(value: Column | str) -> Column:
    """Return a group's sample standard deviation: 0 if constant, null for fewer than 2 values.

    Merging partial aggregates can leave a floating-point error of 1e-18 instead of exactly 0, which
    would turn an undefined ratio into a very large one.
    """
    has_variance = F.min(value) < F.max(value)
    return when(has_variance, stddev_samp(value)).when(count(value) > 1, 0.0)


def sharpe_ratio(returns: Column | str, periods_per_year: int) -> Column:
    """Return a group's annualized Sharpe ratio, or null if the stddev is 0 or undefined."""
    return try_divide(avg(returns), sample_stddev(returns)) * math.sqrt(
        periods_per_year
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return a group's sum, or 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def first_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return a group's first non-null value, ordered by ``order_by``."""
    return min_by(value, when(as_column(value).isNotNull(), as_column(order_by)))


def last_non_null(value: Column | str, order_by: Column | str) -> Column:
    """Return a group's last non-null value, ordered by ``order_by``."""
    return max_by(value, when(as_column(value).isNotNull(), as_column(order_by)))
