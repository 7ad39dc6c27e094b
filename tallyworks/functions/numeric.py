"""Numeric predicates, statistics for small arrays, and number formatting."""

import math
import operator
from collections.abc import Callable, Iterable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    call_function,
    coalesce,
    col,
    concat,
    covar_pop,
    format_number,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    rint,
    shiftright,
    signum,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    substring,
    transform,
    try_divide,
    when,
)

_MILLION, _BILLION = 1e6, 1e9


def _as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite. Never returns null and supports predicate pushdown."""
    column = _as_column(value)
    return column.isNotNull() & (column > -math.inf) & (column < math.inf)


def is_positive(value: Column | str) -> Column:
    """Return true for finite values greater than zero."""
    return is_finite(value) & (_as_column(value) > 0)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), _as_column(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(operator.add, terms)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition: the low 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id() % (1 << 33)


def to_fixed_point(value: Column | str, decimals: int) -> Column:
    """Scale by ``10**decimals`` and round to a whole number. Much cheaper than ``round`` as a sort key."""
    return rint(_as_column(value) * 10.0**decimals)


def round_significant(value: Column, digits: int) -> Column:
    """Round to ``digits`` significant digits so comparisons ignore floating-point summation error."""
    return format_string(f"%.{digits - 1}e", value).try_cast("double")


def correlation(a: Column | str, b: Column | str) -> Column:
    """Compute Pearson correlation as an aggregate. Returns null for a constant column, where ``corr`` raises."""
    return try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))


def zero_if_constant(
    agg_func: Callable[[Column], Column], value: Column | str
) -> Column:
    """Apply an aggregate such as variance, forcing 0 for constant input despite partition-merge rounding error."""
    column = _as_column(value)
    return agg_func(column) * (F.min(column) < F.max(column)).cast("double")


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def transform_with_sum(
    values: Column, terms: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(value, sum of terms)`` to each element of an array.

    The sum is computed once. As a separate column, it could be inlined and recomputed for every element.
    """
    return aggregate(
        terms,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(values, lambda value: func(value, total)),
    )


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def array_stddev(values: Column) -> Column:
    """Return the population standard deviation of a small array: exactly 0 if constant, null if empty."""
    squared_diffs = transform_with_sum(
        values, values, lambda value, total: F.pow(value - total / size(values), 2)
    )
    return when(array_min(values) == array_max(values), 0.0).otherwise(
        sqrt(array_mean(squared_diffs))
    )


def array_median(values: Column) -> Column:
    """Return the median of an array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    count = size(values)
    return (
        get(sorted_values, shiftright(count - 1, 1)) / 2
        + get(sorted_values, shiftright(count, 1)) / 2
    )


def _format_large_six_decimals(value: Column) -> Column:
    """Format the integer and fractional parts separately, since from 1e9 up a double can't hold the rounded value."""
    fraction = value % 1
    carry = signum(fraction) * (F.abs(fraction) > 1 - 0.5 / _MILLION).cast("int")
    integer_part = (value - fraction + carry).cast("bigint")
    return concat(
        integer_part.cast("string"), substring(format_number(fraction, 6), -7, 7)
    )


def six_decimals(value: Column | str) -> Column:
    """Format a double within bigint range like C's ``%f``, rounding its exact binary value half to even.

    Spark's formatter rounds half up, printing 0.0078125 as 0.007813. When scaling by 1e6 produces
    a false tie, the multiplication's rounding error determines the direction. That error is exact
    because the value is split into high and low parts that each have few enough significant bits.
    """
    column = _as_column(value)
    scaled = column * _MILLION
    high_part = column.cast("float").cast("double")
    error = (high_part * _MILLION - scaled) + (column - high_part) * _MILLION
    tie_breaker = when(F.abs(scaled - rint(scaled)) == 0.5, signum(error) / 4)
    # Casting a decimal to string avoids parsing a format string for every value.
    abs_decimal = F.abs(rint(coalesce(scaled + tie_breaker, scaled))).cast(
        "bigint"
    ) * lit(Decimal("0.000001"))
    formatted = concat(when(column < 0, "-").otherwise(""), abs_decimal.cast("string"))
    return (
        when((column == 0) | (F.abs(column) >= 2.0**63), format_string("%f", column))
        .when(F.abs(column) >= _BILLION, _format_large_six_decimals(column))
        .otherwise(formatted)
    )
