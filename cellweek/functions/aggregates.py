"""Deterministic aggregates and ratios with explicit tie-breaking and empty-input handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    min_by,
    mode,
    negative,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from cellweek.functions.text import as_column


def most_frequent(value: Column | str) -> Column:
    """Return the most frequent non-null value, breaking ties by the smallest value."""
    return mode(value, deterministic=True)


def max_by_weight(value: Column | str, weight: Column | str) -> Column:
    """Return the non-null value with the largest pre-aggregated weight, breaking ties by the smallest value."""
    value = as_column(value)
    sort_key = struct(negative(weight).alias("lightness"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def first_by(value: Column | str, order_by: Column | str = "row_id") -> Column:
    """Return the first non-null value by ``order_by``. Unlike ``first``, this is independent of partitioning."""
    value = as_column(value)
    return min_by(value, when(value.isNotNull(), as_column(order_by)))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum over the rows that match the condition, returning 0 instead of null if there are none."""
    value = as_column(value)
    return zeroifnull(F.sum(value if condition is None else when(condition, value)))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio, or 0 if the denominator is 0 or either input is null."""
    return zeroifnull(try_divide(numerator, denominator))


def rounded_percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return one count as a percentage of another, rounded half up to two decimals without floating-point error."""
    numerator, denominator = (
        as_column(count).cast("decimal(19, 0)") for count in (numerator, denominator)
    )
    return F.round(try_divide(numerator * 100, denominator), 2).cast("double")
