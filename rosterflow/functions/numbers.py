"""Arithmetic expressions that behave the same with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_true(*conditions: Column) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))
