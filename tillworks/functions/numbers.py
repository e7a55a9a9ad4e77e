"""Numeric conversions that return null for invalid values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

LONG_RANGE = 2.0**63


def parse_decimal(text: Column) -> Column:
    """Parse text such as ``-4.5`` or ``1e2`` as a double; null for ``$4.99`` or ``4,50``."""
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse text such as ``12`` or ``12.0`` as a long; null for ``12.5``."""
    return F.coalesce(
        text.try_cast("long"), F.regexp_replace(text, r"\.0*\z", "").try_cast("long")
    )


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN last and propagates it through averages."""
    return F.nanvl(number, F.lit(None).cast("double"))


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def truncate(number: Column) -> Column:
    """Truncate to a long; null if the value is non-finite or out of range."""
    return F.when(
        (number >= -LONG_RANGE) & (number < LONG_RANGE), number.try_cast("long")
    )


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0))
