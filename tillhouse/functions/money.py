"""Monetary totals and ratios shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when, zeroifnull

from tillhouse.schemas import MONEY


def as_money(value: Column | str) -> Column:
    """Cast the value to the `MONEY` type used in reports, replacing null with 0."""
    return zeroifnull(value).cast(MONEY)


def total(value: Column | str) -> Column:
    """Sum the column as `MONEY`. Return 0 if there are no non-null values."""
    return as_money(F.sum(value))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
