"""Cleaning of the product catalog's raw string columns, and currency conversion of prices."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, lower, nullif, when

from tillhouse.schemas import PRICE

# The catalog's placeholder for a missing color.
NO_COLOR = "NA"


def list_price(price_text: Column) -> Column:
    """Parse a price with up to eight integer digits and two decimals, ignoring surrounding spaces; null if invalid."""
    return when(
        price_text.rlike(r"^ *[0-9]{1,8}(\.[0-9]{1,2})? *\z"), price_text
    ).try_cast(PRICE)


def convert_price(price: Column, rate: Column) -> Column:
    """Multiply the price by the rate and round the exact result half-up to cents. Return null on overflow."""
    return (price * rate).try_cast(PRICE)


def normalize_color(color: Column) -> Column:
    """Strip surrounding quotes for the product tables, preserving spaces and case. Null or empty becomes `NO_COLOR`."""
    return coalesce(nullif(btrim(color, lit('"')), lit("")), lit(NO_COLOR))


def color_key(color: Column) -> Column:
    """Return the color grouping key for reports: lowercased, with surrounding quotes and spaces stripped."""
    return lower(normalize_color(btrim(color, lit('" '))))
