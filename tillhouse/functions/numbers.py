"""Column expressions for numeric strings of arbitrary precision and magnitude."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    concat,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    try_add,
    try_subtract,
    when,
)


def significant_digits(number: Column) -> Column:
    """Return the digits of a decimal string without leading or trailing zeros, or '' for zero."""
    return btrim(regexp_replace(number, r"[eE].*|[^0-9]", ""), lit("0"))


def decimal_exponent(number: Column) -> Column:
    """Return the base-10 exponent of the number when its mantissa is normalized to `0.<significant digits>`."""
    integer_digits = length(regexp_extract(number, r"^[ +-]*+0*+([0-9]*)", 1))
    leading_zeros = length(regexp_extract(number, r"^[ +0-]*+\.(0*)", 1))
    exponent = regexp_extract(number, r"[eE]([+-]?[0-9]+)", 1)
    return try_add(
        when(exponent == "", 0).otherwise(exponent.try_cast("int")),
        integer_digits - leading_zeros,
    )


def is_integer(number: Column) -> Column:
    digit_count = length(significant_digits(number))
    return (digit_count == 0) | (digit_count <= decimal_exponent(number))


def rounded_quotient(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two positive decimal strings, rounding half-up to `scale` places. Return null if the result exceeds 16 digits.

    Both operands are first rescaled by a common power of ten, so only their ratio and their first 20 digits matter.
    Integer division avoids the double rounding that decimal division would introduce.
    """

    def rescale(number: Column, exponent: Column) -> Column:
        return concat(
            lit("0."), significant_digits(number), lit("e"), exponent
        ).try_cast("decimal(38,20)")

    exponent = (
        try_subtract(decimal_exponent(dividend), decimal_exponent(divisor)).cast("long")
        + scale
        + 1
    )
    exponent = when(exponent < -2, -2).when(exponent <= 17, exponent)
    quotient_with_guard_digit = call_function(
        "div", rescale(dividend, exponent), rescale(divisor, lit(0))
    )
    return call_function("div", quotient_with_guard_digit + 5, lit(10)) * expr(
        f"1e-{scale}BD"
    )
