"""Parsing and formatting of the source feed's yyyyMMdd dates."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, date_format, lit, raise_error, when


def real_day(date_text: Column) -> Column:
    """Parse a yyyyMMdd string of exactly eight digits as a date. Return null for invalid input."""
    iso_date = concat_ws(
        "-", date_text.substr(1, 4), date_text.substr(5, 2), date_text.substr(7, 2)
    )
    return when(date_text.rlike(r"^(?!0000)[0-9]{8}\z"), iso_date).try_cast("date")


def date_key(date_col: Column) -> Column:
    """Format a date as the yyyyMMdd key used by transactions."""
    return date_format(date_col, "yyyyMMdd")


def reformat_date(date_text: Column) -> Column:
    """Convert yyyyMMdd to yyyy-MM-dd, the format used for exchange rate requests. An invalid date fails the job."""
    parsed_date = real_day(date_text)
    parse_error = raise_error(concat(lit("not a yyyyMMdd day: "), date_text))
    return when(date_text.isNotNull() & parsed_date.isNull(), parse_error).otherwise(
        parsed_date.cast("string")
    )
