"""Gap-free calendars."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, greatest, lit, sequence


def date_spine(df: DataFrame, date_col: str, end_date: date | None = None) -> DataFrame:
    """Return one row per calendar day from the minimum of `date_col` to its maximum, or to `end_date` if later."""
    date_range = sequence(
        coalesce(F.min(date_col), lit(end_date)),
        greatest(F.max(date_col), lit(end_date)),
    )
    return df.agg(date_range.alias("days")).select(explode("days").alias(date_col))
