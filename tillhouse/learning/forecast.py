"""Daily revenue forecasts per store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    median,
    sequence,
    try_divide,
)

from tillhouse.functions.money import as_money
from tillhouse.marts.revenue import revenue_by_store_day
from tillhouse.storage.scratch import materialize

_MIN_TRADING_DAYS = 60
_LEVEL_DAYS = 56
_SEASONALITY_DAYS = 364


def forecast_store_revenue(
    staged: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return the daily `forecast`, `actual` and constant `baseline` from `start` for stores with enough history.

    The forecast is the store's recent level times the chain-wide weekday seasonality, both estimated from
    sales before `start`. Both use medians to be robust to outliers such as price errors and holiday peaks.
    """
    revenue = materialize(revenue_by_store_day(staged))
    age_days = datediff(lit(start), "sale_date")
    weekday = F.weekday("sale_date")
    seasonality = lit(
        _weekday_factors(revenue.filter(age_days.between(1, _SEASONALITY_DAYS)))
    )[weekday]

    stores = (
        revenue.filter(age_days > 0)
        .groupBy("store_id")
        .count()
        .filter(col("count") >= _MIN_TRADING_DAYS)
    )
    date_range = sequence(
        date_sub(lit(start), _LEVEL_DAYS), date_add(lit(start), horizon_days - 1)
    )
    date_spine = (
        stores.select("store_id", explode(date_range).alias("sale_date"))
        .join(revenue, ["store_id", "sale_date"], "left")
        .withColumn("actual", as_money("revenue"))
    )
    actual = col("actual").cast("double")
    recent = date_spine.filter(age_days > 0).groupBy("store_id")
    levels = recent.agg(
        avg(actual).alias("baseline"),
        median(try_divide(actual, seasonality)).alias("level"),
    )
    forecast = greatest(col("level") * seasonality, lit(0.0))
    horizon = date_spine.filter(age_days <= 0).join(levels, "store_id")
    return horizon.select(
        "store_id", "sale_date", "actual", "baseline", forecast.alias("forecast")
    )


def _weekday_factors(revenue: DataFrame) -> list[float]:
    """Return the chain-wide median revenue per weekday, Monday first, normalised to a mean of 1."""
    daily_totals = revenue.groupBy("sale_date").agg(F.sum("revenue").alias("revenue"))
    medians = dict(
        daily_totals.groupBy(F.weekday("sale_date")).agg(median("revenue")).collect()
    )
    clipped_medians = [max(medians.get(weekday, 0.0), 0.0) for weekday in range(7)]
    return [
        7 * value / sum(clipped_medians) if any(clipped_medians) else 1.0
        for value in clipped_medians
    ]
