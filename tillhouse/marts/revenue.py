"""Revenue by day, store, area and currency.

Sales are aggregated before any window function, so each window partition has at most one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode_outer,
    grouping_id,
    lead,
    lit,
    min_by,
    month,
    posexplode,
    sequence,
    trunc,
    try_element_at,
    when,
    year,
)

from tillhouse.functions.addresses import postal_code
from tillhouse.functions.money import as_money, safe_ratio, total
from tillhouse.functions.products import convert_price
from tillhouse.models.customers import latest_customers
from tillhouse.models.products import list_prices
from tillhouse.models.sales import dated_sales, sold_items, latest_sales
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import RATE
from tillhouse.sources.rates import materialize_daily_rates, parse_euro_quotes


def daily_store_revenue(staged: DataFrame, *more_figures: Column) -> DataFrame:
    """Aggregate sales by day and store. Late-arriving rows count towards their sale date."""
    per_store_day = dated_sales(staged).groupBy("sale_date", "store_id")
    return per_store_day.agg(
        count("*").alias("transactions"),
        F.sum("units").alias("units"),
        count_distinct("customer_id").alias("customers"),
        total("amount").alias("revenue"),
        as_money(F.max("amount")).alias("largest_amount"),
        *more_figures,
    )


def revenue_rollup(staged: DataFrame) -> DataFrame:
    """Roll up transactions, exact distinct customers and revenue to the 'store', 'month', 'year' and 'total' levels."""
    period_columns = [
        year("sale_date").alias("sale_year"),
        month("sale_date").alias("sale_month"),
    ]
    per_customer = dated_sales(staged).groupBy(
        *period_columns, "store_id", "customer_id"
    )
    levels = lit(["store", "month", "year", "total"])
    return (
        per_customer.agg(
            count("*").alias("transactions"), F.sum("amount").alias("amount")
        )
        .rollup("sale_year", "sale_month", "store_id")
        .agg(
            levels[bit_count(grouping_id())].alias("level"),
            F.sum("transactions").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            total("amount").alias("revenue"),
        )
        .select(
            "level",
            "sale_year",
            "sale_month",
            "store_id",
            "transactions",
            "customers",
            "revenue",
        )
    )


def revenue_by_store_day(staged: DataFrame) -> DataFrame:
    """Return `revenue` per store and day, excluding null store ids and days without transactions."""
    sales = dated_sales(staged).filter(col("store_id").isNotNull())
    return sales.groupBy("store_id", "sale_date").agg(total("amount").alias("revenue"))


def store_revenue_trend(staged: DataFrame) -> DataFrame:
    """Return rolling 7-day, previous 7-day and month-to-date revenue for each day from a store's first to last sale."""
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    gap_end_date = coalesce(
        date_sub(lead("sale_date").over(store_window), 1), "sale_date"
    )
    gap_filled = (
        revenue_by_store_day(staged)
        .withColumn("until", gap_end_date)
        .select(
            "store_id",
            "revenue",
            posexplode(sequence("sale_date", "until")).alias("idle_days", "sale_date"),
        )
        .select(
            "store_id",
            "sale_date",
            as_money(when(col("idle_days") == 0, col("revenue"))).alias("revenue"),
        )
    )
    windows = {
        "revenue_7d": store_window.rowsBetween(-6, 0),
        "previous_7d": store_window.rowsBetween(-13, -7),
        "month_to_date": Window.partitionBy(
            "store_id", trunc("sale_date", "month")
        ).orderBy("sale_date"),
    }
    trend = gap_filled.withColumns(
        {
            name: as_money(F.sum("revenue").over(window))
            for name, window in windows.items()
        }
    )
    return trend.withColumn("growth", safe_ratio(col("revenue_7d"), col("previous_7d")))


def revenue_by_postal_area(staged: DataFrame) -> DataFrame:
    """Aggregate sales by the three-character postal code prefix of each customer's latest address, or 'unknown'."""
    per_customer = latest_sales(staged).groupBy("customer_id")
    totals = per_customer.agg(
        count("*").alias("transactions"), F.sum("amount").alias("amount")
    )
    postal_area = postal_code(col("address")).substr(1, 3)
    customer_areas = latest_customers(staged, "address").select(
        "customer_id", postal_area.alias("postal_area")
    )
    return (
        totals.join(customer_areas, "customer_id", "left")
        .fillna("unknown", ["postal_area"])
        .groupBy("postal_area")
        .agg(
            count("customer_id").alias("customers"),
            F.sum("transactions").alias("transactions"),
            total("amount").alias("revenue"),
        )
    )


def revenue_by_currency(staged: DataFrame, rate_documents: DataFrame) -> DataFrame:
    """Return monthly revenue in each quoted currency at daily rates, excluding days with no quote for that currency."""
    per_day = dated_sales(staged).groupBy(col("sale_date").alias("rate_date"))
    daily_sales = per_day.agg(
        count("*").alias("transactions"), F.sum("amount").alias("amount")
    )
    quotes = parse_euro_quotes(rate_documents).select(
        "rate_date",
        try_element_at("quotes", lit("cad")).alias("dollar"),
        explode_outer("quotes").alias("currency", "quote"),
    )
    cad_cross_rate = col("quote").cast("double") / col("dollar").cast("double")
    return (
        daily_sales.join(quotes.dropna(), "rate_date")
        .groupBy(trunc("rate_date", "month").alias("sale_month"), "currency")
        .agg(
            F.sum("transactions").alias("transactions"),
            total("amount").alias("revenue_cad"),
            F.sum(col("amount") * cad_cross_rate).alias("revenue"),
        )
    )


def revenue_bridge(
    staged: DataFrame, catalog: DataFrame, rate_documents: DataFrame
) -> DataFrame:
    """Break monthly revenue into additive components to separate real growth from INR exchange-rate effects.

    `at_first_rate` values sales at list price and the earliest available rate, and `rate_effect` is the change
    from using daily rates instead. `markdowns` and `overcharges` reconcile that to the amount charged. `refunds`
    and sales without a list price or rate (`unexplained`) are reported separately.
    """
    price = col("price")
    rates = materialize_daily_rates(rate_documents)
    first_rate = lit(rates.agg(min_by("rate", "rate_date")).first()[0]).cast(RATE)
    line_items = sold_items(dated_sales(staged)).withColumnRenamed(
        "sale_date", "rate_date"
    )
    enriched = lookup_join(
        lookup_join(line_items, rates, ["rate_date"]),
        list_prices(catalog),
        ["product_id"],
    )
    expected_price = when(price >= 0, convert_price(col("price_inr"), col("rate")))
    constant_currency_price = when(
        expected_price.isNotNull(), convert_price(col("price_inr"), first_rate)
    )
    components = {
        "revenue": price,
        "at_first_rate": constant_currency_price,
        "rate_effect": expected_price - constant_currency_price,
        "markdowns": when(price < expected_price, price - expected_price),
        "overcharges": when(price > expected_price, price - expected_price),
        "refunds": when(price < 0, price),
        "unexplained": when((price >= 0) & expected_price.isNull(), price),
    }
    return enriched.groupBy("sale_month").agg(
        *(total(component).alias(name) for name, component in components.items())
    )
