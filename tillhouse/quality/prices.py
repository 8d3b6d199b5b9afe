"""Checks of sales and incoming product files against the catalog and exchange rates."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    struct,
    when,
)

from tillhouse.functions.money import safe_ratio, total
from tillhouse.functions.products import convert_price, list_price
from tillhouse.models.pricing import baskets_per_day
from tillhouse.models.products import list_prices
from tillhouse.models.sales import dated_sales, sold_items, latest_sales
from tillhouse.operators.calendar import date_spine
from tillhouse.operators.running import (
    max_before,
    with_running_aggregates,
    with_sliced_running_aggregates,
)
from tillhouse.operators.skew import hot_key_condition, lookup_join
from tillhouse.sources.rates import materialize_daily_rates
from tillhouse.storage.scratch import materialize


def unknown_products(staged_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return sold product ids missing from the catalog, including null, with the affected revenue."""
    catalog_ids_df = catalog.select("product_id").distinct()
    unmatched_df = lookup_join(
        sold_items(latest_sales(staged_df)), catalog_ids_df, ["product_id"], "left_anti"
    )
    return unmatched_df.groupBy("product_id").agg(
        count("*").alias("line_count"),
        count_distinct("transaction_id").alias("transactions"),
        total("price").alias("revenue"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )


def price_audit(
    staged_df: DataFrame,
    catalog: DataFrame,
    rate_documents_df: DataFrame,
    tolerance: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Return line items whose price differs from the converted list price by more than `tolerance`.

    Uses the sale date's exchange rate. Items whose expected price can't be computed are excluded.
    """
    rates_df = materialize_daily_rates(rate_documents_df).withColumnRenamed(
        "rate_date", "sale_date"
    )
    items_df = sold_items(
        lookup_join(dated_sales(staged_df), rates_df, ["sale_date"], "inner")
    )
    expected_price = convert_price(col("price_inr"), col("rate"))
    audit_df = lookup_join(
        items_df, list_prices(catalog), ["product_id"], "inner"
    ).select(
        "transaction_id",
        "position",
        "product_id",
        "sale_date",
        col("price").alias("item_price"),
        expected_price.alias("expected_price"),
        (col("price") - expected_price).cast("decimal(12,2)").alias("difference"),
    )
    return audit_df.filter(F.abs("difference") > tolerance)


def list_price_changes(records_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the records from `parse_product_records` that change a product's price, with the relative `change`.

    Each record is compared with the product's previous numeric price, falling back to the catalog price.
    """
    order_cols = ["file_name", "line_no"]
    new_price = col("price_inr")
    old_price = col("before.price_inr")
    incoming_df = records_df.select(
        "product_id", *order_cols, list_price(col("price_inr")).alias("price_inr")
    )
    # Catalog rows have a null file name, so they sort before all incoming records.
    prices_df = incoming_df.unionByName(list_prices(catalog), allowMissingColumns=True)
    history_df = materialize(
        prices_df.filter((col("product_id") != "") & new_price.isNotNull())
    )
    aggregates = {"before": max_before(struct(*order_cols, new_price))}
    lagged_df = with_running_aggregates(
        history_df,
        ["product_id"],
        order_cols,
        aggregates,
        hot_key_condition(history_df, ["product_id"]),
    )
    return lagged_df.filter(new_price != old_price).select(
        "product_id",
        *order_cols,
        old_price.alias("old_price"),
        new_price.alias("new_price"),
        safe_ratio(new_price - old_price, old_price).alias("change")
    )


def forward_fill_rates(
    baskets_df: DataFrame, rate_documents_df: DataFrame
) -> DataFrame:
    """Return each date in the baskets' date range with the latest rate as of that date and the rate's age in days."""
    counts_df = baskets_per_day(baskets_df)
    sale_dates_df = (
        date_spine(counts_df, "rate_date")
        .join(counts_df, "rate_date", "left")
        .fillna(0)
    )
    daily_df = sale_dates_df.join(
        materialize_daily_rates(rate_documents_df), "rate_date", "full"
    )
    same_day_rate = when(col("rate").isNotNull(), struct("rate_date", "rate"))
    effective_rate = coalesce(same_day_rate, "carried")
    filled_df = with_sliced_running_aggregates(
        daily_df, [], ["rate_date"], {"carried": max_before(same_day_rate)}
    )
    return filled_df.filter(col("baskets").isNotNull()).select(
        col("rate_date").alias("sale_date"),
        effective_rate["rate"].alias("rate"),
        effective_rate["rate_date"].alias("source_date"),
        datediff("rate_date", effective_rate["rate_date"]).alias("age_days"),
        "baskets",
    )
