"""Deduplicated sales: staged transactions after replays and corrections are resolved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    posexplode,
    sort_array,
    trunc,
)

from tillhouse.functions.baskets import basket_amount, unit_count
from tillhouse.functions.dates import real_day
from tillhouse.operators.latest import latest_per_key


def deliveries(staged: DataFrame) -> DataFrame:
    """Return every staged row with the derived reporting columns; `sale_date` is null if the date is invalid.

    The columns are derived before any shuffle, and unused ones are pruned, so a report that only needs amounts
    never shuffles the item arrays.
    """
    items = col("items")
    return staged.select(
        col("id").alias("transaction_id"),
        "arrival_no",
        "batch_date",
        real_day(col("date")).alias("sale_date"),
        "store_id",
        col("customer.id").alias("customer_id"),
        "customer.address",
        "customer.card_number",
        basket_amount(items).alias("amount"),
        unit_count(items["price"]).alias("units"),
        items["product_id"].alias("product_ids"),
        items,
    )


def latest_sales(staged: DataFrame) -> DataFrame:
    """Return the latest record for each non-null transaction id."""
    return latest_per_key(
        deliveries(staged.filter(col("id").isNotNull())),
        ["transaction_id"],
        "arrival_no",
    )


def dated_sales(staged: DataFrame) -> DataFrame:
    """Return the deduplicated sales that have a valid date, with `sale_month` added."""
    sales = latest_sales(staged).filter(col("sale_date").isNotNull())
    return sales.withColumn("sale_month", trunc("sale_date", "month"))


def customer_sales(staged: DataFrame) -> DataFrame:
    """Return the `dated_sales` rows that have a non-null customer id."""
    return dated_sales(staged).filter(col("customer_id").isNotNull())


def sold_items(sales: DataFrame) -> DataFrame:
    """Explode `items` into one row per item, with its 1-based `position`, `product_id` and `price`."""
    exploded = sales.select("*", posexplode("items").alias("index", "item"))
    return exploded.select(
        *sales.drop("items").columns, (col("index") + 1).alias("position"), "item.*"
    )


def weighted_itemsets(staged: DataFrame) -> DataFrame:
    """Return each distinct non-empty product set as sorted `items`, with its count of deduplicated sales as `weight`."""
    items = sort_array(array_distinct(array_compact("product_ids")))
    itemsets = (
        latest_sales(staged)
        .groupBy(items.alias("items"))
        .agg(count("*").alias("weight"))
    )
    return itemsets.filter(array_size("items") > 0)
