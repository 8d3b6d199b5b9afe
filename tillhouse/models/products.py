"""The product dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from tillhouse.functions.products import list_price, normalize_color
from tillhouse.operators.latest import latest_per_key


def latest_listings(catalog: DataFrame) -> DataFrame:
    """Return the latest raw catalogue row for each non-null product id."""
    return latest_per_key(
        catalog.filter(col("product_id").isNotNull()), ["product_id"], "row_no"
    )


def list_prices(catalog: DataFrame) -> DataFrame:
    """Return each `product_id` with its current `price_inr`, which is null if the catalogue value cannot be parsed."""
    prices = catalog.select(
        "row_no", "product_id", list_price(col("price_inr")).alias("price_inr")
    )
    return latest_listings(prices).drop("row_no")


def product_dim(catalog: DataFrame) -> DataFrame:
    """Return one typed row per non-empty product id, with its latest attributes and catalogue row count."""
    attributes = struct(
        "product_name",
        "brand",
        "category",
        list_price(col("price_inr")).alias("price_inr"),
        normalize_color(col("primary_color")).alias("primary_color"),
    )
    return (
        catalog.filter(col("product_id") != "")
        .groupBy("product_id")
        .agg(
            max_by(attributes, "row_no").alias("details"), count("*").alias("listings")
        )
        .select("product_id", "details.*", "listings")
    )
