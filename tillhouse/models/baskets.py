"""Transform point-of-sale baskets into transaction documents for the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, nullif, struct

from tillhouse.functions.addresses import derive_email, street_address


def build_feed_documents(baskets: DataFrame, *extra_columns: str) -> DataFrame:
    """Build feed documents from priced baskets with a `customer_id`, deriving emails and cleaning addresses."""
    customer = struct(
        col("customer_id").alias("id"),
        "name",
        derive_email(col("name")).alias("email"),
        street_address(col("address")).alias("address"),
        "phone",
        "card_number",
    )
    return baskets.select(
        "id", "date", "store_id", "items", customer.alias("customer"), *extra_columns
    )


def clean_addresses(baskets: DataFrame) -> DataFrame:
    """Return baskets with a Quebec street address, normalizing the address to a single line."""
    cleaned = baskets.select(
        "basket_no", "id", street_address(col("address")).alias("address")
    )
    return cleaned.filter(col("address").isNotNull())


def email_usage(baskets: DataFrame) -> DataFrame:
    """Count baskets, name spellings and cards per derived email, and flag emails shared by multiple cards."""
    card = nullif("card_number", lit("")).alias("card")
    name_card_counts = (
        baskets.filter(col("name").isNotNull()).groupBy("name", card).count()
    )
    email_stats = name_card_counts.groupBy(
        derive_email(col("name")).alias("email")
    ).agg(
        F.sum("count").alias("baskets"),
        count_distinct("name").alias("spellings"),
        count_distinct("card").alias("cards"),
    )
    return email_stats.withColumn("shared", col("cards") > 1)
