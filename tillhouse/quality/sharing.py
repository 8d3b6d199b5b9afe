"""Masked and sampled datasets for analysts and developers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillhouse.functions.cards import (
    card_token,
    normalize_card_number,
    is_valid_card,
    mask_card,
)

_SAMPLE_BUCKETS = 1_000_000


def mask_customers(dimension_df: DataFrame, secret: str) -> DataFrame:
    """Mask, validate and tokenize each customer's distinct cards, dropping names and contact details.

    The card token can be used as a join key.
    """
    card = col("card")
    cards_df = dimension_df.select(
        "customer_id", normalize_card_number(col("card_number")).alias("card")
    )
    return (
        cards_df.filter(col("customer_id").isNotNull())
        .distinct()
        .select(
            "customer_id",
            mask_card(card).alias("card_masked"),
            is_valid_card(card).alias("card_valid"),
            card_token(dimension_df.sparkSession, card, secret).alias("card_token"),
        )
    )


def sample_customers(
    staged_df: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a fraction of customers, sampled deterministically by hashing the customer id and seed."""
    customer_id = col("customer.id")
    bucket = pmod(xxhash64(lit(seed), customer_id), _SAMPLE_BUCKETS)
    return staged_df.filter(
        customer_id.isNotNull() & (bucket < fraction * _SAMPLE_BUCKETS)
    )
