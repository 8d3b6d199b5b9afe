"""Normalization, validation, masking and tokenization of payment card numbers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    length,
    lit,
    lpad,
    nullif,
    replace,
    right,
    sha2,
    translate,
    unhex,
    when,
)

# Block size of SHA-256 and the inner and outer pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def normalize_card_number(card_number: Column) -> Column:
    """Remove spaces from the card number. Return null if the result is empty."""
    return nullif(replace(card_number, lit(" ")), lit(""))


def is_valid_card(card: Column) -> Column:
    """Check that a normalized card number has 12 to 19 digits and passes the Luhn check. Never returns null."""
    return coalesce(
        card.rlike(r"^[0-9]{12,19}\z") & call_function("luhn_check", card), lit(False)
    )


def mask_card(card: Column) -> Column:
    """Mask all but the last four characters with asterisks. Values of four characters or fewer are fully masked."""
    visible_suffix = when(length(card) > 4, right(card, lit(4))).otherwise("")
    return lpad(visible_suffix, length(card), "*")


def card_token(spark: SparkSession, card: Column, secret: str) -> Column:
    """Tokenize the card with HMAC-SHA-256, encoded as letters so that no substring resembles a card number.

    The key is passed in a DataFrame because a literal would leak into query plans and the event log.
    """
    if not secret:
        raise ValueError("card tokens need a secret")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key_df = spark.createDataFrame(
            pa.table({"key": [bytes(byte ^ pad for byte in key)]})
        )
        return sha2(concat(padded_key_df.scalar(), message), 256)

    digest = hash_with_key(
        _OUTER_PAD, unhex(hash_with_key(_INNER_PAD, card.cast("binary")))
    )
    return translate(digest, "0123456789", "ghijklmnop")
