"""Transaction-level column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
)

from tillhouse.schemas import DOCUMENT

# Prefix shared by all store codes.
STORE_PREFIX = "1200"

# The widest decimal that Spark stores as a long; a single row cannot hold enough items to overflow it.
_AMOUNT_TYPE = "decimal(18,2)"


def unit_count(items: Column) -> Column:
    """Count the items, including null elements. Return 0 for a null array."""
    return coalesce(array_size(items), lit(0))


def basket_amount(items: Column) -> Column:
    """Sum the non-null item prices. Return 0 if there are none."""
    zero = lit(0).cast(_AMOUNT_TYPE)
    total = aggregate(
        items["price"],
        zero,
        lambda acc, price: coalesce((acc + price).cast(_AMOUNT_TYPE), acc),
    )
    return coalesce(total, zero)


def store_code(items: Column) -> Column:
    """Concatenate the store prefix and the item count, e.g. 12003 or 120012."""
    return concat(lit(STORE_PREFIX), array_size(items).cast("string")).cast("bigint")


def document_digest() -> Column:
    """Hash the row's document with SHA-256, so that documents can be compared without shuffling them."""
    return unhex(sha2(to_json(struct(*DOCUMENT.names)), 256))
