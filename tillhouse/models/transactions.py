"""The transaction-item fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    when,
    zeroifnull,
)

from tillhouse.functions.baskets import basket_amount
from tillhouse.models.layout import ONE_LOAD, RunLayout
from tillhouse.operators.running import count_before, group_sum, with_running_aggregates
from tillhouse.operators.skew import hot_key_condition
from tillhouse.schemas import MONEY

# Select expressions for a line item, given a staged row and one `item` at position `item_id`; shared with the views.
LINE_SQL = (
    "id AS transaction_id",
    "customer.id AS customer_id",
    "store_id",
    "date AS transaction_date",
    "item_id",
    "item.product_id AS product_id",
    "item.price AS item_price",
)
LINE_COLUMNS = (
    "transaction_id",
    "customer_id",
    "store_id",
    "transaction_date",
    "product_id",
    "item_price",
)
FACT_COLUMNS = ("transaction_item_id", *LINE_COLUMNS, "total_price")


def flattened_items(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode `items` into line items, with the 0-based position as `item_id`. Rows without items are dropped."""
    items = staged.select("*", posexplode("items").alias("item_id", "item"))
    return items.selectExpr(*keep, *LINE_SQL)


def transactions_fact(staged: DataFrame, layout: RunLayout = ONE_LOAD) -> DataFrame:
    """Build the fact table: one row per line item, with a line key and the transaction total.

    Rows are not deduplicated: within a run, all rows with the same id form one transaction, as do all
    rows with a null id. Lines are numbered from 1 by item position, then by document order. This takes
    one shuffle, unless a repeated or null id is a hot key and has to be numbered in slices.
    """
    keys = [*layout.run, "transaction_id"]
    items = flattened_items(staged, layout.columns)
    # Exploding one narrow item field is enough to count lines for hot key detection.
    skew_probe = staged.select(
        *layout.run, col("id").alias("transaction_id"), explode("items.price")
    )
    lines = with_running_aggregates(
        items,
        keys,
        ["item_id", *layout.order],
        {"lines_before": count_before(), "total_price": group_sum(col("item_price"))},
        hot_key_condition(skew_probe, keys),
        has_copies=True,
    )
    keyed = lines.withColumn(
        "transaction_item_id", _line_key(zeroifnull("lines_before"))
    )
    return keyed.select(*layout.run, *FACT_COLUMNS)


def document_lines(
    documents: DataFrame, keep: Sequence[str] = (), *, keep_empty: bool = False
) -> DataFrame:
    """Build fact rows treating each document as a separate transaction, which avoids a shuffle.

    With `keep_empty`, a document without items yields one row with a null `transaction_item_id`.
    """
    has_price = exists(col("items.price"), lambda price: price.isNotNull())
    with_totals = documents.withColumn(
        "total_price", when(has_price, basket_amount(col("items"))).cast(MONEY)
    )
    explode_fn = posexplode_outer if keep_empty else posexplode
    lines = with_totals.select(
        "*", explode_fn("items").alias("item_id", "item")
    ).selectExpr(*LINE_SQL, "total_price", *keep)
    return lines.withColumn("transaction_item_id", _line_key(col("item_id"))).select(
        *FACT_COLUMNS, *keep
    )


def _line_key(line_index: Column) -> Column:
    return concat("transaction_id", lit("-"), (line_index + 1).cast("string"))
