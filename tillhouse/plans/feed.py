"""Publish transaction documents as UTF-8 NDJSON, with unescaped accented characters and explicit nulls."""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.models.baskets import build_feed_documents
from tillhouse.models.customer_ids import allocate_customer_ids
from tillhouse.models.pricing import price_baskets
from tillhouse.models.products import list_prices
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, DOCUMENT
from tillhouse.session import run_concurrently
from tillhouse.sources.rates import materialize_daily_rates
from tillhouse.storage.feeds import Feed
from tillhouse.storage.scratch import materialize, scratch_scope


def publish_feed(
    baskets_df: DataFrame,
    catalog: DataFrame,
    rate_documents_df: DataFrame,
    dimension_df: DataFrame,
    feed: Feed,
    on_rejected: Callable[[DataFrame], None],
) -> None:
    """Overwrite the feed with the baskets that can be priced, and pass the rest to `on_rejected` with a reason.

    Customer ids are allocated only for accepted baskets. The feed's part files are sorted by `basket_no`,
    which later determines the line item order of a basket that was submitted twice.
    """
    with scratch_scope():
        priced_df = materialize(
            price_baskets(
                baskets_df,
                list_prices(catalog),
                materialize_daily_rates(rate_documents_df),
            )
        )
        is_accepted = col("status") == "priced"
        rejected_df = priced_df.filter(~is_accepted).select(
            *baskets_df.columns, col("status").alias("reason")
        )

        def publish_accepted() -> None:
            accepted_df = allocate_customer_ids(
                priced_df.filter(is_accepted), dimension_df
            )
            feed.replace(build_feed_documents(accepted_df.orderBy("basket_no")))

        run_concurrently(
            baskets_df.sparkSession, publish_accepted, lambda: on_rejected(rejected_df)
        )


def export_batches(
    staged_df: DataFrame, feed: Feed, mode: Literal["replace", "append"] = "replace"
) -> None:
    """Export staged rows partitioned by `batch_date`, overwriting or appending to only those partitions."""
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown mode: {mode!r}")
    # Rebalance so that a small batch is written as one file and a large batch is split across tasks.
    documents_df = staged_df.select("batch_date", *DOCUMENT.names).hint(
        "rebalance", "batch_date"
    )
    feed.publish_batches(documents_df, "batch_date", replace=mode == "replace")


def flatten_documents(documents_df: DataFrame) -> DataFrame:
    """Flatten `items` into two parallel arrays and the `customer` struct into top-level columns."""
    return documents_df.select(
        *documents_df.drop("items", "customer").columns,
        col("items.product_id").alias("product_ids"),
        col("items.price").alias("prices"),
        col("customer.id").alias("customer_id"),
        *(f"customer.{field}" for field in CUSTOMER_ATTRIBUTES),
    )
