"""Refund matching. The feed records refunds as negative-price line items with no reference to the original purchase."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    signum,
    struct,
    when,
    zeroifnull,
)

from tillhouse.models.sales import deliveries, sold_items, latest_sales
from tillhouse.operators.running import max_before, sum_before, with_running_aggregates
from tillhouse.operators.skew import hot_key_condition, lookup_join
from tillhouse.storage.scratch import materialize

_MATCH_KEYS = ("customer_id", "product_id")
_ORDER_COLUMNS = ("sale_date", "arrival_no", "position")


def match_refunds(staged: DataFrame) -> DataFrame:
    """Match each refund line to the customer's latest prior, unrefunded purchase of the same product.

    The `verdict` is 'untraceable' if the refund lacks a customer, product or valid date, 'no_purchase' if no
    unrefunded purchase remains, 'above_price' if the refund exceeds the price paid, and 'covered' otherwise.

    Matching is LIFO: a refund matches the last purchase that brought the customer's unit balance to its level just
    before the refund. This needs only two running aggregates, so it scales to any number of sales per customer.
    """
    price = col("price")
    purchase = col("purchase")
    join_key = struct(*_MATCH_KEYS).alias("key")
    refund_keys = materialize(
        sold_items(deliveries(staged)).filter(price < 0).select(join_key).distinct()
    )
    line_items = (
        sold_items(latest_sales(staged))
        .filter(price != 0)
        .select(join_key, *_MATCH_KEYS, *_ORDER_COLUMNS, "transaction_id", "price")
    )
    line_items = materialize(
        lookup_join(line_items, refund_keys, ["key"], "left_semi").drop("key")
    )

    is_traceable = (
        isnotnull("customer_id") & isnotnull("product_id") & isnotnull("sale_date")
    )
    is_hot_key = hot_key_condition(line_items, _MATCH_KEYS)
    prior_balance_agg = {"held": sum_before(signum(price).cast("int"))}
    with_balance = with_running_aggregates(
        line_items.filter(is_traceable),
        _MATCH_KEYS,
        _ORDER_COLUMNS,
        prior_balance_agg,
        is_hot_key,
    )
    with_stack_depth = materialize(
        with_balance.withColumn("held", zeroifnull("held") + (price > 0).cast("int"))
    )
    last_purchase_agg = {
        "purchase": max_before(
            when(price > 0, struct(*_ORDER_COLUMNS, "transaction_id", "price"))
        )
    }
    matched = with_running_aggregates(
        with_stack_depth,
        [*_MATCH_KEYS, "held"],
        _ORDER_COLUMNS,
        last_purchase_agg,
        is_hot_key,
    )

    match_status = (
        when(~is_traceable, "untraceable")
        .when(purchase.isNull(), "no_purchase")
        .when(-price > purchase["price"], "above_price")
        .otherwise("covered")
    )
    refunds = matched.unionByName(
        line_items.filter(~is_traceable), allowMissingColumns=True
    ).filter(price < 0)
    return refunds.select(
        "transaction_id",
        "position",
        *_MATCH_KEYS,
        "sale_date",
        (-price).alias("refunded"),
        purchase["transaction_id"].alias("purchase_id"),
        purchase["price"].alias("paid"),
        datediff("sale_date", purchase["sale_date"]).alias("days_kept"),
        match_status.alias("verdict"),
    )
