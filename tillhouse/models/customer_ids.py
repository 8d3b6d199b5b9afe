"""Surrogate keys for customers who are not in the dimension yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tillhouse.operators.running import sum_before, with_sliced_running_aggregates
from tillhouse.operators.skew import salted_join


def max_customer_id(dimension: DataFrame) -> DataFrame:
    """Return one row with the maximum customer id (0 if there is none) and the next available id."""
    max_id = coalesce(F.max("customer_id"), lit(0))
    return dimension.agg(
        max_id.alias("max_customer_id"), (max_id + 1).alias("next_customer_id")
    )


def allocate_customer_ids(
    baskets: DataFrame, dimension: DataFrame, natural_key: str = "card_number"
) -> DataFrame:
    """Add `customer_id` and `origin` ('known', 'new' or 'returning') to every basket.

    Customers are matched on the string column `natural_key`; a basket with a null or empty key counts as
    a separate customer. Existing customers keep their minimum id. New customers get consecutive ids after
    the current maximum, ordered by their first `basket_no`. The ids are deterministic, so retries are safe.
    """
    key = coalesce(natural_key, lit(""))
    join_keys = ["_key", "_alone"]
    keyed = baskets.withColumns(
        {"_key": key, "_alone": when(key == "", col("basket_no")).otherwise(0)}
    )
    existing = dimension.filter(key != "").select(
        key.alias("_key"), lit(0).alias("_alone"), "customer_id"
    )
    customers = (
        keyed.select(*join_keys, "basket_no")
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            F.min("basket_no").alias("_first"), F.min("customer_id").alias("_known_id")
        )
        .filter(col("_first").isNotNull())
    )
    is_new = col("_known_id").isNull()
    numbered = with_sliced_running_aggregates(
        customers, [], ["_first"], {"_new_before": sum_before(is_new.cast("int"))}
    )
    next_id = max_customer_id(dimension).select("next_customer_id").scalar()
    origin = (
        when(~is_new, "known")
        .when(col("basket_no") == col("_first"), "new")
        .otherwise("returning")
    )
    return salted_join(keyed, numbered, join_keys).select(
        *baskets.columns,
        coalesce("_known_id", next_id + zeroifnull("_new_before")).alias("customer_id"),
        origin.alias("origin"),
    )
