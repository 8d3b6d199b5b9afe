"""Basket pricing in CAD, from the catalogue's INR prices and the exchange rate on the sale date."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    col,
    collect_list,
    count,
    date_add,
    exists,
    explode,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.baskets import store_code, unit_count
from tillhouse.functions.dates import real_day
from tillhouse.functions.products import convert_price
from tillhouse.operators.latest import earliest_per_key
from tillhouse.operators.skew import fits_broadcast, lookup_join


def convert_currency(
    baskets: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one row per basket item with its `price_cad`, or the first `problem` that prevents conversion.

    `prices` comes from `list_prices` and `rates` from `materialize_daily_rates`. A missing rate does not
    fall back to another date's rate.
    """
    failure_reason = (
        when(col("rate_date").isNull(), "date")
        .when(col("rate").isNull(), "rate")
        .when(col("listed").isNull(), "product")
        .when(col("price_inr").isNull(), "price")
        .when(col("price_cad").isNull(), "overflow")
    )
    items = _explode_and_price_items(baskets, prices, rates).filter(
        col("position").isNotNull()
    )
    return items.select(
        "basket_no",
        "position",
        "product_id",
        "rate_date",
        "price_inr",
        "rate",
        "price_cad",
        failure_reason.alias("problem"),
    )


def baskets_per_day(baskets: DataFrame) -> DataFrame:
    """Count the `baskets` for each valid sale date, returned as `rate_date`."""
    raw_date_counts = baskets.groupBy("date").agg(count("*").alias("baskets"))
    return raw_date_counts.select(
        real_day(col("date")).alias("rate_date"), "baskets"
    ).dropna()


def days_without_rate(baskets: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the sale dates that have no exchange rate, with the number of baskets affected."""
    return baskets_per_day(baskets).join(rates, "rate_date", "left_anti")


def price_baskets(baskets: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Add a `status` to every basket and, if it is 'priced', the ordered `items` and the `store_id`.

    Otherwise the status is the first failed check among 'empty', 'date', 'rate' and 'product' (an item
    is null, missing from the catalogue or has no valid price).

    A small enough price list is broadcast, which avoids shuffling or exploding the baskets.
    """
    priced = (_price_with_map_lookup if fits_broadcast(prices) else _price_with_join)(
        baskets, prices, rates
    )
    status = (
        when(unit_count(col("product_ids")) == 0, "empty")
        .when(col("rate_date").isNull(), "date")
        .when(col("rate").isNull(), "rate")
        .when(exists("price", lambda price: price.isNull()), "product")
        .otherwise("priced")
    )
    is_priced = col("status") == "priced"
    return priced.withColumn("status", status).select(
        *baskets.columns,
        "status",
        when(is_priced, store_code(col("product_ids"))).alias("store_id"),
        when(
            is_priced, arrays_zip(col("product_ids").alias("product_id"), "price")
        ).alias("items"),
    )


def price_at_last_rate(
    baskets: DataFrame, prices: DataFrame, rates: DataFrame, max_age_days: int
) -> DataFrame:
    """Apply `price_baskets` to only the baskets with a valid date but no rate, forward-filling the last known rate.

    `age_days` is that rate's age. It is null, and the basket stays unpriced, if it would exceed `max_age_days`.
    """
    expanded = rates.withColumn(
        "age_days", explode(sequence(lit(0), lit(max_age_days)))
    )
    filled = earliest_per_key(
        expanded.withColumn("rate_date", date_add("rate_date", "age_days")),
        ["rate_date"],
        "age_days",
    )
    dated_baskets = baskets.withColumn("rate_date", real_day(col("date"))).filter(
        col("rate_date").isNotNull()
    )
    baskets_without_rate = lookup_join(
        dated_baskets, filled.drop("rate"), ["rate_date"]
    ).filter(~col("age_days").eqNullSafe(0))
    return price_baskets(
        baskets_without_rate.drop("rate_date"), prices, filled.drop("age_days")
    )


def _price_with_map_lookup(
    baskets: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Look up prices in a hash table built as an array of small maps, because Spark map lookups are linear scans."""
    listings = prices.select(
        xxhash64("product_id"), "product_id", "price_inr"
    ).toArrow()
    buckets = [[] for _ in range(len(listings) + 1)]
    for key_hash, *listing in zip(*listings.to_pydict().values()):
        buckets[key_hash % len(buckets)].append(tuple(listing))
    hash_table = pa.table(
        {"buckets": pa.array([buckets], pa.list_(pa.map_(*listings.schema.types[1:])))}
    )

    def lookup_price(product_id: Column) -> Column:
        bucket = col("_price_list")[
            pmod(xxhash64(product_id), lit(len(buckets))).cast("int")
        ]
        return convert_price(bucket[product_id], col("rate"))

    enriched = _with_rate(baskets, rates).withColumn(
        "_price_list", baskets.sparkSession.createDataFrame(hash_table).scalar()
    )
    return enriched.withColumn("price", transform("product_ids", lookup_price)).drop(
        "_price_list"
    )


def _price_with_join(
    baskets: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Explode, price and regroup each basket, keeping the basket-level columns on its first item only."""
    basket_struct = when(
        zeroifnull("position") <= 1, struct(*baskets.columns, "rate_date", "rate")
    )
    return (
        _explode_and_price_items(baskets, prices, rates)
        .select(
            "basket_no",
            basket_struct.alias("basket"),
            struct("position", "price_cad").alias("line"),
        )
        .groupBy("basket_no")
        .agg(
            any_value("basket", True).alias("basket"),
            sort_array(collect_list("line")).alias("lines"),
        )
        .select("basket.*", col("lines.price_cad").alias("price"))
    )


def _with_rate(baskets: DataFrame, rates: DataFrame) -> DataFrame:
    return lookup_join(
        baskets.withColumn("rate_date", real_day(col("date"))), rates, ["rate_date"]
    )


def _explode_and_price_items(
    baskets: DataFrame, prices: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return one row per item with its price; an empty basket yields one row with a null `position`."""
    items = _with_rate(baskets, rates).select(
        "*", posexplode_outer("product_ids").alias("index", "product_id")
    )
    return lookup_join(
        items, prices.withColumn("listed", lit(True)), ["product_id"]
    ).withColumns(
        {
            "position": col("index") + 1,
            "price_cad": convert_price(col("price_inr"), col("rate")),
        }
    )
