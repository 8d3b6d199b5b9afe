"""Approximate metrics from mergeable, bounded-size sketches, avoiding the large shuffles that exact results need."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    trunc,
    when,
)

from tillhouse.functions.money import as_money
from tillhouse.models.sales import dated_sales, deliveries
from tillhouse.operators.calendar import date_spine
from tillhouse.storage.tables import Table

# HyperLogLog with 2^14 registers: 16 KiB at most, and a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Number of counters in the frequent-items sketch; the count error is below 0.05% of total units.
_COUNTERS = 6000
# Sketches are merged in two stages so that no single task receives one from every input partition.
_MERGE_GROUPS = 256


def merge_customer_sketches(
    staged: DataFrame, sketch_table: Table, keys: Sequence[str]
) -> None:
    """Merge a batch's customer ids into each group's stored HyperLogLog sketch without rereading earlier batches.

    `keys` must be a subset of `sale_date`, `sale_month` and `store_id`. The merge is idempotent.
    """
    sales = (
        deliveries(staged)
        .filter("customer_id IS NOT NULL")
        .withColumn("sale_month", trunc("sale_date", "month"))
    )
    sketch_agg = hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers")
    sketches = sales.filter("sale_date IS NOT NULL").groupBy(*keys).agg(sketch_agg)
    if sketch_table.exists():
        sketches = (
            sketches.unionByName(sketch_table.read())
            .groupBy(*keys)
            .agg(hll_union_agg("customers").alias("customers"))
        )
    sketch_table.replace(sketches)


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers at the 'store_month', 'store', 'month' and 'total' levels from store-month sketches."""
    levels = lit(["store_month", "store", "month", "total"])
    estimates = sketches.cube("store_id", "sale_month").agg(
        levels[grouping_id().cast("int")].alias("level"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers"),
    )
    return estimates.select("level", "store_id", "sale_month", "customers")


def estimate_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate active customers over each trailing window in `window_days`, per calendar day, from daily sketches."""
    day_offsets = explode(sequence(lit(0), lit(max(window_days) - 1)))
    unions = {
        f"active_{days}d": hll_union_agg(when(col("age") < days, col("customers")))
        for days in window_days
    }
    estimates = (
        sketches.withColumn("age", day_offsets)
        .groupBy(date_add("sale_date", "age").alias("sale_date"))
        .agg(
            *(hll_sketch_estimate(union).alias(name) for name, union in unions.items())
        )
    )
    return (
        date_spine(sketches, "sale_date").join(estimates, "sale_date", "left").fillna(0)
    )


def estimate_amount_quantiles(
    staged: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate transaction amount percentiles per month and store. Results are observed amounts, not interpolated."""
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    columns = (
        as_money(quantiles[index]).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        dated_sales(staged)
        .groupBy("sale_month", "store_id")
        .agg(count("*").alias("transactions"), *columns)
    )


def find_heavy_hitter_products(
    staged: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Find products whose estimated share of all units in the raw feed is at least `min_share`, in a single pass."""
    units = staged.select(explode("items.product_id").alias("product_id")).dropna()
    merge_groups = units.withColumn(
        "group", spark_partition_id() % _MERGE_GROUPS
    ).groupBy("group")
    partial_sketches = merge_groups.agg(
        expr(f"approx_top_k_accumulate(product_id, {_COUNTERS})").alias("summary"),
        count("*").alias("units"),
    )
    # Group by a constant so that empty input yields no rows instead of an unusable empty sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(summary, {_COUNTERS}), {_COUNTERS})"
        ).alias("top"),
        F.sum("units").alias("total_units"),
    )
    estimates = merged.select(inline("top").alias("product_id", "units"), "total_units")
    return estimates.filter(col("units") >= min_share * col("total_units"))
