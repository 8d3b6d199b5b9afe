"""Refresh the core marts from a shared, deduplicated input.

Run separately, each report shuffles all staged data by transaction id to resolve replays and corrections.
This module deduplicates once and buckets the result by id, so the reports skip that first shuffle without
any change to their code.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct

from tillhouse.marts import customers, products, revenue
from tillhouse.operators.latest import latest_per_key
from tillhouse.schemas import CUSTOMER_ATTRIBUTES
from tillhouse.session import run_concurrently
from tillhouse.storage.outputs import save
from tillhouse.storage.scratch import bucketed


def refresh_marts(staged: DataFrame, catalog: DataFrame, out: str | None) -> DataFrame:
    """Overwrite each report's table under `out` and return the `row_count` of each `mart`."""
    reports = {
        "daily_store_revenue": revenue.daily_store_revenue,
        "revenue_rollup": revenue.revenue_rollup,
        "store_revenue_trend": revenue.store_revenue_trend,
        "top_products_by_month": partial(
            products.top_products_by_month, catalog=catalog
        ),
        "brand_color_revenue": partial(products.brand_color_revenue, catalog=catalog),
        "customer_value": customers.customer_value,
        "cohort_retention": customers.cohort_retention,
    }
    # These reports don't use superseded records or any customer attribute other than the id.
    null_attributes = (
        lit(None).cast("string").alias(name) for name in CUSTOMER_ATTRIBUTES
    )
    transactions = staged.filter(col("id").isNotNull()).withColumn(
        "customer", struct("customer.id", *null_attributes)
    )
    with bucketed(
        latest_per_key(transactions, ["id"], "arrival_no"), "id"
    ) as deduplicated:

        def refresh_mart(name: str) -> DataFrame:
            table = save(reports[name](deduplicated), out, name)
            return table.agg(lit(name).alias("mart"), count("*").alias("row_count"))

        row_counts = run_concurrently(
            staged.sparkSession, *(partial(refresh_mart, name) for name in reports)
        )
    return reduce(DataFrame.union, row_counts)
