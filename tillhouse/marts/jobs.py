"""Job entry points that build reports from a directory of input tables.

Output tables are written under `out` or, if it is omitted, to scratch storage that lasts until the application ends.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts import (
    affinity,
    customers,
    products,
    refresh,
    refunds,
    revenue,
    sketches,
)
from tillhouse.sources.inputs import (
    CUTOVER,
    read_catalog,
    read_existing_customers,
    read_rates,
    read_staged,
    split_staged_at_cutover,
)
from tillhouse.storage.outputs import output_table, save


def refresh_marts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Refresh the seven core marts from a single shuffle of the staged data and return their row counts."""
    return refresh.refresh_marts(
        read_staged(spark, data_dir), read_catalog(spark, data_dir), out
    )


def daily_store_revenue(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily sales per store, the base mart over the sales fact."""
    return save(
        revenue.daily_store_revenue(read_staged(spark, data_dir)),
        out,
        "daily_store_revenue",
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and distinct customers by store and month, with subtotals."""
    return revenue.revenue_rollup(read_staged(spark, data_dir))


def store_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue per store, with rolling 7-day and month-to-date totals."""
    return revenue.store_revenue_trend(read_staged(spark, data_dir))


def revenue_by_postal_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by the postal area of each customer's latest address."""
    return revenue.revenue_by_postal_area(read_staged(spark, data_dir))


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue in every quoted currency, using the exchange rate on each sale date."""
    return revenue.revenue_by_currency(
        read_staged(spark, data_dir), read_rates(spark, data_dir)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue into list value at a constant rate, exchange-rate effect, markdowns and refunds."""
    staged = read_staged(spark, data_dir)
    return revenue.revenue_bridge(
        staged, read_catalog(spark, data_dir), read_rates(spark, data_dir)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the customer's latest unrefunded purchase of the product, and flag unmatched refunds."""
    return refunds.match_refunds(read_staged(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five best-selling products of each category in each month."""
    return products.top_products_by_month(
        read_staged(spark, data_dir), read_catalog(spark, data_dir)
    )


def brand_color_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by brand and colour, with each colour's share of brand revenue."""
    return products.brand_color_revenue(
        read_staged(spark, data_dir), read_catalog(spark, data_dir)
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalogue product an ABC class by cumulative revenue share."""
    return products.product_abc(
        read_staged(spark, data_dir), read_catalog(spark, data_dir)
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought together, with confidence and lift."""
    return affinity.product_pairs(read_staged(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine baskets for frequent itemsets of any size."""
    return affinity.frequent_itemsets(read_staged(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph."""
    return affinity.product_rank(read_staged(spark, data_dir))


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lifetime metrics per customer: first and last purchase, spend and favourite product."""
    return customers.customer_value(read_staged(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.customer_rfm(read_staged(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention by month for each monthly cohort of first-time buyers."""
    return customers.cohort_retention(read_staged(spark, data_dir))


def new_vs_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's sales between new, returning and anonymous customers."""
    return customers.new_vs_returning(
        read_staged(spark, data_dir), read_existing_customers(spark, data_dir)
    )


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's purchases, adding days since the previous purchase and cumulative revenue."""
    return customers.repeat_purchase_gaps(read_staged(spark, data_dir))


def sales_customer_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sale to the customer record as of the previous day, and flag address and card changes."""
    return customers.sales_customer_asof(read_staged(spark, data_dir))


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches per store and month, and estimate distinct customers at every grouping level."""
    sketch_table = output_table(spark, out, "monthly_customer_summaries")
    sketches.merge_customer_sketches(
        read_staged(spark, data_dir), sketch_table, ["store_id", "sale_month"]
    )
    return sketches.estimate_distinct_customers(sketch_table.read())


def approx_active_customers(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Merge two batches into daily HyperLogLog sketches, and estimate rolling 7-day and 28-day active customers."""
    sketch_table = output_table(spark, out, "daily_customer_summaries")
    for batch in split_staged_at_cutover(spark, data_dir, cutover):
        sketches.merge_customer_sketches(batch, sketch_table, ["sale_date"])
    return sketches.estimate_active_customers(sketch_table.read())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts per store and month."""
    return sketches.estimate_amount_quantiles(read_staged(spark, data_dir))


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products in the raw feed, with estimated unit counts."""
    return sketches.find_heavy_hitter_products(read_staged(spark, data_dir))
