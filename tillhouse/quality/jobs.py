"""Data quality jobs that run on a directory of input tables.

Output tables are written under `out`. If it is omitted, they go to scratch storage until the application exits.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from tillhouse.models.customers import customers_dim
from tillhouse.models.layout import BY_BATCH
from tillhouse.models.products import product_dim
from tillhouse.models.transactions import transactions_fact
from tillhouse.plans.build import DIMENSION, FACT
from tillhouse.plans.daily import bootstrap_dimension
from tillhouse.quality import constraints, customers, deliveries, drift, prices, sharing
from tillhouse.session import CARD_SECRET, get_card_secret, run_concurrently
from tillhouse.sources.inputs import (
    read_baskets,
    read_catalog,
    read_input,
    read_existing_customers,
    read_rates,
    read_staged,
)
from tillhouse.sources.product_csv import parse_product_records
from tillhouse.storage.outputs import save
from tillhouse.storage.warehouse import Warehouse

# Placeholder secret for trial runs, whose output is not persisted.
_TRIAL_SECRET = "trial run"


def transaction_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split staged transactions into clean and quarantine tables, and return every rule violation."""
    valid_df, invalid_df = deliveries.split_valid_and_invalid(
        read_staged(spark, data_dir)
    )
    _, quarantined_df = run_concurrently(
        spark,
        lambda: save(valid_df, out, "clean_transactions"),
        lambda: save(invalid_df, out, "quarantined_transactions"),
    )
    return quarantined_df.select(
        "arrival_no",
        explode("rules").alias("rule"),
        col("id").alias("transaction_id"),
        "batch_date",
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging field: nulls, empty values, distinct values and lengths."""
    return deliveries.staging_profile(read_staged(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's row counts and revenue before and after deduplication."""
    return deliveries.batch_reconciliation(read_staged(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions delivered more than once, distinguishing duplicates from corrections."""
    return deliveries.duplicate_deliveries(read_staged(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure transaction arrival delays, to decide how long a month must stay open for late data."""
    return deliveries.late_arrival_profile(read_staged(spark, data_dir))


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Flag days with a missing batch or an unusually low or high volume for the weekday."""
    return deliveries.feed_freshness(read_staged(spark, data_dir), as_of)


def star_schema_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    custom_schema: str | None = None,
) -> DataFrame:
    """Count the stored fact and dimension rows that violate key or referential integrity constraints.

    If `warehouse_dir` is omitted, the daily batches are first appended to a temporary warehouse.
    """
    warehouse = Warehouse.at(spark, warehouse_dir, custom_schema)
    if not warehouse_dir:
        staged_df = read_staged(spark, data_dir)
        bootstrap_dimension(
            warehouse, read_existing_customers(spark, data_dir), {"batch_date": "date"}
        )
        warehouse.append(
            warehouse.model_name(DIMENSION), customers_dim(staged_df, BY_BATCH)
        )
        warehouse.append(
            warehouse.model_name(FACT), transactions_fact(staged_df, BY_BATCH)
        )
    fact_df, dimension_df = (
        warehouse.stored(warehouse.model_name(model)).read()
        for model in (FACT, DIMENSION)
    )
    return constraints.check_star_schema(
        fact_df, dimension_df, product_dim(read_catalog(spark, data_dir))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which JSON fields and types occur in landed files, and when."""
    return drift.schema_drift_report(read_input(spark, data_dir, "landed_lines"))


def customer_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract customer fields that are not in the declared schema, by JSON path."""
    return drift.customer_extra_fields(read_input(spark, data_dir, "landed_lines"))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold product ids that are missing from the catalog."""
    return prices.unknown_products(
        read_staged(spark, data_dir), read_catalog(spark, data_dir)
    )


def price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List line items whose price differs from the list price at the sale date's exchange rate."""
    return prices.price_audit(
        read_staged(spark, data_dir),
        read_catalog(spark, data_dir),
        read_rates(spark, data_dir),
    )


def list_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the price changes in incoming product files, for review before they are applied."""
    records_df = parse_product_records(read_input(spark, data_dir, "catalog_csv_lines"))
    return prices.list_price_changes(records_df, read_catalog(spark, data_dir))


def rate_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the last valid exchange rate to every sale date, and count the baskets that depend on it."""
    return prices.forward_fill_rates(
        read_baskets(spark, data_dir), read_rates(spark, data_dir)
    )


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer ids in the dimension, and list the columns with conflicting values."""
    return customers.dimension_conflicts(read_existing_customers(spark, data_dir))


def contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers whose name or phone number would be corrupted by the dimension's cleaning rules."""
    return customers.contact_quality(read_staged(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: same house number and postal code, with a fuzzy name match."""
    return customers.similar_customers(read_staged(spark, data_dir))


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write clusters of customer ids linked, directly or transitively, by a shared card or phone number."""
    return save(
        customers.identity_clusters(read_staged(spark, data_dir)),
        out,
        "customer_clusters",
    )


def merged_customers_dim(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a dimension with one row per identity cluster, using the latest non-empty value of each attribute."""
    return save(
        customers.merged_customers(read_staged(spark, data_dir)),
        out,
        "merged_customers",
    )


def customers_masked(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Publish the dimension without names, contact details or full card numbers. Writing to `out` requires a secret."""
    secret = (
        get_card_secret(spark, secret)
        if out
        else secret or spark.conf.get(CARD_SECRET, None) or _TRIAL_SECRET
    )
    masked_df = sharing.mask_customers(read_existing_customers(spark, data_dir), secret)
    return save(masked_df, out, "customers_masked")


def dev_customer_sample(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = 0
) -> DataFrame:
    """Write all rows for a deterministic 10% sample of customers as a development staging table."""
    sample_df = save(
        sharing.sample_customers(read_staged(spark, data_dir), seed=seed),
        out,
        "dev_staging",
    )
    return sample_df.select(
        "arrival_no", "batch_date", "id", col("customer.id").alias("customer_id")
    )
