"""Upserts for the customer dimension, its history table and the product catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from tillhouse.functions.products import normalize_color
from tillhouse.models.customers import (
    DIM_COLUMNS,
    cleaned_customer_sql,
    latest_customers,
)
from tillhouse.models.products import latest_listings
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import CUSTOMER_ATTRIBUTES
from tillhouse.sources.product_csv import HEADERS
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table

# Used as the `row_no` of every stored product, so it takes precedence over any raw catalog listing.
_MAX_ROW_NUMBER = 2**63 - 1


def upsert_customers(staged: DataFrame, dimension: Table) -> None:
    """Upsert the latest record of each staged customer, replacing all existing rows for that customer.

    `action` records what this load did to each row: 'replaced', 'inserted' or 'kept'.
    """
    with scratch_scope():
        incoming = materialize(
            latest_customers(staged).selectExpr(*cleaned_customer_sql())
        )
        existing = dimension.read_or_empty(incoming.schema).select(*DIM_COLUMNS)
        unchanged = lookup_join(
            existing, incoming.select("customer_id"), ["customer_id"], "left_anti"
        )
        existing_ids = existing.select(
            "customer_id", lit("replaced").alias("action")
        ).distinct()
        upserted = incoming.join(existing_ids, "customer_id", "left").fillna(
            "inserted", ["action"]
        )
        dimension.replace(
            upserted.unionByName(unchanged.withColumn("action", lit("kept")))
        )


def update_customer_history(staged: DataFrame, history: Table) -> None:
    """Update the SCD Type 2 customer history: add a version per attribute change and close the previous one.

    Only each customer's last row in a batch is used. Loads must contain complete batches and run in batch order.
    Batches older than a customer's current version are ignored, which makes reloads idempotent. Reloading
    the batch that opened the current version updates that version in place.
    Closed versions are append-only; only the partition of current versions is rewritten.
    """
    attributes = struct(*(f"customer.{name}" for name in CUSTOMER_ATTRIBUTES)).alias(
        "details"
    )
    incoming = staged.select(
        col("customer.id").alias("customer_id"),
        col("batch_date").alias("valid_from"),
        "arrival_no",
        attributes,
    )
    snapshots = incoming.filter(col("customer_id").isNotNull()).withColumn(
        "version", lit(None).cast("int")
    )
    if history.exists():
        history_columns = {
            "details": struct(*CUSTOMER_ATTRIBUTES),
            "arrival_no": lit(-(2**63)),
        }
        snapshots = snapshots.unionByName(
            history.read([True]).withColumns(history_columns).select(*snapshots.columns)
        )
    snapshots = snapshots.groupBy("customer_id", "valid_from").agg(
        max_by("details", "arrival_no").alias("details"),
        F.max("version").alias("version"),
    )

    # A customer has at most one snapshot per day, so window partition size is bounded by the number of days.
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("valid_from")
    precedes_current_version = count("version").over(ordered_window) < count(
        "version"
    ).over(customer_window)
    first_version = coalesce(first("version").over(ordered_window), lit(1))
    versions = (
        snapshots.withColumn("is_stale", precedes_current_version)
        .filter(~col("is_stale"))
        .withColumn(
            "is_change", ~col("details").eqNullSafe(lag("details").over(ordered_window))
        )
        .filter("is_change")
        .select(
            "customer_id",
            (first_version + row_number().over(ordered_window) - 1).alias("version"),
            "details.*",
            "valid_from",
            lead("valid_from").over(ordered_window).alias("valid_to"),
        )
    )
    history.rewrite(
        [True],
        versions.withColumn("is_current", col("valid_to").isNull()),
        partition_by="is_current",
    )


def bootstrap_catalog(raw_catalog: DataFrame, catalog: Table) -> None:
    """Initialize the catalog table from raw listings, with one all-string row per product to match a CSV load."""
    products = (
        latest_listings(raw_catalog)
        .select(lit(_MAX_ROW_NUMBER).alias("row_no"), *HEADERS)
        .fillna("")
    )
    initial_columns = {
        "primary_color": normalize_color(col("primary_color")),
        "source_file": lit(None).cast("string"),
        "action": lit("kept"),
    }
    catalog.replace(products.withColumns(initial_columns))


def upsert_catalog(records: DataFrame, catalog: Table) -> None:
    """Upsert `parse_product_records` output, keeping each product's latest record by source file, then line number."""
    incoming = records.filter(col("product_id") != "").withColumnRenamed(
        "file_name", "source_file"
    )
    existing = catalog.read_or_empty(incoming.schema).select(*HEADERS, "source_file")
    candidates = incoming.unionByName(existing, allowMissingColumns=True)
    is_existing = col("line_no").isNull()
    latest_records = candidates.groupBy("product_id").agg(
        max_by(
            struct(*candidates.drop("product_id").columns),
            struct("source_file", "line_no"),
        ).alias("winner"),
        bool_or(is_existing).alias("was_stored"),
    )
    action = (
        when(is_existing, "kept")
        .when(col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    listings = latest_records.select(
        "*", "winner.*", lit(_MAX_ROW_NUMBER).alias("row_no")
    )
    catalog.replace(
        listings.select("row_no", *HEADERS, "source_file", action.alias("action"))
    )
