"""Warehouse jobs that ingest JSON or CSV files from a landing directory.

Each job reads all files under `landing`, or only the listed `files`. Tables are written under `out`, defaulting
to scratch storage that lasts until the application exits. Aborted files are recorded in `staging.file_status`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import daily, staging, successive_runs, upserts
from tillhouse.plans.build import DIMENSION, FACT, Target
from tillhouse.sources.documents import summarize_documents, select_raw_documents
from tillhouse.sources.inputs import CATALOG
from tillhouse.storage.outputs import output_table
from tillhouse.storage.warehouse import Warehouse


def daily_load_run(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
    target: Target = "prod",
    custom_schema: str | None = None,
    run_id: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Stage landed JSON files, build the dimension and fact tables, and return each file's load status."""
    warehouse = Warehouse.at(spark, out, custom_schema)
    load_date = batch_date or date.today()
    return daily.load_files(
        warehouse, landing, files, target=target, run_id=run_id, batch_date=load_date
    )


def files_to_sales_report(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    loads: int = 2,
    target: Target = "prod",
    custom_schema: str | None = None,
) -> DataFrame:
    """Incrementally load new files, then refresh and return the daily sales report."""
    warehouse = Warehouse.at(spark, out, custom_schema)
    return successive_runs.load_new_files_and_report(
        warehouse, landing, loads, target
    ).drop("largest_amount")


def files_to_transactions_fact(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
    run_id: str | None = None,
    target: Target = "prod",
    custom_schema: str | None = None,
) -> DataFrame:
    """Run only the fact branch of the daily load and return the fact table."""
    return daily.load_model(
        Warehouse.at(spark, out, custom_schema), landing, FACT, files, target, run_id
    )


def files_to_customers_dim(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
    run_id: str | None = None,
    target: Target = "prod",
    custom_schema: str | None = None,
) -> DataFrame:
    """Run only the dimension branch of the daily load and return the dimension table."""
    return daily.load_model(
        Warehouse.at(spark, out, custom_schema),
        landing,
        DIMENSION,
        files,
        target,
        run_id,
    )


def load_staging(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
    on_error: staging.ErrorPolicy = "abort_file",
) -> DataFrame:
    """Overwrite the staging table with documents from line-delimited JSON files and return it."""
    return staging.load_staging(
        Warehouse.at(spark, out), landing, files, on_error=on_error
    )


def load_semistructured_staging(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
    on_error: staging.ErrorPolicy = "abort_file",
) -> DataFrame:
    """Overwrite `staging.raw_documents`, storing customer and items as VARIANT so any nested key can be queried."""
    staged = staging.load_staging(
        Warehouse.at(spark, out), landing, files, keep_whole=True, on_error=on_error
    )
    return select_raw_documents(staged)


def load_array_files(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite the staging table from files containing one JSON array each and return a summary per document."""
    staged = staging.load_staging(
        Warehouse.at(spark, out), landing, files, whole_files=True
    )
    return summarize_documents(staged).drop("line_no", "name")


def load_product_csv(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite and return the all-string product table, parsing each CSV file with its own header."""
    return staging.load_products(Warehouse.at(spark, out), landing, files)


def apply_product_csv(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert product CSV files into the warehouse catalog and return it. Later daily runs use it for pricing."""
    warehouse = Warehouse.at(spark, out)
    catalog = output_table(spark, warehouse.root, CATALOG)
    upserts.upsert_catalog(staging.load_products(warehouse, landing, files), catalog)
    return catalog.read().drop("row_no")
