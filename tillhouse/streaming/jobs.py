"""Streaming jobs that read a folder of input tables. By default, each processes the available files and stops.

If `out` is set, tables and checkpoints are persisted there, and the next call processes only new files.
If `interval` is set (e.g. '1 minute'), the job polls for new files until its queries are stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.documents import summarize_documents
from tillhouse.sources.inputs import (
    read_catalog,
    read_existing_customers,
    read_rates,
    stream_input,
)
from tillhouse.storage.outputs import output_folder
from tillhouse.streaming import activity, ingest, revenue
from tillhouse.streaming.runtime import StreamJob


def stream_landed_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream raw JSON lines into staging, quarantining malformed lines."""
    job = _create_job(spark, out, "landed_ingest", interval)
    ingest.ingest_lines(job, stream_input(spark, data_dir, "landed_lines"))
    job.wait()
    return summarize_documents(job.table(ingest.STAGING).read())


def stream_landing_folder(
    spark: SparkSession,
    landing: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Stream JSON files from a landing folder, quarantine malformed lines, and return the staging table."""
    job = _create_job(spark, out, "folder_ingest", interval)
    ingest.ingest_folder(job, landing)
    job.wait()
    return job.table(ingest.STAGING).read()


def stream_transactions_fact(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append line items to the fact table as transactions arrive, dropping replays and exact duplicates."""
    job = _create_job(spark, out, "live_fact", interval)
    ingest.append_fact(job, stream_input(spark, data_dir, "staged_transactions"))
    job.wait()
    return job.read_files(ingest.FACT)


def stream_customers_upsert(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest cleaned record for each customer from the transaction stream."""
    job = _create_job(spark, out, "live_customers", interval)
    ingest.upsert_customers(job, stream_input(spark, data_dir, "staged_transactions"))
    job.wait()
    return ingest.read_current_customers(job)


def stream_basket_pricing(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Price baskets as they arrive, routing those that can't be priced to a separate table."""
    job = _create_job(spark, out, "live_pricing", interval)
    baskets_df = stream_input(spark, data_dir, "open_baskets")
    catalog_df = read_catalog(spark, data_dir)
    rates_df = read_rates(spark, data_dir)
    ingest.price_basket_stream(
        job, baskets_df, catalog_df, rates_df, read_existing_customers(spark, data_dir)
    )
    job.wait()
    return ingest.read_pricing_outcomes(job)


def stream_store_revenue(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain weekly revenue per store, applying corrections and routing rows over a week late to a separate sink."""
    job = _create_job(spark, out, "live_revenue", interval)
    revenue.track_weekly_revenue(
        job, stream_input(spark, data_dir, "staged_transactions")
    )
    job.wait()
    return job.table(revenue.WEEKLY_REVENUE).read()


def stream_card_velocity(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Alert when a card is used for three or more transactions within a 7-day sliding window."""
    job = _create_job(spark, out, "card_velocity", interval)
    activity.track_card_velocity(
        job, stream_input(spark, data_dir, "staged_transactions")
    )
    job.wait()
    return activity.read_card_alerts(job)


def stream_customer_spells(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize each customer's purchases, merging sessions when a late sale closes the gap between them."""
    job = _create_job(spark, out, "spells", interval)
    activity.track_customer_sessions(
        job, stream_input(spark, data_dir, "staged_transactions")
    )
    job.wait()
    return activity.read_customer_sessions(job)


def _create_job(
    spark: SparkSession, out: str | None, name: str, interval: str | None
) -> StreamJob:
    return StreamJob(spark, f"{output_folder(spark, out)}/{name}", interval)
