"""Streaming ingestion: baskets to the feed, raw lines to staging, and staging to the fact and dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.functions.baskets import basket_amount, document_digest
from tillhouse.models.baskets import build_feed_documents
from tillhouse.models.customer_ids import allocate_customer_ids
from tillhouse.models.customers import cleaned_customer_sql
from tillhouse.models.pricing import price_baskets
from tillhouse.models.products import list_prices
from tillhouse.models.transactions import document_lines
from tillhouse.schemas import DOCUMENT, MONEY
from tillhouse.sources.documents import (
    get_malformed_lines,
    parse_lines,
    explode_documents,
)
from tillhouse.sources.landing import number_lines, stream_files, with_serial
from tillhouse.sources.rates import materialize_daily_rates
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Load
from tillhouse.streaming.runtime import StreamJob, deduplicate_stream

STAGING = "staging"
QUARANTINE = "quarantine"
FACT = "transactions_fact"
ROWS_WITHOUT_ID = "rows_without_id"
DIMENSION = "customers_dim"
FEED = "feed"
HELD_BASKETS = "held_baskets"
_NEW_CUSTOMERS = "new_customers"


def ingest_lines(job: StreamJob, lines_df: DataFrame) -> None:
    """Parse a stream of (`file_name`, `line_no`, `line`) rows into staging, quarantining malformed lines."""
    job.for_each_increment(
        "ingest",
        parse_lines(lines_df),
        lambda parsed_df, load: _stage_batch(job, parsed_df, load),
    )


def ingest_folder(job: StreamJob, landing: str) -> None:
    """Like `ingest_lines`, but read JSON files directly from a landing folder. Files must be added atomically."""
    job.for_each_increment(
        "ingest",
        parse_lines(stream_files(job.spark, landing)),
        lambda parsed_df, load: _stage_batch(
            job, number_lines(parsed_df, landing), load
        ),
        prepare=with_serial,
    )


def append_fact(job: StreamJob, staged_df: DataFrame) -> None:
    """Deduplicate documents and append their line items to the fact table. A correction counts as a new document.

    State stores only a digest of each document. Rows with a null ID are written to a separate sink.
    """
    has_id = col("id").isNotNull()
    documents_df = staged_df.filter(has_id).select(
        document_digest().alias("digest"),
        "id",
        "date",
        "store_id",
        "items",
        struct("customer.id").alias("customer"),
    )
    job.append_files(FACT, document_lines(deduplicate_stream(documents_df, ["digest"])))
    job.append_files(ROWS_WITHOUT_ID, staged_df.filter(~has_id))


def upsert_customers(job: StreamJob, staged_df: DataFrame) -> None:
    """Upsert the latest cleaned record for each customer by `arrival_no`, regardless of processing order."""
    latest_df = (
        staged_df.filter(col("customer.id").isNotNull())
        .groupBy("customer.id")
        .agg(
            max_by("customer", "arrival_no").alias("customer"),
            F.max("arrival_no").alias("arrival_no"),
            F.min("batch_date").alias("first_batch"),
        )
    )
    job.upsert(
        DIMENSION,
        latest_df.selectExpr(*cleaned_customer_sql(), "arrival_no", "first_batch"),
        ["customer_id"],
    )


def read_current_customers(job: StreamJob) -> DataFrame:
    return job.changelog(DIMENSION, ["customer_id"]).read()


def price_basket_stream(
    job: StreamJob,
    baskets_df: DataFrame,
    catalog: DataFrame,
    rate_documents_df: DataFrame,
    customers_df: DataFrame,
) -> None:
    """Append priced baskets to the feed, one folder per micro-batch, and write unpriced ones to `HELD_BASKETS`.

    Documents use the daily feed schema plus `basket_no`. New customer IDs continue from those in `customers_df`
    and earlier micro-batches. The catalog and rates are read once at startup.
    """
    prices_df = materialize(list_prices(catalog))
    rates_df = materialize_daily_rates(rate_documents_df)
    existing_ids_df = customers_df.select("customer_id", "card_number")
    is_priced = col("status") == "priced"

    def publish_batch(batch_df: DataFrame, load: Load) -> None:
        # New IDs are committed last, so a replayed micro-batch either allocates the same IDs or is a no-op.
        new_ids_table = job.table(_NEW_CUSTOMERS)
        if new_ids_table.has_applied(load):
            return
        outcomes_df = materialize(price_baskets(batch_df, prices_df, rates_df))
        job.table(HELD_BASKETS).append(
            outcomes_df.filter(~is_priced).drop("store_id", "items"), load=load
        )
        with_ids_df = allocate_customer_ids(
            outcomes_df.filter(is_priced),
            existing_ids_df.union(new_ids_table.read_or_empty(existing_ids_df.schema)),
        )
        with_ids_df = materialize(with_ids_df)
        documents_df = build_feed_documents(with_ids_df, "basket_no").withColumn(
            "increment", lit(f"{load.sequence:09d}")
        )
        job.feed(FEED).publish_batches(documents_df, "increment", replace=True)
        new_ids_table.append(
            with_ids_df.filter(col("origin") == "new").select(*existing_ids_df.columns),
            load=load,
        )

    job.for_each_increment("pricing", baskets_df, publish_batch)


def read_pricing_outcomes(job: StreamJob) -> DataFrame:
    """Return the `status` of every processed basket, plus `store_id` and `total` for those published to the feed."""
    documents_df = job.feed(FEED).read(
        StructType([*DOCUMENT, StructField("basket_no", LongType())])
    )
    priced_df = documents_df.withColumns(
        {"status": lit("priced"), "total": basket_amount(col("items")).cast(MONEY)}
    )
    outcomes_df = priced_df.unionByName(
        job.table(HELD_BASKETS).read(), allowMissingColumns=True
    )
    return outcomes_df.select("basket_no", "id", "status", "store_id", "total")


def _stage_batch(job: StreamJob, parsed_df: DataFrame, load: Load) -> None:
    job.table(STAGING).append(explode_documents(parsed_df), load=load)
    job.table(QUARANTINE).append(get_malformed_lines(parsed_df), load=load)
