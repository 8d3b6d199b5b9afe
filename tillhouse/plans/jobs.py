"""Warehouse jobs that read from a directory of input tables.

Tables are written under `out`, defaulting to scratch storage that lasts until the application exits.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, size

from tillhouse.functions.money import total
from tillhouse.models import (
    baskets,
    customer_ids,
    customers,
    pricing,
    products,
    transactions,
)
from tillhouse.models.layout import BY_BATCH, ONE_LOAD, RunLayout
from tillhouse.plans import (
    compaction,
    daily,
    erasure,
    fact_merge,
    feed,
    restatement,
    successive_runs,
    upserts,
    withdrawal,
)
from tillhouse.plans.build import DIMENSION, FACT, Target, build_models, read_model
from tillhouse.plans.journal import bootstrap_journal, journal_name
from tillhouse.plans.staging import RAW_DATA, stage_lines
from tillhouse.plans.wide_table import WideTable
from tillhouse.schemas import DOCUMENT, INPUT_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources import rates
from tillhouse.sources.documents import parse_lines
from tillhouse.sources.inputs import (
    CATALOG,
    CUTOVER,
    input_path,
    read_baskets,
    read_catalog,
    read_current_catalog,
    read_input,
    read_existing_customers,
    read_rates,
    read_staged,
    split_staged_at_cutover,
)
from tillhouse.sources.product_csv import parse_product_records
from tillhouse.storage.feeds import Feed
from tillhouse.storage.outputs import output_folder, output_table, save
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Load, Table
from tillhouse.storage.warehouse import Warehouse

_MERGED_FACT = "merged_fact"
_ROWS_WITHOUT_ID = "rows_without_id"
_CURRENT_CUSTOMERS = "current_customers"
_HISTORY = "customer_history"
_WIDE = "sales_wide"


def transactions_fact(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    custom_schema: str | None = None,
    run_id: str | None = None,
    target: Target = "prod",
) -> DataFrame:
    """Build the transaction fact table from staging: one row per line item, with a line key and the total."""
    return _build_from_journal(
        Warehouse.at(spark, out, custom_schema), data_dir, FACT, target, run_id
    )


def customers_dim(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    custom_schema: str | None = None,
    run_id: str | None = None,
    target: Target = "prod",
) -> DataFrame:
    """Build the customer dimension from staging: distinct customers with cleaned names and phone numbers."""
    return _build_from_journal(
        Warehouse.at(spark, out, custom_schema), data_dir, DIMENSION, target, run_id
    )


def flattened_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten staged item arrays into typed line items, the intermediate model for the fact table."""
    return transactions.flattened_items(read_staged(spark, data_dir))


def phone_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outputs of the four intermediate phone models side by side."""
    return customers.phone_variants(read_staged(spark, data_dir))


def format_phone_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the intermediate phone models on transaction ID and return the distinct phone numbers per ID."""
    return customers.transaction_phones(read_staged(spark, data_dir))


def customers_dim_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, joining phones and extensions on transaction ID even when it is not unique."""
    return customers.customers_dim_joined(read_staged(spark, data_dir))


def product_dim(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the product dimension from the raw catalog, with one typed row per product."""
    return save(products.product_dim(read_catalog(spark, data_dir)), out, "product_dim")


def daily_cross_rates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Save each day's rupee-to-dollar exchange rate, or the reason it is missing."""
    return save(
        rates.compute_cross_rates(read_rates(spark, data_dir)), out, "daily_rates"
    )


def convert_currency(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Price every basket item in dollars and save dates with no exchange rate to `days_without_rate`."""
    baskets_df = read_baskets(spark, data_dir)
    daily_rates = rates.materialize_daily_rates(read_rates(spark, data_dir))
    save(pricing.days_without_rate(baskets_df, daily_rates), out, "days_without_rate")
    prices = products.list_prices(read_catalog(spark, data_dir))
    return pricing.convert_currency(baskets_df, prices, daily_rates)


def price_held_baskets(
    spark: SparkSession, data_dir: str, out: str | None = None, max_age_days: int = 3
) -> DataFrame:
    """Provisionally price baskets with no exchange rate, using the last known rate up to `max_age_days` old."""
    prices = products.list_prices(read_catalog(spark, data_dir))
    daily_rates = rates.materialize_daily_rates(read_rates(spark, data_dir))
    priced = pricing.price_at_last_rate(
        read_baskets(spark, data_dir), prices, daily_rates, max_age_days
    )
    provisional = save(priced, out, "provisional_baskets")
    return provisional.select(
        "basket_no", "id", "age_days", "status", col("items.price").alias("prices")
    )


def max_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest existing customer ID, or 0 if there is no dimension. New IDs are allocated after it."""
    return customer_ids.max_customer_id(read_existing_customers(spark, data_dir))


def allocate_customer_ids(
    spark: SparkSession, data_dir: str, natural_key: str = "card_number"
) -> DataFrame:
    """Assign each basket a customer ID: the existing ID for returning customers, otherwise the next available one."""
    baskets_df = read_baskets(spark, data_dir)
    allocated = customer_ids.allocate_customer_ids(
        baskets_df, read_existing_customers(spark, data_dir), natural_key
    )
    return allocated.select("basket_no", "customer_id", "origin")


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to baskets with a Quebec street address, excluding apartments and suites, and format it on one line."""
    return baskets.clean_addresses(read_baskets(spark, data_dir))


def derive_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive email addresses from names and identify those shared by multiple cards."""
    return baskets.email_usage(read_baskets(spark, data_dir))


def produce_transaction_feed(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish baskets as priced JSON documents and read them back. Rejects are written to `rejected_baskets`."""
    output_feed = Feed(spark, f"{output_folder(spark, out)}/feed")
    feed.publish_feed(
        read_baskets(spark, data_dir),
        read_catalog(spark, data_dir),
        read_rates(spark, data_dir),
        read_existing_customers(spark, data_dir),
        output_feed,
        output_table(spark, out, daily.REJECTED_BASKETS).replace,
    )
    return feed.flatten_documents(output_feed.read(DOCUMENT))


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed_location: str | None = None,
    run_id: str | None = None,
    target: Target = "prod",
    custom_schema: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Run the daily pipeline from baskets to the fact table, seeding the dimension with existing customers.

    Products loaded from files into the warehouse catalog are priced from that catalog.
    """
    warehouse = Warehouse.at(spark, out, custom_schema)
    daily.bootstrap_dimension(
        warehouse, read_existing_customers(spark, data_dir), {"file_name": "string"}
    )
    daily.run_daily_pipeline(
        warehouse,
        read_baskets(spark, data_dir),
        read_current_catalog(spark, data_dir, warehouse.root),
        read_rates(spark, data_dir),
        feed_location=feed_location,
        target=target,
        run_id=run_id,
        batch_date=batch_date,
    )
    return read_model(warehouse, FACT, ONE_LOAD)


def catalog_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutover: date = CUTOVER,
    target: Target = "prod",
    custom_schema: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the daily pipeline before and after upserting the product files, then save the sales report."""
    warehouse = Warehouse.at(spark, out, custom_schema)
    fact_rows = successive_runs.run_around_price_change(
        warehouse, data_dir, cutover, target, run_id
    )
    return fact_rows.select(
        "run_no",
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_id",
        "item_price",
    )


def load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Stage valid input lines, quarantine malformed ones, and return each line's parse outcome."""
    parsed = materialize(parse_lines(read_input(spark, data_dir, "landed_lines")))
    stage_lines(
        Warehouse.at(spark, out),
        parsed,
        on_error="quarantine",
        load=Load.of_run(run_id),
    )
    return parsed.select(
        "file_name",
        "line_no",
        "outcome",
        size("documents").alias("documents"),
        "repaired",
    )


def transactions_fact_append(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutover: date = CUTOVER,
    run_id: str | None = None,
) -> DataFrame:
    """Append all daily batches to the fact table in two loads, creating the table on the first."""
    warehouse = Warehouse.at(spark, out)
    name = warehouse.model_name(FACT)
    for load_no, staged in enumerate(split_staged_at_cutover(spark, data_dir, cutover)):
        fact_rows = transactions.transactions_fact(staged, BY_BATCH)
        warehouse.append(
            name, fact_rows, Load.of_run(run_id, load_no), may_add=BY_BATCH.run
        )
    return read_model(warehouse, FACT, BY_BATCH)


def customers_dim_append(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Append each daily batch's distinct customers to a dimension seeded with existing customers."""
    warehouse = Warehouse.at(spark, out)
    name = warehouse.model_name(DIMENSION)
    daily.bootstrap_dimension(
        warehouse, read_existing_customers(spark, data_dir), {"batch_date": "date"}
    )
    dim_rows = customers.customers_dim(read_staged(spark, data_dir), BY_BATCH)
    warehouse.append(name, dim_rows, Load.of_run(run_id), may_add=BY_BATCH.run)
    return read_model(warehouse, DIMENSION, BY_BATCH)


def dev_views_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    custom_schema: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Create the models as views once and return their metrics after each of two staging overwrites."""
    warehouse = Warehouse.at(spark, out, custom_schema)
    first_load, second_load = split_staged_at_cutover(spark, data_dir, cutover)
    warehouse.replace(warehouse.source_name(RAW_DATA), first_load)
    build_models(warehouse, ONE_LOAD, target="dev")
    first_metrics = materialize(_view_metrics(warehouse, load_no=1))
    warehouse.replace(warehouse.source_name(RAW_DATA), second_load)
    return first_metrics.union(_view_metrics(warehouse, load_no=2))


def daily_run_restart(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Simulate a restart: stop the second of two runs after the dimension load, resume it, then rerun it.

    Returns dimension and fact row counts and revenue per run and customer.
    """
    warehouse = Warehouse.at(spark, out)
    layout = RunLayout(run=("run_no",))
    loads = split_staged_at_cutover(spark, data_dir, cutover)
    first_load, second_load = (
        df.withColumn("run_no", lit(run_no)) for run_no, df in enumerate(loads, start=1)
    )
    daily.load_rows(warehouse, "run-1", first_load, layout)
    daily.load_rows(warehouse, "run-2", second_load, layout, models=[DIMENSION])
    daily.load_rows(warehouse, "run-2", None, layout)
    daily.load_rows(warehouse, "run-2", second_load, layout)

    dimension = warehouse.table(warehouse.model_name(DIMENSION)).withColumn(
        "is_line", lit(False)
    )
    fact = warehouse.table(warehouse.model_name(FACT)).withColumn("is_line", lit(True))
    return (
        dimension.unionByName(fact, allowMissingColumns=True)
        .groupBy("run_no", "customer_id")
        .agg(
            count_if(~col("is_line")).alias("dim_rows"),
            count_if("is_line").alias("fact_rows"),
            total("item_price").alias("revenue"),
        )
    )


def transactions_fact_merge(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Merge two loads into the fact table by transaction ID, then replay the first, which is a no-op."""
    fact, quarantine = (
        output_table(spark, out, name) for name in (_MERGED_FACT, _ROWS_WITHOUT_ID)
    )
    first_load, second_load = split_staged_at_cutover(spark, data_dir, cutover)
    for staged in (first_load, second_load, first_load):
        fact_merge.merge_load(staged, fact, quarantine)
    return fact_merge.merged_lines(fact)


def customers_dim_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert each staged customer's latest attributes into a dimension seeded with existing customers."""
    dimension = output_table(spark, out, _CURRENT_CUSTOMERS)
    if not dimension.exists():
        dimension.replace(read_existing_customers(spark, data_dir))
    upserts.upsert_customers(read_staged(spark, data_dir), dimension)
    return dimension.read()


def customers_dim_history(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Build the SCD Type 2 customer history in two loads, with a validity date range for each version."""
    history = output_table(spark, out, _HISTORY)
    for staged in split_staged_at_cutover(spark, data_dir, cutover):
        upserts.update_customer_history(staged, history)
    return history.read()


def catalog_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert incoming product CSV records into the catalog table."""
    catalog = output_table(spark, out, CATALOG)
    if not catalog.exists():
        upserts.bootstrap_catalog(read_catalog(spark, data_dir), catalog)
    upserts.upsert_catalog(
        parse_product_records(read_input(spark, data_dir, "catalog_csv_lines")), catalog
    )
    return (
        catalog.read()
        .filter(col("product_id") != "")
        .drop("row_no", "category", "description")
    )


def export_transactions_ndjson(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export staging as NDJSON with one directory per batch, re-export the latest batch, and read everything back."""
    staged = read_staged(spark, data_dir)
    export = Feed(spark, f"{output_folder(spark, out)}/export")
    feed.export_batches(staged, export)
    latest_batch = staged.agg(F.max("batch_date")).first()[0]
    feed.export_batches(staged.filter(col("batch_date") == lit(latest_batch)), export)
    return feed.flatten_documents(export.read(staged.drop("arrival_no").schema))


def fact_compaction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    target_file_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Write the fact table partitioned by batch date, compact it by sale month, and summarize each partition."""
    fact = output_table(spark, out, "compacted_fact")
    fact_rows = transactions.transactions_fact(read_staged(spark, data_dir), BY_BATCH)
    fact.replace(fact_rows.hint("rebalance", "batch_date"), partition_by="batch_date")
    compaction.compact_fact(fact, target_file_bytes)
    return compaction.summarize_monthly_partitions(fact.read())


def compact_warehouse_fact(
    spark: SparkSession,
    warehouse_dir: str,
    custom_schema: str | None = None,
    target_file_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Compact the fact table built by daily runs in `warehouse_dir`. Later runs can still append to it."""
    warehouse = Warehouse.at(spark, warehouse_dir, custom_schema)
    name = warehouse.model_name(FACT)
    fact = warehouse.stored(name)
    compaction.compact_fact(fact, target_file_bytes)
    warehouse.register_appended(name, fact)
    return warehouse.table(name)


def late_revenue_restatement(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Build the revenue table as of the cutover, apply later batches, and return the restated pre-cutover days.

    Subsequent calls with the same `out` process only new arrivals and return the resulting changes.
    """
    changed = restatement.refresh_daily_revenue(
        read_staged(spark, data_dir),
        output_table(spark, out, "restated_revenue"),
        cutover,
    )
    return changed.filter(col("sale_date") < cutover)


def sales_wide_table(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Build a denormalized table of line items with product and current customer attributes, in two loads."""
    output_dir = output_folder(spark, out)
    wide = WideTable(
        *(
            Table(spark, f"{output_dir}/{_WIDE}/{name}")
            for name in ("lines", "deliveries", "customers")
        )
    )
    for staged in split_staged_at_cutover(spark, data_dir, cutover):
        wide.load(staged, read_catalog(spark, data_dir))
    return wide.read()


def withdraw_batches(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Roll back a date range of batches from the journal and merged fact table, and return each transaction's outcome.

    Uses the journal of the warehouse at `out`, bootstrapping it from the staged rows if it does not exist.
    """
    warehouse = Warehouse.at(spark, out)
    journal = warehouse.stored(journal_name(warehouse))
    fact, quarantine, withdrawn = (
        output_table(spark, warehouse.root, name)
        for name in (_MERGED_FACT, _ROWS_WITHOUT_ID, "withdrawn_transactions")
    )
    bootstrap_journal(journal, read_staged(spark, data_dir))
    fact_merge.merge_new_arrivals(journal.read(), fact, quarantine)
    batch_dates = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    withdrawal.roll_back_batches(batch_dates, journal, fact, withdrawn)
    warehouse.register_appended(journal_name(warehouse), journal)
    return withdrawal.withdrawal_outcomes(fact, withdrawn)


def erase_customers(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply PII erasure requests to the journal, dimension and history tables, and return an audit of all rows.

    Uses the warehouse at `out`, bootstrapping missing tables from the input. PII is also erased from the latest
    load, upserted dimension and wide table, but not from feeds, quarantine tables or reports. Files written by earlier
    applications are never deleted: the `folders_to_destroy` table lists the directories that still need deleting.
    """
    warehouse = Warehouse.at(spark, out)
    staged = read_staged(spark, data_dir)
    journal = journal_name(warehouse)
    raw_data = warehouse.source_name(RAW_DATA)
    dimension = warehouse.model_name(DIMENSION)
    fact = warehouse.model_name(FACT)
    names = (
        journal,
        raw_data,
        dimension,
        _HISTORY,
        _CURRENT_CUSTOMERS,
        f"{_WIDE}/lines",
        f"{_WIDE}/customers",
    )
    tables = {
        name: erasure.ErasableTable(spark, warehouse.location(name)) for name in names
    }
    initializers = {
        journal: lambda: bootstrap_journal(tables[journal], staged),
        dimension: lambda: tables[dimension].append(
            read_existing_customers(spark, data_dir), load=daily.BOOTSTRAP_LOAD
        ),
        _HISTORY: lambda: upserts.update_customer_history(staged, tables[_HISTORY]),
        fact: lambda: warehouse.append(fact, transactions.transactions_fact(staged)),
    }
    run_concurrently(
        spark,
        *(
            write
            for name, write in initializers.items()
            if not warehouse.stored(name).exists()
        ),
    )

    requests = read_input(spark, data_dir, "erasure_requests")
    existing = list(filter(Table.exists, tables.values()))
    erasure.erase_customer_pii(requests, existing, warehouse.stored(fact))
    for name in (journal, dimension):
        warehouse.register_appended(name, tables[name])
    if tables[raw_data].exists():
        warehouse.register_replaced(raw_data, tables[raw_data])
    save(
        erasure.purge_old_versions(spark, existing),
        warehouse.root,
        "folders_to_destroy",
    )
    audited_tables = {
        "staging": tables[journal],
        "dimension": tables[dimension],
        "history": tables[_HISTORY],
    }
    return erasure.erasure_audit(requests, audited_tables, warehouse.stored(fact))


def _build_from_journal(
    warehouse: Warehouse, data_dir: str, model: str, target: Target, run_id: str | None
) -> DataFrame:
    journal = "staged_transactions"
    warehouse.declare(
        warehouse.source_name(RAW_DATA),
        input_path(data_dir, journal),
        INPUT_SCHEMAS[journal],
    )
    build_models(warehouse, ONE_LOAD, target, [model], Load.of_run(run_id))
    return read_model(warehouse, model, ONE_LOAD)


def _view_metrics(warehouse: Warehouse, load_no: int) -> DataFrame:
    metrics = {
        "staged_rows": (warehouse.source_name(RAW_DATA), count("*")),
        "extension_rows": (warehouse.model_name("extensions"), count("extension")),
        "dim_customers": (
            warehouse.model_name(DIMENSION),
            count_distinct("customer_id"),
        ),
        "fact_rows": (warehouse.model_name(FACT), count("*")),
        "fact_revenue": (warehouse.model_name(FACT), total("item_price")),
    }
    values = (
        warehouse.table(table).agg(agg_expr).scalar().alias(name)
        for name, (table, agg_expr) in metrics.items()
    )
    return warehouse.spark.range(1, numPartitions=1).select(
        lit(load_no).alias("load_no"), *values
    )
