"""Orchestration of successive runs on one warehouse, from its inputs through the journal to the sales report."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import real_day
from tillhouse.marts.revenue import daily_store_revenue
from tillhouse.plans import daily, upserts
from tillhouse.plans.build import FACT, Target
from tillhouse.plans.journal import extend_journal, journal_name, renumber_by_file
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.sources.inputs import (
    CATALOG,
    read_baskets,
    read_catalog,
    read_input,
    read_existing_customers,
    read_rates,
)
from tillhouse.sources.landing import scan_files
from tillhouse.sources.product_csv import parse_product_records
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Load, Table
from tillhouse.storage.warehouse import Warehouse

SALES_REPORT = "daily_store_revenue"


def run_around_price_change(
    warehouse: Warehouse,
    data_dir: str,
    cutover: date,
    target: Target,
    run_id: str | None,
) -> DataFrame:
    """Process baskets dated before the cutover, upsert the product files into the catalog, then process the rest.

    Returns the fact rows from both runs, tagged with `run_no`.
    """
    spark = warehouse.spark
    run_name = Load.of_run(run_id).name
    catalog = Table(spark, f"{warehouse.root}/{CATALOG}")
    if not catalog.exists():
        upserts.bootstrap_catalog(read_catalog(spark, data_dir), catalog)
    daily.bootstrap_dimension(
        warehouse, read_existing_customers(spark, data_dir), {"file_name": "string"}
    )
    fact = warehouse.model_name(FACT)
    journal = journal_name(warehouse, target)

    def run_pipeline(run_no: int, baskets: DataFrame) -> DataFrame:
        load = Load(f"{run_name} run {run_no}")
        daily.run_daily_pipeline(
            warehouse,
            baskets,
            catalog.read(),
            read_rates(spark, data_dir),
            target=target,
            run_id=load.name,
        )
        extend_journal(warehouse, journal, load, date.today())
        # Dev views reflect only the current staging data, so materialize before the next run overwrites it.
        fact_rows = (
            warehouse.stored(fact).read_load(load)
            if target == "prod"
            else materialize(warehouse.table(fact))
        )
        return fact_rows.withColumn("run_no", lit(run_no))

    baskets = read_baskets(spark, data_dir)
    is_before_cutover = (real_day(col("date")) < cutover).eqNullSafe(True)
    first_run = run_pipeline(1, baskets.filter(is_before_cutover))
    upserts.upsert_catalog(
        parse_product_records(read_input(spark, data_dir, "catalog_csv_lines")), catalog
    )
    second_run = run_pipeline(2, baskets.filter(~is_before_cutover))
    warehouse.replace(report_name(warehouse, target), _sales_report(warehouse, journal))
    return first_run.unionByName(second_run)


def load_new_files_and_report(
    warehouse: Warehouse, landing: str, num_loads: int, target: Target
) -> DataFrame:
    """Incrementally load new files in file name order, then return the refreshed sales report.

    Files are split across `num_loads` loads and the plan is persisted before any file is read, so an interrupted
    call is resumed by the next one and no file is loaded twice.
    """
    plan = warehouse.stored(warehouse.source_name(f"{target}_load_plan"))
    _plan_new_files(plan, scan_files(warehouse.spark, landing).file_names(), num_loads)
    report = report_name(warehouse, target)
    journal = journal_name(warehouse, target)
    file_ranges = (
        plan.read().groupBy("load_no").agg(F.min("file_name"), F.max("file_name"))
    )
    max_seen_file = ""
    for load_no, first_file, last_file in sorted(file_ranges.collect()):
        report_load = Load("landed files", load_no)
        load = Load(f"{target} load {load_no}")
        if not warehouse.stored(report).has_applied(report_load):
            files = [
                row.file_name
                for row in plan.read().filter(col("load_no") == load_no).collect()
            ]
            statuses = daily.load_files(
                warehouse, landing, files, target=target, run_id=load.name
            )
            if target == "dev":
                warehouse.append(
                    warehouse.model_name(f"dev_{daily.LOAD_REPORT}"), statuses, load
                )
                extend_journal(warehouse, journal, load, None)
            if first_file < max_seen_file:
                renumber_by_file(warehouse, journal, plan.read())
            warehouse.replace(report, _sales_report(warehouse, journal), report_load)
        max_seen_file = max(max_seen_file, last_file)
    if not warehouse.stored(report).exists():
        warehouse.replace(report, _sales_report(warehouse, journal))
    return warehouse.table(report)


def report_name(warehouse: Warehouse, target: Target) -> str:
    return warehouse.model_name(
        SALES_REPORT if target == "prod" else f"{target}_{SALES_REPORT}"
    )


def _sales_report(warehouse: Warehouse, journal: str) -> DataFrame:
    journal_rows = warehouse.stored(journal).read_or_empty(
        INPUT_SCHEMAS["staged_transactions"]
    )
    return daily_store_revenue(journal_rows, F.max("batch_date").alias("last_batch"))


def _plan_new_files(plan: Table, landed_files: DataFrame, num_loads: int) -> None:
    if num_loads < 1:
        raise ValueError("files need at least one load")
    planned = plan.read_or_empty(landed_files.withColumn("load_no", lit(0)).schema)
    new_files = sorted(
        row.file_name
        for row in landed_files.join(planned, "file_name", "left_anti").collect()
    )
    if new_files or not plan.exists():
        next_load_no = 1 + (planned.agg(F.max("load_no")).first()[0] or 0)
        load_numbers = [
            next_load_no + index * num_loads // len(new_files)
            for index in range(len(new_files))
        ]
        rows = pa.table(
            {
                "file_name": pa.array(new_files, pa.string()),
                "load_no": pa.array(load_numbers, pa.int32()),
            }
        )
        plan.append(plan.spark.createDataFrame(rows).coalesce(1))
