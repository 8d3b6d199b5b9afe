"""Daily pipeline for loading point-of-sale baskets, landed files or already typed rows.

Each table records the `run_id` in the same commit as the run's rows, which makes runs idempotent:
rerunning with the same id resumes an interrupted run and is a no-op for a completed one.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.models.layout import BY_FILE, RunLayout
from tillhouse.plans.build import (
    DIMENSION,
    FACT,
    MODELS,
    Target,
    build_models,
    read_model,
)
from tillhouse.plans.feed import publish_feed
from tillhouse.plans.journal import extend_journal, journal_name
from tillhouse.plans.staging import FILE_STATUS, RAW_DATA, load_staging, stage_feed
from tillhouse.schemas import INPUT_SCHEMAS, MONEY
from tillhouse.session import run_concurrently
from tillhouse.storage.feeds import Feed
from tillhouse.storage.tables import Load
from tillhouse.storage.warehouse import Warehouse

REJECTED_BASKETS = "rejected_baskets"
LOAD_REPORT = "load_report"
BOOTSTRAP_LOAD = Load("adopted")


def run_daily_pipeline(
    warehouse: Warehouse,
    baskets_df: DataFrame,
    catalog: DataFrame,
    rate_documents_df: DataFrame,
    *,
    feed_location: str | None = None,
    target: Target = "prod",
    run_id: str | None = None,
    batch_date: date | None = None,
) -> None:
    """Price the open baskets, publish and stage the feed, and build the dimension and fact models.

    New customer ids continue from the stored dimension, if it exists. Baskets that can't be priced are appended
    to `rejected_baskets`. The run is recorded in the journal under `batch_date`, which defaults to today.
    """
    load = Load.of_run(run_id)
    feed = Feed(warehouse.spark, feed_location or f"{warehouse.root}/feed")

    def write_rejected(rejected_df: DataFrame) -> None:
        warehouse.append(
            warehouse.source_name(REJECTED_BASKETS),
            rejected_df.withColumn("run_id", lit(load.name)),
            load,
        )

    def publish_and_stage() -> None:
        dimension_df = warehouse.stored(warehouse.model_name(DIMENSION)).read_or_empty(
            INPUT_SCHEMAS["known_customers"]
        )
        publish_feed(
            baskets_df, catalog, rate_documents_df, dimension_df, feed, write_rejected
        )
        stage_feed(warehouse, feed, load)

    _stage_and_build(
        warehouse, load, publish_and_stage, target, MODELS, batch_date or date.today()
    )


def load_files(
    warehouse: Warehouse,
    landing_path: str,
    files: Sequence[str] | None = None,
    *,
    target: Target = "prod",
    run_id: str | None = None,
    batch_date: date | None = None,
) -> DataFrame:
    """Stage landed files, build the models and return a load report with one row per file.

    Each file is treated as a separate run, but all are processed in one pass. An invalid file is aborted and
    affects neither model. For 'prod', the report is also appended to the `load_report` table. The journal
    uses `batch_date` for files that are not in a dated directory.
    """
    load = Load.of_run(run_id)
    report_name = warehouse.model_name(LOAD_REPORT)
    if target == "dev" or not warehouse.stored(report_name).has_applied(load):
        stage_fn = partial(load_staging, warehouse, landing_path, files, load=load)
        _stage_and_build(
            warehouse, load, stage_fn, target, MODELS, batch_date, needs_staging=True
        )
        if target == "dev":
            return _build_load_report(
                warehouse,
                {
                    model: warehouse.table(warehouse.model_name(model))
                    for model in MODELS
                },
            )
        loaded_dfs = {
            model: warehouse.stored(warehouse.model_name(model)).read_load(load)
            for model in MODELS
        }
        warehouse.append(report_name, _build_load_report(warehouse, loaded_dfs), load)
    return warehouse.stored(report_name).read_load(load)


def load_model(
    warehouse: Warehouse,
    landing_path: str,
    model: str,
    files: Sequence[str] | None = None,
    target: Target = "prod",
    run_id: str | None = None,
) -> DataFrame:
    """Stage the files as in `load_files`, but build only the given model and return its table or view.

    Aborted files are listed in the staging schema's `file_status`.
    """
    load = Load.of_run(run_id)
    stage_fn = partial(load_staging, warehouse, landing_path, files, load=load)
    _stage_and_build(warehouse, load, stage_fn, target, [model], date.today())
    return read_model(warehouse, model, BY_FILE)


def load_rows(
    warehouse: Warehouse,
    run_id: str,
    df: DataFrame | None,
    layout: RunLayout,
    models: Sequence[str] = MODELS,
) -> None:
    """Stage typed rows and append to the models. If `df` is None, resume an interrupted run from stored data."""
    load = Load(run_id)
    pending = pending_models(warehouse, load, models)
    if pending and not _resume_staging(warehouse, load):
        if df is None:
            raise ValueError(
                f"staging doesn't hold run {run_id}; start it again with its rows"
            )
        warehouse.replace(warehouse.source_name(RAW_DATA), df, load)
    build_models(warehouse, layout, "prod", pending, load)


def bootstrap_dimension(
    warehouse: Warehouse, customers_df: DataFrame, run_columns: dict[str, str]
) -> None:
    """Seed the dimension from an existing one, at most once, with `run_columns` (name to type) set to null."""
    null_run_columns = (
        lit(None).cast(dtype).alias(name) for name, dtype in run_columns.items()
    )
    seed_df = customers_df.select(*null_run_columns, "*")
    warehouse.append(
        warehouse.model_name(DIMENSION),
        seed_df,
        BOOTSTRAP_LOAD,
        may_add=list(run_columns),
    )


def pending_models(
    warehouse: Warehouse, load: Load, models: Sequence[str] = MODELS
) -> list[str]:
    """Return the models missing this load. Register the rest in the catalog, in case the run stopped before that step."""
    pending = []
    for model in models:
        name = warehouse.model_name(model)
        table = warehouse.stored(name)
        if table.has_applied(load):
            warehouse.register_appended(name, table)
        else:
            pending.append(model)
    return pending


def _stage_and_build(
    warehouse: Warehouse,
    load: Load,
    stage_fn: Callable[[], object],
    target: Target,
    models: Sequence[str],
    batch_date: date | None,
    needs_staging: bool = False,
) -> None:
    """Execute a run's remaining steps. For 'prod', loads appended to the fact table are also appended to the journal."""
    pending = pending_models(warehouse, load, models) if target == "prod" else models
    steps = (
        [partial(build_models, warehouse, BY_FILE, target, pending, load)]
        if pending
        else []
    )
    if (
        target == "prod"
        and FACT in models
        and not warehouse.stored(journal_name(warehouse)).has_applied(load)
    ):
        steps.append(
            partial(
                extend_journal, warehouse, journal_name(warehouse), load, batch_date
            )
        )
    if (steps or needs_staging) and not _resume_staging(warehouse, load):
        stage_fn()
    run_concurrently(warehouse.spark, *steps)


def _resume_staging(warehouse: Warehouse, load: Load) -> bool:
    """Return whether the staging table still contains this load, and if so register it in the catalog."""
    name = warehouse.source_name(RAW_DATA)
    table = warehouse.stored(name)
    if table.holds(load):
        warehouse.register_replaced(name, table)
    return table.holds(load)


def _build_load_report(
    warehouse: Warehouse, loaded_dfs: dict[str, DataFrame]
) -> DataFrame:
    metrics = {
        RAW_DATA: {"staged_rows": count("*")},
        DIMENSION: {"dim_customers": count_distinct("customer_id")},
        FACT: {"fact_rows": count("*"), "revenue": F.sum("item_price").cast(MONEY)},
    }
    report_df = warehouse.table(warehouse.source_name(FILE_STATUS)).select(
        "file_name", "status", "first_error_line"
    )
    for table_name, df in {
        RAW_DATA: warehouse.table(warehouse.source_name(RAW_DATA)),
        **loaded_dfs,
    }.items():
        file_metrics_df = df.groupBy("file_name").agg(
            *(metric.alias(name) for name, metric in metrics[table_name].items())
        )
        report_df = report_df.join(file_metrics_df, "file_name", "left").fillna(
            0, list(metrics[table_name])
        )
    return report_df
