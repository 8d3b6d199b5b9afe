"""Build the dimension and fact models from the current contents of the staging table."""

from collections.abc import Sequence
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame

from tillhouse.models import views
from tillhouse.models.customers import DIM_COLUMNS, customers_dim
from tillhouse.models.layout import RunLayout
from tillhouse.models.transactions import FACT_COLUMNS, transactions_fact
from tillhouse.plans.compaction import with_sale_month
from tillhouse.plans.staging import RAW_DATA
from tillhouse.session import get_shuffle_partitions, run_concurrently
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.tables import Load
from tillhouse.storage.warehouse import Warehouse, quote_identifier

DIMENSION = "customers_dim"
FACT = "transactions_fact"
MODELS = (DIMENSION, FACT)

Target = Literal["dev", "prod"]

_MODEL_BUILDERS = {DIMENSION: customers_dim, FACT: transactions_fact}
_MODEL_COLUMNS = {DIMENSION: DIM_COLUMNS, FACT: FACT_COLUMNS}


def build_models(
    warehouse: Warehouse,
    layout: RunLayout,
    target: Target = "prod",
    models: Sequence[str] = MODELS,
    load: Load | None = None,
) -> None:
    """Create the models as views over staging for 'dev', or append to their tables for 'prod'.

    Helper models are views for both targets. Without a `load`, appends are not idempotent.
    The models are independent and are built concurrently; if one fails, the other still completes.
    A compacted fact table keeps its monthly partitioning.
    """
    if target not in get_args(Target) or not set(models) <= set(MODELS):
        raise ValueError(f"can't build {list(models)} for target {target!r}")
    staging_name = warehouse.source_name(RAW_DATA)

    def build_model(model: str) -> None:
        name = warehouse.model_name(model)
        if target == "dev":
            warehouse.create_view(
                name,
                _model_view_sql(
                    model,
                    quote_identifier(staging_name),
                    layout,
                    get_shuffle_partitions(warehouse.spark),
                ),
            )
            return
        with scratch_scope():
            model_df = _MODEL_BUILDERS[model](warehouse.table(staging_name), layout)
            if warehouse.stored(name).version.partition_by == "sale_month":
                model_df = with_sale_month(model_df).hint("rebalance", "sale_month")
            warehouse.append(name, model_df, load, may_add=layout.run)

    def create_helper_views(model: str) -> None:
        for view_name, query in _helper_views(
            model, quote_identifier(staging_name), layout
        ).items():
            warehouse.create_view(warehouse.model_name(view_name), query)

    run_concurrently(
        warehouse.spark,
        *(
            partial(step, model)
            for model in models
            for step in (build_model, create_helper_views)
        ),
    )


def read_model(warehouse: Warehouse, model: str, layout: RunLayout) -> DataFrame:
    """Read a model with this layout's run columns, omitting any that other run layouts added to its table."""
    return warehouse.table(warehouse.model_name(model)).select(
        *layout.run, *_MODEL_COLUMNS[model]
    )


def _model_view_sql(
    model: str, staging_name: str, layout: RunLayout, num_partitions: int
) -> str:
    if model == DIMENSION:
        return views.customers_dim_view(staging_name, layout)
    return views.transactions_fact_view(staging_name, layout, num_partitions)


def _helper_views(model: str, staging_name: str, layout: RunLayout) -> dict[str, str]:
    if model == DIMENSION:
        return views.phone_views(staging_name)
    return {"flattened_items_array": views.flattened_items_view(staging_name, layout)}
