"""Physical plan checks that keep the core models efficient at scale: few shuffles, pruned scans and no Python UDFs."""

import re

import pytest

from tillhouse.marts import revenue
from tillhouse.models import customers, pricing, products, transactions
from tillhouse.sources.documents import parse_lines
from tillhouse.sources.inputs import (
    read_baskets,
    read_catalog,
    read_input,
    read_rates,
    read_staged,
)
from tillhouse.sources.rates import materialize_daily_rates
from tillhouse.storage.scratch import bucketed


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan, operator_name):
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def priced_baskets(spark, data_dir):
    prices_df = products.list_prices(read_catalog(spark, data_dir))
    rates_df = materialize_daily_rates(read_rates(spark, data_dir))
    return pricing.price_baskets(read_baskets(spark, data_dir), prices_df, rates_df)


@pytest.mark.parametrize(
    "model, shuffles",
    [
        (transactions.flattened_items, 0),
        (transactions.document_lines, 0),
        (customers.phone_variants, 0),
        (transactions.transactions_fact, 1),
        (customers.customers_dim, 1),
    ],
)
def test_model_has_one_scan_expected_shuffles_and_no_joins(
    spark, small_dir, plan_of, model, shuffles
):
    plan = plan_of(model(read_staged(spark, small_dir)))
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, shuffles)
    assert "Join" not in plan


def test_revenue_report_prunes_nested_fields(spark, small_dir, plan_of):
    plan = plan_of(revenue.daily_store_revenue(read_staged(spark, small_dir)))
    assert (
        "items:array<struct<price:decimal(10,2)>>,customer:struct<id:bigint>>" in plan
    )
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert steps(plan, "Sort") == 0


def test_bucketed_input_avoids_shuffle_on_transaction_id(spark, small_dir, plan_of):
    staged_df = read_staged(spark, small_dir)
    id_partitioning = "hashpartitioning(transaction_id"
    assert id_partitioning in plan_of(revenue.daily_store_revenue(staged_df))
    with bucketed(staged_df, "id") as bucketed_df:
        assert id_partitioning not in plan_of(revenue.daily_store_revenue(bucketed_df))


def test_parsing_uses_no_shuffles_or_python_udfs(spark, small_dir, plan_of):
    plan = plan_of(parse_lines(read_input(spark, small_dir, "landed_lines")))
    assert "Exchange" not in plan and "Python" not in plan


def test_pricing_with_small_catalog_avoids_shuffle_and_explode(
    spark, small_dir, plan_of
):
    plan = plan_of(priced_baskets(spark, small_dir))
    assert (
        steps(plan, "Exchange"),
        steps(plan, "Generate"),
        steps(plan, "BroadcastHashJoin"),
    ) == (0, 0, 1)
    assert "_price_list" not in plan


def test_no_broadcast_above_size_threshold(spark, small_dir, plan_of, crowded):
    assert "Broadcast" not in plan_of(priced_baskets(spark, small_dir))
