"""Tests for the daily point-of-sale basket pipeline: feed publishing, ID allocation across days and restarts."""

import json
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_input_df,
    make_sale,
    write_table,
)
from tillhouse.models.layout import ONE_LOAD
from tillhouse.plans import daily, duckdb_sql, jobs
from tillhouse.plans.build import DIMENSION, FACT, build_models
from tillhouse.sources.inputs import read_staged
from tillhouse.storage.files import SharedPath
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse


def write_daily_input(data_dir, *baskets):
    """Write baskets, products and rates (no dimension) and return the path. Baskets default to one synthetic customer."""
    defaults = {
        "date": "20241230",
        "product_ids": ["p0"],
        "name": "Zoé Li",
        "address": "1 rue A\nQuébec",
    }
    write_table(
        data_dir,
        "open_baskets",
        [defaults | {"basket_no": n} | basket for n, basket in enumerate(baskets)],
    )
    write_table(data_dir, "product_catalog", odd_rows.product_catalog())
    write_table(data_dir, "rate_documents", odd_rows.rate_documents())
    return str(data_dir)


def test_feed_is_plain_json_and_rejected_baskets_are_reported(spark, tmp_path):
    invalid_baskets = {
        "empty": {"product_ids": []},
        "date": {"date": "20240230"},
        "rate": {"date": "20241215"},
        "product": {"product_ids": ["p0", "p2"]},
    }
    data_dir = write_daily_input(
        tmp_path / "data",
        *({"id": reason} | overrides for reason, overrides in invalid_baskets.items()),
        {"id": "a"},
    )
    jobs.produce_transaction_feed(spark, data_dir, str(tmp_path))

    (line,) = b"".join(
        part.read_bytes() for part in Path(tmp_path, "feed").rglob("part-*")
    ).splitlines()
    assert "Zoé".encode() in line
    contact = {
        "email": "ZoéLi@email.com",
        "address": "1 rue A, Québec",
        "phone": None,
        "card_number": None,
    }
    assert json.loads(line) == {
        "id": "a",
        "date": "20241230",
        "store_id": 12001,
        "items": [{"product_id": "p0", "price": 1.65}],
        "customer": {"id": 1, "name": "Zoé Li", **contact},
    }
    rejected_df = Table(spark, f"{tmp_path}/rejected_baskets").read()
    assert_rows_equal(
        rejected_df.select("id", "reason"),
        [(reason, reason) for reason in invalid_baskets],
    )


def test_customer_id_sequence_continues_across_days_after_failed_run(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "warehouse")
    monday_dir = write_daily_input(
        tmp_path / "monday",
        {"id": "a", "card_number": "22"},
        {"id": "b", "card_number": "11"},
    )
    tuesday_dir = write_daily_input(
        tmp_path / "tuesday",
        {"id": "c", "card_number": None},
        {"id": "d", "card_number": "11"},
    )
    jobs.daily_run_end_to_end(spark, monday_dir, output_dir, run_id="monday")

    original_create_text = SharedPath.create_text

    def fail_on_fact_publish(path, text):
        if FACT in str(path):
            raise OSError("storage went away")
        original_create_text(path, text)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "create_text", fail_on_fact_publish)
        jobs.daily_run_end_to_end(spark, tuesday_dir, output_dir, run_id="tuesday")
    warehouse = Warehouse(spark, output_dir)
    assert warehouse.table("analytics.transactions_fact").count() == 2

    for _ in range(2):
        fact_df = jobs.daily_run_end_to_end(
            spark, tuesday_dir, output_dir, run_id="tuesday"
        )
    assert_rows_equal(
        fact_df.select("transaction_id", "customer_id"),
        [("a", 1), ("b", 2), ("c", 3), ("d", 2)],
    )
    assert_rows_equal(
        warehouse.table("analytics.customers_dim").select("customer_id"),
        [(1,), (2,), (3,), (2,)],
    )
    assert_rows_equal(
        spark.read.json(f"{output_dir}/feed").select("id"), [("c",), ("d",)]
    )


def test_incomplete_run_cannot_resume_from_rows_staged_by_another_run(spark):
    warehouse = Warehouse.at(spark, None)
    staged_df = make_input_df(spark, "staged_transactions", [make_sale(1, "a", 5)])
    daily.load_rows(warehouse, "monday", staged_df, ONE_LOAD, models=[DIMENSION])
    daily.load_rows(warehouse, "tuesday", staged_df, ONE_LOAD)
    with pytest.raises(ValueError, match="monday"):
        daily.load_rows(warehouse, "monday", None, ONE_LOAD)


def test_runs_append_to_fact_after_compaction(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def run_load(run_id, *days):
        rows = [make_sale(n, f"{run_id} {n}", 5, day=day) for n, day in enumerate(days)]
        daily.load_rows(
            warehouse,
            run_id,
            make_input_df(spark, "staged_transactions", rows),
            ONE_LOAD,
            models=[FACT],
        )

    run_load("monday", "20240601", "junk")
    jobs.compact_warehouse_fact(spark, str(tmp_path))
    run_load("tuesday", "20240602", "20240702")
    run_load("monday", "20240601", "junk")
    expected = [("monday 0", 6), ("monday 1", None), ("tuesday 0", 6), ("tuesday 1", 7)]
    for fact_df in (
        spark.table("analytics.transactions_fact"),
        warehouse.stored("analytics.transactions_fact").read(),
    ):
        assert_rows_equal(
            fact_df.selectExpr("transaction_id", "month(sale_month)"), expected
        )


def test_views_write_no_files_and_match_table_results(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), custom_schema="sandbox")
    staged_df = read_staged(spark, odd_dir)
    warehouse.replace("staging.raw_data", staged_df.limit(0))
    build_models(warehouse, ONE_LOAD, "dev")
    warehouse.replace("staging.raw_data", staged_df)

    assert [table.tableType for table in spark.catalog.listTables("sandbox")] == [
        "VIEW"
    ] * 7
    assert not list((tmp_path / "sandbox").iterdir())
    for model in ("transactions_fact", "customers_dim", "flattened_items_array"):
        view_df = spark.table(f"sandbox.{model}").drop("arrival_no")
        assert_matches_sql(
            view_df, getattr(duckdb_sql, model.removesuffix("_array").upper()), odd_dir
        )
    helper_model_columns = {
        "extensions": "extension",
        "format_phone": "phone",
        "format_phone_with_extension": "with_extension AS phone",
        "format_phone_without_extension": "without_extension AS phone",
    }
    for model, column in helper_model_columns.items():
        statement = (
            f"SELECT transaction_id, {column} FROM ({duckdb_sql.PHONE_VARIANTS})"
        )
        assert_matches_sql(spark.table(f"sandbox.{model}"), statement, odd_dir)


def test_customer_ids_start_at_one_when_dimension_is_missing_or_empty(
    spark, tmp_path, empty_dir
):
    for data_dir in (str(tmp_path), empty_dir):
        assert_rows_equal(jobs.max_customer_id(spark, data_dir), [(0, 1)])


def test_customers_are_matched_on_custom_natural_key(spark, tmp_path):
    data_dir = write_daily_input(
        tmp_path, *({"id": "a", "phone": phone} for phone in ("1", "2", "", "2", ""))
    )
    write_table(
        data_dir,
        "known_customers",
        [{"customer_id": 9, "phone": "1"}, {"customer_id": 4, "phone": "1"}],
    )
    expected = [
        (0, 4, "known"),
        (1, 10, "new"),
        (2, 11, "new"),
        (3, 10, "returning"),
        (4, 12, "new"),
    ]
    assert_rows_equal(
        jobs.allocate_customer_ids(spark, data_dir, natural_key="phone"), expected
    )


def test_dates_without_exchange_rate_are_reported(spark, tmp_path):
    days = ("20241230", "20241215", "20241215", "junk")
    jobs.convert_currency(
        spark,
        write_daily_input(tmp_path, *({"id": "a", "date": day} for day in days)),
        str(tmp_path),
    )
    report_df = Table(spark, f"{tmp_path}/days_without_rate").read()
    assert_rows_equal(
        report_df.selectExpr("string(rate_date)", "baskets"), [("2024-12-15", 2)]
    )
