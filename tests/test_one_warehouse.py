"""Integration tests for jobs that share a warehouse, where downstream jobs read upstream output."""

import json
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

import pytest

from tests import brute_force, odd_rows
from tests.support import (
    assert_rows_equal,
    failing_to_publish,
    write_landing_files,
    read_table,
    make_sale,
    write_table,
)
from tests.test_daily_run import write_daily_input
from tillhouse.marts.jobs import daily_store_revenue
from tillhouse.plans import file_jobs, jobs
from tillhouse.quality.jobs import star_schema_checks
from tillhouse.storage.warehouse import Warehouse


def make_document(transaction_id, sale_date, *prices, customer=1):
    items = [{"price": price} for price in prices]
    return {
        "id": transaction_id,
        "date": sale_date,
        "store_id": 1,
        "items": items,
        "customer": {"id": customer},
    }


def test_price_change_propagates_to_next_run_and_reports(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    for run_no, price in ((1, 100), (2, 200)):
        landing_dir = write_landing_files(
            tmp_path / "products",
            {f"{run_no}.csv": ["Price (INR),ProductID", f"{price},p0"]},
        )
        file_jobs.apply_product_csv(
            spark, landing_dir, warehouse_dir, [f"{run_no}.csv"]
        )
        data_dir = write_daily_input(
            tmp_path / f"day {run_no}",
            {"id": f"t{run_no}", "product_ids": ["p0", "never sold"]},
        )
        jobs.daily_run_end_to_end(spark, data_dir, warehouse_dir)
    expected = [(date(2024, 12, 30), 12002, 2, 4, 2, Decimal("4.95"), Decimal("3.30"))]
    assert_rows_equal(daily_store_revenue(spark, warehouse_dir), expected)
    checks_df = star_schema_checks(spark, data_dir, warehouse_dir=warehouse_dir).filter(
        "model = 'transactions_fact'"
    )
    assert_rows_equal(
        checks_df.select("checked_rows", "failing_rows").distinct(), [(4, 0)]
    )


@pytest.mark.parametrize("target", ["prod", "dev"])
def test_runs_before_and_after_catalog_update(spark, tmp_path, target):
    data_dir = write_daily_input(
        tmp_path / "data",
        {
            "id": "late",
            "date": "20250101",
            "product_ids": ["p0", "new"],
            "card_number": "11",
        },
        {"id": "early", "card_number": "22"},
        {"id": "unlisted", "product_ids": ["new"]},
        {"id": "unpriced", "date": "20250101", "product_ids": ["p1"]},
        {"id": "undated", "date": "2024"},
    )
    files = {
        "1.csv": ["ProductID,Price (INR)", "p0,8192", "new,1", "new,16384\r"],
        "2.csv": ["ProductID", "p1"],
    }
    write_table(data_dir, "catalog_csv_lines", odd_rows.to_line_rows(files))
    write_table(data_dir, "known_customers", [{"customer_id": 7}])
    fact_df = jobs.catalog_to_warehouse(
        spark, data_dir, str(tmp_path), target=target, custom_schema="shop"
    )

    # The dev target uses views, which do not persist customers, so each run starts from known_customers.
    late_prefix = 2, "late", "20250101", 9 if target == "prod" else 8
    assert_rows_equal(
        fact_df,
        [
            (1, "early", "20241230", 8, "p0", Decimal("1.65")),
            (*late_prefix, "p0", 1),
            (*late_prefix, "new", 2),
        ],
    )
    expected_rejects = [
        ("unlisted", "product"),
        ("unpriced", "product"),
        ("undated", "date"),
    ]
    assert_rows_equal(
        spark.table("staging.rejected_baskets").select("id", "reason"), expected_rejects
    )
    report_df = spark.table(
        "shop.daily_store_revenue"
        if target == "prod"
        else "shop.dev_daily_store_revenue"
    )
    assert_rows_equal(report_df.select("revenue"), [(Decimal("1.65"),), (3,)])


def test_two_runs_on_sample_data_match_python_reference(spark, small_dir):
    listings = sorted(
        read_table(small_dir, "product_catalog"), key=lambda row: row["row_no"]
    )
    initial_prices = {
        row["product_id"]: row["price_inr"] or ""
        for row in listings
        if row["product_id"] is not None
    }
    records = brute_force.parse_csv_records(read_table(small_dir, "catalog_csv_lines"))
    prices_by_run = {
        1: initial_prices,
        2: initial_prices
        | {
            product_id: price
            for _, _, product_id, *_, price, _, _ in records
            if product_id
        },
    }
    rates = dict(
        jobs.daily_cross_rates(spark, small_dir)
        .select("rate_date", "inr_to_cad")
        .dropna()
        .collect()
    )
    known_customers = [
        row
        for row in read_table(small_dir, "known_customers")
        if row["customer_id"] is not None
    ]
    id_by_card = {
        row["card_number"]: row["customer_id"]
        for row in sorted(known_customers, key=lambda row: -row["customer_id"])
    }
    new_ids = count(max(row["customer_id"] for row in known_customers) + 1)
    expected = []

    baskets = [
        (brute_force.parse_sale_date(row), row)
        for row in read_table(small_dir, "open_baskets")
    ]
    for run_no, _, day, row in sorted(
        (1 + (day.year > 2024), row["basket_no"], day, row)
        for day, row in baskets
        if day
    ):
        raw_prices = [
            prices_by_run[run_no].get(product_id, "")
            for product_id in row["product_ids"] or [None]
        ]
        if day in rates and all(
            re.fullmatch(r" *[0-9]{1,8}(\.[0-9]{1,2})? *", raw_price)
            for raw_price in raw_prices
        ):
            card = row["card_number"] or object()
            customer_id = (
                id_by_card[card]
                if card in id_by_card
                else id_by_card.setdefault(card, next(new_ids))
            )
            for product_id, raw_price in zip(row["product_ids"], raw_prices):
                price = (Decimal(raw_price) * rates[day]).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
                expected.append(
                    (run_no, row["id"], row["date"], customer_id, product_id, price)
                )
    assert_rows_equal(jobs.catalog_to_warehouse(spark, small_dir), expected)


def test_jobs_with_different_audit_columns_append_to_same_fact_table(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    write_table(tmp_path, "staged_transactions", [make_sale(1, "a", 5)])
    jobs.transactions_fact(spark, str(tmp_path), warehouse_dir)
    file_jobs.daily_load_run(
        spark,
        write_landing_files(
            tmp_path / "in", {"b.json": [json.dumps(make_document("b", "20240601", 6))]}
        ),
        warehouse_dir,
    )
    jobs.transactions_fact_append(spark, str(tmp_path), warehouse_dir)
    fact_df = spark.table("analytics.transactions_fact").select(
        "transaction_id", "file_name", "batch_date"
    )
    assert_rows_equal(
        fact_df,
        [("a", None, None), ("b", "b.json", None), ("a", None, date(2024, 6, 1))],
    )


def test_sales_report_is_independent_of_file_arrival_order_and_batching(
    spark, tmp_path
):
    files = {
        "2024-02-30/2024-06-01/a.json": [
            make_document("moved", "20240601", 1),
            make_document("kept", "20240601", 2, None),
        ],
        "2024-06-02/b.json": [
            [
                make_document("moved", "20240601", 3),
                make_document("moved", "20240602", 4, customer=None),
            ]
        ],
        "2024-06-03/faulty.json": [make_document("kept", "20240601", 99), 42],
        "undated/2024-06-04": [
            make_document("other", "20240603"),
            make_document(None, "20240603", 5),
            make_document("x", "junk", 5),
        ],
    }
    files = {name: list(map(json.dumps, lines)) for name, lines in files.items()}
    expected = [
        (date(2024, 6, 1), 1, 1, 2, 1, 2, date(2024, 6, 1)),
        (date(2024, 6, 2), 1, 1, 1, 0, 4, date(2024, 6, 2)),
        (date(2024, 6, 3), 1, 1, 0, 1, 0, None),
    ]
    warehouse_dir, (late_file, *initial_files) = str(tmp_path / "warehouse"), files
    landing_dir = write_landing_files(
        tmp_path / "in", {name: files[name] for name in initial_files}
    )
    with failing_to_publish("transactions_fact/_versions/000002"):
        file_jobs.files_to_sales_report(spark, landing_dir, warehouse_dir)
    write_landing_files(landing_dir, {late_file: files[late_file]})
    for _ in range(2):
        assert_rows_equal(
            file_jobs.files_to_sales_report(spark, landing_dir, warehouse_dir), expected
        )
    statuses_df = (
        Warehouse(spark, warehouse_dir)
        .table("analytics.load_report")
        .select("file_name", "status")
    )
    assert_rows_equal(
        statuses_df,
        [(name, "aborted" if "faulty" in name else "loaded") for name in files],
    )
    assert spark.table("analytics.transactions_fact").count() == 7
    assert_rows_equal(
        file_jobs.files_to_sales_report(
            spark,
            landing_dir,
            warehouse_dir,
            loads=1,
            target="dev",
            custom_schema="mine",
        ),
        expected,
    )
