"""Tests for table maintenance: merges, upserts, history, exports, compaction and restatement."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import month, pmod, when

from tests import brute_force, odd_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_input_df,
    read_table,
    make_sale,
)
from tillhouse.marts import duckdb_sql as marts_sql
from tillhouse.marts.jobs import refresh_marts
from tillhouse.models.transactions import transactions_fact
from tillhouse.plans import (
    compaction,
    duckdb_sql,
    fact_merge,
    feed,
    jobs,
    restatement,
    upserts,
)
from tillhouse.quality.jobs import list_price_changes
from tillhouse.sources.inputs import read_staged
from tillhouse.sources.product_csv import parse_product_records
from tillhouse.storage.feeds import Feed
from tillhouse.storage.tables import Load, Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/table")


@pytest.fixture
def staged(spark):
    return lambda *rows: make_input_df(spark, "staged_transactions", list(rows))


def test_merge_applies_corrections_and_ignores_replayed_load(
    spark, tmp_path, table, staged
):
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    initial_df = staged(
        make_sale(1, "kept", 1, batch="2024-05-01"),
        make_sale(2, "cut", 1, 2),
        make_sale(3, "void", 3),
        make_sale(4, None, 4),
    )
    fact_merge.merge_load(initial_df, table, quarantine)
    may_files = table.read([date(2024, 5, 1)]).inputFiles()

    corrections_df = staged(
        make_sale(5, "cut", 7, batch="2024-07-01"),
        make_sale(6, "void", batch="2024-07-01"),
    )
    fact_merge.merge_load(corrections_df, table, quarantine)
    corrected_version = table.version
    fact_merge.merge_load(initial_df, table, quarantine)

    assert table.version == corrected_version
    assert table.read([date(2024, 5, 1)]).inputFiles() == may_files
    lines_df = fact_merge.merged_lines(table).select(
        "transaction_item_id", "total_price", "arrival_no"
    )
    assert_rows_equal(lines_df, [("kept-1", 1, 1), ("cut-1", 7, 5)])
    assert_rows_equal(quarantine.read().select("arrival_no"), [(4,)])


def test_customer_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df, second_df = (
        jobs.customers_dim_upsert(spark, odd_dir, str(tmp_path)).drop("action")
        for _ in range(2)
    )
    assert_rows_equal(second_df, first_df.collect())


def test_customer_history_is_unchanged_by_replayed_loads(spark, odd_dir, table):
    staged_df = read_staged(spark, odd_dir)
    for batch_df in (
        staged_df,
        staged_df.filter("batch_date < '2025-01-01'"),
        staged_df,
    ):
        upserts.update_customer_history(batch_df, table)
        assert_matches_sql(table.read(), duckdb_sql.CUSTOMERS_DIM_HISTORY, odd_dir)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_catalog_upsert_keeps_latest_record_per_product(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    products = {}
    for row in sorted(
        read_table(data_dir, "product_catalog"), key=lambda row: row["row_no"]
    ):
        *fields, color = (
            row[name] or ""
            for name in ("product_name", "brand", "price_inr", "primary_color")
        )
        products[row["product_id"]] = (*fields, color.strip('"') or "NA", None, "kept")
    existing_ids = set(products)
    for (
        file_name,
        _,
        product_id,
        name,
        brand,
        _,
        price,
        _,
        color,
    ) in brute_force.parse_csv_records(read_table(data_dir, "catalog_csv_lines")):
        products[product_id] = (
            name,
            brand,
            price,
            color,
            file_name,
            "replaced" if product_id in existing_ids else "inserted",
        )
    expected = [
        (product_id, *values) for product_id, values in products.items() if product_id
    ]

    assert_rows_equal(jobs.catalog_upsert(spark, data_dir, str(tmp_path)), expected)
    assert_rows_equal(
        jobs.catalog_upsert(spark, data_dir, str(tmp_path)).drop("action"),
        [row[:-1] for row in expected],
    )


def test_older_csv_file_does_not_overwrite_newer_records(spark, table):
    for file_name in ("2.csv", "1.csv"):
        lines = odd_rows.to_line_rows(
            {file_name: ["ProductID,Brand", f"p,from {file_name}"]}
        )
        upserts.upsert_catalog(
            parse_product_records(make_input_df(spark, "catalog_csv_lines", lines)),
            table,
        )
    assert_rows_equal(table.read().select("brand"), [("from 2.csv",)])


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_price_changes_are_tracked_per_product_across_files(
    spark, request, folder, crowded
):
    data_dir = request.getfixturevalue(folder)

    def parse_price(text):
        return (
            Decimal(text)
            if re.fullmatch(r" *[0-9]{1,8}(\.[0-9]{1,2})? *", text or "")
            else None
        )

    listings = sorted(
        read_table(data_dir, "product_catalog"), key=lambda row: row["row_no"]
    )
    prices = {row["product_id"]: parse_price(row["price_inr"]) for row in listings}
    expected = []
    for (
        file_name,
        line_no,
        product_id,
        *_,
        raw_price,
        _,
        _,
    ) in brute_force.parse_csv_records(read_table(data_dir, "catalog_csv_lines")):
        if product_id and (new_price := parse_price(raw_price)) is not None:
            old_price, prices[product_id] = prices.get(product_id), new_price
            if old_price not in (None, new_price):
                expected.append(
                    (
                        product_id,
                        file_name,
                        line_no,
                        old_price,
                        new_price,
                        float(new_price / old_price - 1) if old_price else None,
                    )
                )
    assert expected
    assert_rows_equal(list_price_changes(spark, data_dir), expected)


def test_export_appends_to_or_replaces_only_its_own_batches(spark, tmp_path, staged):
    export_feed = Feed(spark, f"{tmp_path}/export")
    feed.export_batches(
        staged(
            make_sale(1, "a", batch="2024-06-01"), make_sale(2, "b", batch="2024-06-02")
        ),
        export_feed,
    )
    feed.export_batches(
        staged(make_sale(3, "c", batch="2024-06-01")), export_feed, "append"
    )
    feed.export_batches(
        staged(make_sale(4, "d", batch="2024-06-02")), export_feed, "replace"
    )
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/export").select(F.day("batch_date"), "id"),
        [(1, "a"), (1, "c"), (2, "d")],
    )


def test_compaction_respects_target_file_size_and_preserves_rows(
    spark, medium_dir, table
):
    bucket = pmod(F.hash("arrival_no"), 100)
    day = when(bucket < 24, "20240101").when(bucket < 98, "20240229").otherwise("junk")
    table.append(
        transactions_fact(read_staged(spark, medium_dir).withColumn("date", day))
    )
    before_df = table.read()

    def count_files_per_month():
        return Counter(
            path.split("sale_month=")[1][:7] for path in table.read().inputFiles()
        )

    compaction.compact_fact(table, target_file_bytes=table.size() // 6)
    assert count_files_per_month() == {"2024-01": 2, "2024-02": 5, "__HIVE_": 1}
    compaction.compact_fact(table)
    assert set(count_files_per_month().values()) == {1}
    assert_rows_equal(table.read().drop("sale_month"), before_df.collect())


def test_restatement_rewrites_changed_months_and_removes_empty_groups(table, staged):
    closed_df = staged(
        make_sale(1, "a", 5, day="20240410"), make_sale(2, "b", 7, day="20240510")
    )
    restatement.restate_daily_revenue(staged(), closed_df, table, Load("closing"))
    april_files = table.read([date(2024, 4, 1)]).inputFiles()

    late_df = staged(
        make_sale(3, "a", 5, day="20240410"), make_sale(4, "b", 8, day="20240610")
    )
    changes_df = restatement.restate_daily_revenue(
        closed_df, late_df, table, Load("late")
    )
    assert_rows_equal(
        changes_df,
        [
            (date(2024, 5, 10), 12001, 1, 0, 7, 0),
            (date(2024, 6, 10), 12001, 0, 1, 0, 8),
        ],
    )
    assert_rows_equal(
        restatement.restate_daily_revenue(closed_df, late_df, table, Load("late")), []
    )
    assert_rows_equal(
        table.read().select(month("sale_date"), "transactions", "revenue"),
        [(4, 1, 5), (6, 1, 8)],
    )
    assert table.read([date(2024, 4, 1)]).inputFiles() == april_files


def test_refreshed_marts_match_standalone_reports(spark, odd_dir, tmp_path):
    for mart, _ in refresh_marts(spark, odd_dir, str(tmp_path)).collect():
        assert_matches_sql(
            Table(spark, f"{tmp_path}/{mart}").read(),
            getattr(marts_sql, mart.upper()),
            odd_dir,
        )
