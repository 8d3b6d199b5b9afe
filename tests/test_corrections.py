"""Tests for updates to stored data: batch withdrawal, erasure, the wide table and incremental load cost."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    failing_to_publish,
    make_input_df,
    make_sale,
    write_table,
)
from tillhouse.plans import duckdb_sql, fact_merge, jobs, upserts
from tillhouse.plans.erasure import ErasableTable
from tillhouse.storage.tables import Table
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.jobs import stream_card_velocity


def list_version_files(root_dir):
    return sorted(Path(root_dir).rglob("_versions/*.json"))


def find_files_containing(root_dir, text):
    return [
        path
        for path in Path(root_dir).rglob("part-*.parquet")
        if text in str(pq.ParquetFile(path).read().to_pylist())
    ]


def test_batch_withdrawal_is_resumable_and_order_independent(spark, tmp_path):
    rows = [
        make_sale(n, "twice corrected", n, n, batch=f"2024-06-0{n}", customer=n)
        for n in (1, 2, 3)
    ]
    rows += [
        make_sale(4, "only bad", 4, batch="2024-06-02"),
        make_sale(5, "mended", 5, batch="2024-06-03"),
    ]
    write_table(
        tmp_path,
        "staged_transactions",
        [*rows, make_sale(6, "mended", batch="2024-06-04")],
    )
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    with failing_to_publish("journal/_versions/000002"):
        jobs.withdraw_batches(*job_args, date(2024, 6, 3), date(2024, 6, 3))
    for day in (3, 2):
        jobs.withdraw_batches(*job_args, date(2024, 6, day), date(2024, 6, day))
    versions = list_version_files(tmp_path)
    outcomes_df = jobs.withdraw_batches(*job_args, date(2024, 6, 2), date(2024, 6, 3))

    assert list_version_files(tmp_path) == versions
    restored = ("twice corrected", "restored", 1, 1, 2, 2)
    assert_rows_equal(
        outcomes_df,
        [
            restored,
            ("only bad", "removed", None, None, 0, 0),
            ("mended", "kept", 6, 7, 0, 0),
        ],
    )
    assert_rows_equal(spark.table("staging.journal").select("arrival_no"), [(1,), (6,)])


def test_erasure_purges_pii_from_files_written_by_current_application(
    spark, tmp_path, monkeypatch
):
    # Synthetic customer data.
    rows = [
        make_sale(1, "a", 5, customer=1, name="Ann Asks"),
        make_sale(2, "b", 6, customer=2, name="Bob Later"),
    ]
    rows += [
        make_sale(3, "c", 7, batch="2024-07-01", customer=3),
        make_sale(4, "d", batch="2024-08-01", customer=1, name="A. Asks"),
    ]
    write_table(tmp_path, "staged_transactions", rows)
    write_table(tmp_path, "known_customers", [{"customer_id": 1, "last_name": "Asks"}])
    write_table(tmp_path, "erasure_requests", [{"request_no": 1, "customer_id": 1}])
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    with failing_to_publish("history/_versions/000002"):
        jobs.erase_customers(spark, data_dir, output_dir)
    assert find_files_containing(output_dir, "Asks")
    assert_matches_sql(
        jobs.erase_customers(spark, data_dir, output_dir),
        duckdb_sql.ERASE_CUSTOMERS,
        data_dir,
    )
    assert not find_files_containing(output_dir, "Asks")
    assert_rows_equal(
        spark.table("staging.journal").select("customer.name").dropna(),
        [("Bob Later",)],
    )
    versions = list_version_files(f"{output_dir}/staging")
    jobs.erase_customers(spark, data_dir, output_dir)
    assert list_version_files(f"{output_dir}/staging") == versions

    # Simulate a later application, which owns none of the existing files.
    monkeypatch.setattr(ErasableTable, "_made", {})
    write_table(tmp_path, "erasure_requests", [{"request_no": 2, "customer_id": 2}])
    assert_matches_sql(
        jobs.erase_customers(spark, data_dir, output_dir),
        duckdb_sql.ERASE_CUSTOMERS,
        data_dir,
    )
    dirs_to_delete = {
        row.folder
        for row in Table(spark, f"{output_dir}/folders_to_destroy").read().collect()
    }
    assert dirs_to_delete and all(
        f"file:{path}".startswith(tuple(dirs_to_delete))
        for path in find_files_containing(output_dir, "Later")
    )


def test_wide_table_applies_corrections_and_address_changes_to_affected_months_only(
    spark, tmp_path
):
    initial_rows = [
        make_sale(1, "quiet", 1, batch="2024-04-01", customer=1),
        make_sale(2, "moved", 2, batch="2024-05-01", address="old"),
    ]
    write_table(
        tmp_path,
        "staged_transactions",
        [*initial_rows, make_sale(3, "void", 3, customer=None)],
    )
    write_table(
        tmp_path,
        "product_catalog",
        [{"row_no": 1, "product_id": "p0", "brand": "Acme"}],
    )
    job_args = spark, str(tmp_path), str(tmp_path / "out")
    april_files = [
        path
        for path in jobs.sales_wide_table(*job_args).inputFiles()
        if "2024-04" in path
    ]

    write_table(
        tmp_path,
        "staged_transactions",
        [make_sale(4, "void", batch="2025-01-01", address="new")],
    )
    with failing_to_publish("deliveries/_versions/000002"):
        jobs.sales_wide_table(*job_args)
    jobs.sales_wide_table(*job_args)
    versions = list_version_files(tmp_path)
    wide_df = jobs.sales_wide_table(*job_args)
    assert_rows_equal(
        wide_df.select("transaction_id", "brand", "address"),
        [("quiet", "Acme", None), ("moved", "Acme", "new")],
    )
    assert list_version_files(tmp_path) == versions and set(april_files) < set(
        wide_df.inputFiles()
    )


def test_daily_merge_rewrites_only_affected_partitions(spark, tmp_path):
    fact, quarantine = (
        Table(spark, f"{tmp_path}/{name}") for name in ("fact", "quarantine")
    )
    initial_rows = [
        make_sale(n, f"t{n}", 1, batch=f"2024-06-{1 + n % 20:02}") for n in range(200)
    ]
    incremental_rows = [
        make_sale(500, "t3", 2, batch="2024-06-21"),
        make_sale(501, "new", 2, batch="2024-06-21"),
    ]
    for rows in (initial_rows, incremental_rows):
        fact_merge.merge_load(
            make_input_df(spark, "staged_transactions", rows), fact, quarantine
        )
    assert fact.read().count() == 201
    assert spark.read.parquet(f"{tmp_path}/fact/{max(fact.commits())}").count() == 11


def test_restatement_processes_new_batches_incrementally(spark, tmp_path):
    def restate(*rows):
        write_table(tmp_path, "staged_transactions", list(rows))
        changes_df = jobs.late_revenue_restatement(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return changes_df.select("old_revenue", "new_revenue")

    assert_rows_equal(
        restate(make_sale(1, "a", 5), make_sale(2, "b", 7, batch="2025-01-02")),
        [(5, 12)],
    )
    assert_rows_equal(restate(make_sale(3, "c", 9, batch="2025-01-03")), [(12, 21)])
    assert_rows_equal(restate(), [])
    assert_rows_equal(
        Table(spark, f"{tmp_path}/out/restated_revenue").read().select("revenue"),
        [(21,)],
    )


def test_reprocessed_batch_with_new_row_updates_existing_history_version(
    spark, tmp_path
):
    history = Table(spark, str(tmp_path))
    rows = [make_sale(1, "a", name="Old"), make_sale(2, "b", name="New")]
    for batch in (rows[:1], rows):
        upserts.update_customer_history(
            make_input_df(spark, "staged_transactions", batch), history
        )
    assert_rows_equal(
        history.read().select("version", "name", "valid_to"), [(1, "New", None)]
    )


def test_card_velocity_deduplicates_sales_without_state_store(spark, tmp_path):
    for n, day in enumerate(["20240531", "20240606", "20240603"]):
        write_table(
            tmp_path,
            "staged_transactions",
            [make_sale(n, f"t{n}", day=day, card_number="4 2")] * 2,
        )
        alerts_df = stream_card_velocity(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows_equal(alerts_df, [("42", date(2024, 5, 31), 3, 1)])
    assert Table(spark, f"{tmp_path}/out/card_velocity/card_sales").read().count() == 3
    assert not list(tmp_path.rglob("state"))


def test_append_registers_only_new_partition(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path))
    statements = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    for _ in range(5):
        warehouse.append("growing.numbers", spark.range(1))
    assert [
        statement.count("PARTITION (")
        for statement in statements
        if " ADD " in statement
    ] == [1] * 5
    assert spark.table("growing.numbers").count() == 5
