"""Streaming jobs produce the same tables regardless of micro-batch boundaries, failures and restarts."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, odd_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    write_landing_files,
    make_sale,
    settings,
    write_table,
)
from tillhouse.session import BROADCAST_BYTES
from tillhouse.sources.documents import PARSE_ERROR_TYPES
from tillhouse.sources.inputs import stream_input
from tillhouse.storage.changelog import ChangeLog
from tillhouse.storage.files import SharedPath
from tillhouse.streaming import duckdb_sql, ingest, jobs, revenue
from tillhouse.streaming.runtime import StreamJob

TABLES = odd_rows.tables()


@pytest.fixture
def folders(tmp_path):
    """Return an input directory seeded with the static tables, and an output directory for the job."""
    for name in ("product_catalog", "rate_documents"):
        write_table(tmp_path / "data", name, TABLES[name])
    return str(tmp_path / "data"), str(tmp_path / "out")


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after it publishes its first table, but before it commits its checkpoint."""
    original_publish = SharedPath.create_text

    def publish_then_fail(path, text):
        original_publish(path, text)
        raise OSError("the process went away")

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(SharedPath, "create_text", publish_then_fail)
            job(*args)

    return run


@pytest.mark.parametrize(
    "job, source",
    [
        (jobs.stream_customers_upsert, "staged_transactions"),
        (jobs.stream_store_revenue, "staged_transactions"),
        (jobs.stream_card_velocity, "staged_transactions"),
        (jobs.stream_customer_spells, "staged_transactions"),
        (jobs.stream_basket_pricing, "open_baskets"),
    ],
)
def test_failed_micro_batch_is_applied_exactly_once(spark, folders, crash, job, source):
    data_dir, _ = folders
    write_table(data_dir, source, TABLES[source][::2])
    job(spark, *folders)
    write_table(data_dir, source, TABLES[source][1::2], files=2)
    crash(job, spark, *folders)
    assert_matches_sql(
        job(spark, *folders), getattr(duckdb_sql, job.__name__.upper()), data_dir
    )


def test_card_velocity_respects_broadcast_threshold(
    spark, folders, monkeypatch, capsys
):
    # The card numbers are synthetic. Both are used on three days, but the second has only two distinct transaction IDs.
    payments = [
        ("41", "a"),
        ("41", "b"),
        ("41", "c"),
        ("42", "d"),
        ("42", "e"),
        ("42", "e"),
    ]
    rows = [
        make_sale(n, txn_id, day=f"2024060{1 + n % 3 * 3}", card_number=card)
        for n, (card, txn_id) in enumerate(payments)
    ]
    write_table(folders[0], "staged_transactions", rows)
    upsert = ChangeLog.upsert
    monkeypatch.setattr(
        ChangeLog,
        "upsert",
        lambda log, alerts, load: alerts.explain() or upsert(log, alerts, load),
    )
    with settings(spark, {BROADCAST_BYTES: "0"}):
        assert_rows_equal(
            jobs.stream_card_velocity(spark, *folders), [("41", date(2024, 6, 1), 3, 1)]
        )
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_streaming_fact_deduplicates_across_restarts(spark, folders):
    (data_dir, out), rows = folders, TABLES["staged_transactions"]
    for batch in (rows[::2], rows):
        write_table(data_dir, "staged_transactions", batch)
        fact_df = jobs.stream_transactions_fact(spark, data_dir, out)
    assert_matches_sql(fact_df, duckdb_sql.STREAM_TRANSACTIONS_FACT, data_dir)
    null_id_df = StreamJob(spark, f"{out}/live_fact").read_files(ingest.ROWS_WITHOUT_ID)
    assert_matches_sql(
        null_id_df, "FROM staged_transactions WHERE id IS NULL", data_dir
    )


def test_lines_are_staged_or_quarantined_exactly_once_after_crash(
    spark, folders, crash
):
    (data_dir, out), lines = folders, TABLES["landed_lines"]
    write_table(data_dir, "landed_lines", lines[::2])
    crash(jobs.stream_landed_ingest, spark, data_dir, out)
    write_table(data_dir, "landed_lines", lines[1::2])
    staged = jobs.stream_landed_ingest(spark, data_dir, out)
    assert_rows_equal(
        staged,
        [
            brute_force.project_row(row, *staged.columns)
            for row in brute_force.build_staged_rows(lines)
        ],
    )
    quarantine_df = (
        StreamJob(spark, f"{out}/landed_ingest").table(ingest.QUARANTINE).read()
    )
    expected = [
        (error_type, line)
        for error_type in PARSE_ERROR_TYPES
        for line in odd_rows.LINES[error_type]
    ]
    assert_rows_equal(quarantine_df.select("reason", "line"), expected)


def test_landing_files_are_ingested_incrementally(spark, tmp_path):
    for day in ("day 1", "day 2"):
        files = {
            name: lines
            for name, lines in odd_rows.JSON_FILES.items()
            if name.startswith(day)
        }
        staged = jobs.stream_landing_folder(
            spark,
            write_landing_files(tmp_path / "landing", files),
            str(tmp_path / "out"),
        )
    assert_rows_equal(staged, brute_force.build_staged_rows(TABLES["landed_lines"]))


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, folders):
    data_dir, out = folders
    job = StreamJob(spark, out, interval="100 milliseconds")
    write_table(data_dir, "staged_transactions", [make_sale(1, "a", name="Old")])
    ingest.upsert_customers(job, stream_input(spark, data_dir, "staged_transactions"))
    (query,) = job.queries
    try:
        query.processAllAvailable()
        write_table(data_dir, "staged_transactions", [make_sale(2, "b", name="New")])
        query.processAllAvailable()
    finally:
        job.stop()
    assert not query.isActive
    assert_rows_equal(
        ingest.read_current_customers(job).select("first_name"), [("New",)]
    )


def test_store_revenue_applies_on_time_correction_and_quarantines_late_one(
    spark, folders
):
    data_dir, out = folders
    original = make_sale(1, "a", 5, day="20240603", batch="2024-06-10")
    on_time_correction = make_sale(
        2, "a", 6, day="20240805", batch="2024-08-05", store=2
    )
    late_correction = make_sale(3, "a", 9, day="20240805", batch="2024-08-13")
    for rows in ([original], [on_time_correction, late_correction]):
        write_table(data_dir, "staged_transactions", rows)
        weekly_df = jobs.stream_store_revenue(spark, data_dir, out)
    assert_rows_equal(
        weekly_df.withColumn("week_start", weekly_df.week_start.cast("string")),
        [("2024-08-05", 2, 1, 6)],
    )
    assert_rows_equal(
        StreamJob(spark, f"{out}/live_revenue")
        .read_files(revenue.LATE_ROWS)
        .select("arrival_no"),
        [(3,)],
    )


def test_late_sale_merges_sessions_without_double_counting_shared_transaction(
    spark, folders
):
    (data_dir, out), arrival_nos = folders, count()
    for batch in ([("a", "20240601"), ("a", "20240629")], [("b", "20240615")]):
        write_table(
            data_dir,
            "staged_transactions",
            [make_sale(next(arrival_nos), txn_id, day=day) for txn_id, day in batch],
        )
        sessions = jobs.stream_customer_spells(spark, data_dir, out)
    assert_rows_equal(
        sessions.selectExpr(
            "day(first_date)", "day(last_date)", "active_days", "transactions"
        ),
        [(1, 29, 3, 2)],
    )
