"""Tests for ingesting files from a landing directory on disk."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from tests import brute_force, odd_rows
from tests.support import assert_rows_equal, write_landing_files, settings
from tillhouse.plans import file_jobs
from tillhouse.plans.staging import MalformedFileError
from tillhouse.storage.warehouse import Warehouse

LINES = odd_rows.to_line_rows(odd_rows.JSON_FILES)
STAGED = brute_force.build_staged_rows(LINES, brute_force.first_error_lines(LINES))


@pytest.fixture
def landing(tmp_path):
    return write_landing_files(tmp_path / "landing zone", odd_rows.JSON_FILES)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "warehouse")


def test_skips_malformed_files_and_numbers_lines_across_splits(
    spark, landing, out, crowded
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        assert_rows_equal(file_jobs.load_staging(spark, landing, out), STAGED)
    aborted_df = (
        Warehouse(spark, out).table("staging.file_status").filter("status <> 'loaded'")
    )
    assert_rows_equal(
        aborted_df,
        [
            (f"day 2/{error_type}.json", "aborted", 3, error_type)
            for error_type in ("syntax", "shape", "type")
        ],
    )


def test_loads_only_listed_files_and_overwrites_previous_load(spark, landing, out):
    file_name = "day 2/again [1] 100%.json"
    file_jobs.load_staging(spark, landing, out, ["day 1/clean+é.json"])
    staged_df = file_jobs.load_staging(
        spark, landing, out, [file_name, file_name], on_error="abort_load"
    )
    assert_rows_equal(
        staged_df, [row for row in STAGED if row["file_name"] == file_name]
    )

    with pytest.raises(MalformedFileError, match="shape.json, line 3"):
        file_jobs.load_staging(spark, landing, out, on_error="abort_load")
    with pytest.raises(AnalysisException, match="absent.json"):
        file_jobs.load_staging(spark, landing, out, ["absent.json"])
    assert Warehouse(spark, out).table("staging.raw_data").count() == 3


def test_compressed_files_are_read(spark, tmp_path):
    (tmp_path / "feed.json.gz").write_bytes(gzip.compress(b'\n{"id": "a"}'))
    staged_df = file_jobs.load_staging(spark, str(tmp_path))
    assert_rows_equal(
        staged_df.select("file_name", "line_no", "id"), [("feed.json.gz", 2, "a")]
    )


def test_array_files_produce_one_row_per_element(spark, tmp_path):
    files = {name: [content.encode()] for name, content in odd_rows.ARRAY_FILES.items()}
    result_df = file_jobs.load_array_files(spark, write_landing_files(tmp_path, files))
    expected = [
        brute_force.project_row(row, *result_df.columns)
        for row in brute_force.build_staged_rows(odd_rows.to_line_rows(files))
    ]
    assert len(expected) == 4
    assert_rows_equal(result_df, expected)


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path, crowded):
    result_df = file_jobs.load_product_csv(
        spark, write_landing_files(tmp_path, odd_rows.CSV_FILES)
    )
    assert_rows_equal(
        result_df,
        brute_force.parse_csv_records(odd_rows.to_line_rows(odd_rows.CSV_FILES)),
    )


@pytest.mark.parametrize("target", ["prod", "dev"])
def test_daily_load_builds_both_models_and_reports_per_file(
    spark, landing, out, target
):
    report_df = file_jobs.daily_load_run(
        spark, landing, out, target=target, custom_schema=" shop "
    )
    assert_rows_equal(report_df, brute_force.load_report(LINES))
    warehouse = Warehouse(spark, out)
    assert_rows_equal(
        warehouse.table("shop.transactions_fact"), brute_force.fact(STAGED)
    )
    assert_rows_equal(
        warehouse.table("shop.customers_dim"), brute_force.dimension(STAGED)
    )
    assert (spark.catalog.getTable("shop.customers_dim").tableType == "VIEW") == (
        target == "dev"
    )


@pytest.mark.parametrize(
    "job, model",
    [
        (file_jobs.files_to_transactions_fact, brute_force.fact),
        (file_jobs.files_to_customers_dim, brute_force.dimension),
    ],
)
def test_model_append_is_idempotent_per_run_id(spark, landing, out, job, model):
    for run_id in ("monday", "tuesday", "monday"):
        result_df = job(spark, landing, out, run_id=run_id)
    assert_rows_equal(result_df, list(model(STAGED)) * 2)
