"""Tests that every job with a DuckDB reference query returns the same result as that query."""

import pytest

from tests.support import LARGE_DATA_CONF, assert_matches_sql, run_checks_concurrently
from tillhouse.cli import all_jobs
from tillhouse.marts import duckdb_sql as marts_sql
from tillhouse.plans import duckdb_sql as plans_sql
from tillhouse.quality import duckdb_sql as quality_sql
from tillhouse.streaming import duckdb_sql as streaming_sql

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in all_jobs()
    for module in (plans_sql, quality_sql, marts_sql, streaming_sql)
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_dir, odd_dir):
    """Run comparisons using the default code paths for sample tables and the large-data paths for edge-case tables."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    setups = {"sample": (spark, small_dir), "odd": (large_data_session, odd_dir)}

    def compare(name, tables):
        session, data_dir = setups[tables]
        assert_matches_sql(
            all_jobs()[name](session, data_dir), SQL_STATEMENTS[name], data_dir
        )

    yield from run_checks_concurrently(request, compare)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
