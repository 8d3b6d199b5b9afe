"""Test helpers for building input rows and comparing results regardless of row order."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from inspect import signature
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tillhouse.storage.files import SharedPath

# Lower the hot-key threshold, and disable broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    HOT_KEY_ROWS: "8",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_sale(
    arrival_no,
    transaction_id,
    *prices,
    day="20240601",
    batch="2024-06-01",
    store=12001,
    customer=7,
    **customer_fields,
):
    """Build a staged transaction row with one item per price, using product IDs 'p<n>'."""
    return {
        "arrival_no": arrival_no,
        "batch_date": date.fromisoformat(batch),
        "id": transaction_id,
        "date": day,
        "store_id": store,
        "items": [
            {"product_id": f"p{n}", "price": Decimal(str(price))}
            for n, price in enumerate(prices)
        ],
        "customer": {"id": customer, **customer_fields},
    }


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from dict rows using the named input table's schema."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_table(data_dir, table_name, rows, files=1):
    """Append the rows to the named input table in `data_dir` as new Parquet files."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    for part in range(files):
        # Spark ignores the hidden temp file, so a running stream never reads a partial write.
        pq.write_table(
            _to_arrow_table(table_name, rows[part::files]), table_dir / ".draft"
        )
        (table_dir / ".draft").rename(table_dir / f"{uuid4().hex}.parquet")


def read_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_landing_files(landing_dir, files):
    """Write `files`, a mapping of file name to lines, under `landing_dir` and return the directory path."""
    for name, lines in files.items():
        path = Path(landing_dir, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            b"".join(
                (line.encode() if isinstance(line, str) else line) + b"\n"
                for line in lines
            )
        )
    return str(landing_dir)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_to_publish(version):
    """Inject a write error for the version file whose path contains `version`, and assert that the block raises it."""
    original_create_text = SharedPath.create_text

    def create_text_or_fail(path, text):
        if version in str(path):
            raise OSError("storage went away")
        original_create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="went away"
    ):
        patch.setattr(SharedPath, "create_text", create_text_or_fail)
        yield


def run_checks_concurrently(request, check):
    """Submit `check` for each selected test that uses the calling fixture, and yield the futures keyed by parameters.

    Query planning dominates the runtime of jobs on tiny tables, so running them concurrently saves most of the time.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = [
        tuple(test.callspec.params[name] for name in signature(check).parameters)
        for test in tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(check, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def assert_rows_equal(actual_df, expected):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, with a tolerance for doubles only."""
    actual_rows, expected_rows = (
        [_to_tuples(row) for row in rows] for rows in (actual_df.collect(), expected)
    )
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual_rows, expected_rows)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
    expected_floats = {_mask_floats(row): _float_values(row) for row in expected_rows}
    for row in filter(_float_values, actual_rows):
        assert _float_values(row) == pytest.approx(
            expected_floats[_mask_floats(row)], rel=1e-9, abs=1e-9
        ), row


def assert_matches_sql(actual_df, statement, data_dir):
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        expected = connection.sql(statement)
        assert actual_df.columns == list(expected.columns), expected.columns
        assert_rows_equal(actual_df, expected.fetchall())


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def _to_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_tuples, value)) if isinstance(value, (list, tuple)) else value


def _mask_floats(row):
    return tuple(float if isinstance(value, float) else value for value in row)


def _float_values(row):
    return [value for value in row if isinstance(value, float)]
