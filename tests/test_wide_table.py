"""Tests for wide table loads: shuffles, file rewrites, and correctness on the large-data code paths."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name

from tests.support import (
    assert_rows_equal,
    failing_to_publish,
    make_input_df,
    make_sale,
    settings,
)
from tillhouse.plans import wide_table
from tillhouse.session import BROADCAST_BYTES
from tillhouse.storage.tables import Table

# The single product is under this broadcast threshold; the 40 customers exceed it.
LOW_BROADCAST_LIMIT_CONF = {BROADCAST_BYTES: "1000"}
SALES = [make_sale(n, f"t{n}", 1, 2, customer=n, address="old") for n in range(40)]


@pytest.fixture
def wide(spark, tmp_path):
    return wide_table.WideTable(
        *(
            Table(spark, f"{tmp_path}/{name}")
            for name in ("lines", "deliveries", "customers")
        )
    )


@pytest.fixture
def load(spark, wide):
    catalog = make_input_df(
        spark, "product_catalog", [{"row_no": 1, "product_id": "p0", "brand": "Acme"}]
    )
    return lambda *rows: wide.load(
        make_input_df(spark, "staged_transactions", list(rows)), catalog
    )


def shuffled_columns(plan):
    """Yield the set of column names for each shuffle in a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    if plan.nodeName() == "Exchange":
        yield set(plan.schema().fieldNames())
    for i in range(plan.children().size()):
        yield from shuffled_columns(plan.children().apply(i))


@pytest.mark.parametrize(
    "route", [{}, LOW_BROADCAST_LIMIT_CONF], ids=["few customers", "many customers"]
)
def test_load_shuffles_line_items_once_without_dimension_attributes(
    spark, wide, load, monkeypatch, route
):
    shuffles = []
    original_write = DataFrameWriter.parquet

    def capture_shuffles(writer, *args):
        shuffles.extend(
            shuffled_columns(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args)

    with settings(spark, route):
        load(*SALES)
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_shuffles)
        load(
            *(
                make_sale(
                    100 + n, f"u{n}", 3, batch="2025-01-01", customer=n, address="new"
                )
                for n in range(40)
            )
        )
    (line_item_columns,) = (columns for columns in shuffles if "position" in columns)
    assert not line_item_columns & {"brand", "address"}
    assert_rows_equal(
        wide.read().groupBy("brand", "address").count(),
        [("Acme", "new", 80), (None, "new", 40)],
    )


def test_write_parallelism_scales_with_line_item_count(spark, wide, load, monkeypatch):
    monkeypatch.setattr(wide_table, "_LINES_PER_TASK", 100)
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        load(*(make_sale(n, f"t{n}", 1, customer=n) for n in range(1200)))
    rows_per_file = [
        row_count
        for _, row_count in wide.read().groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 1200 and max(rows_per_file) < 150


def test_customer_update_does_not_rewrite_deliveries_for_earlier_months(wide, load):
    load(*SALES)
    files_before = set(wide.deliveries.read().inputFiles())
    load(make_sale(100, None, batch="2025-01-01", customer=3, address="new"))
    assert_rows_equal(
        wide.read().filter("address = 'new'").select("transaction_id", "position"),
        [("t3", 1), ("t3", 2)],
    )
    assert set(wide.deliveries.read().inputFiles()) == files_before


def test_retrying_failed_load_after_another_load_creates_no_duplicates(
    wide, load, crowded
):
    load(make_sale(1, "first", 1))
    failed_batch = make_sale(2, "kept", 2, batch="2024-07-01"), make_sale(
        3, "corrected", 3, batch="2024-07-01"
    )
    with failing_to_publish("deliveries/_versions/000002"):
        load(*failed_batch)
    load(make_sale(4, "between", 4, batch="2024-08-01"))
    load(*failed_batch, make_sale(5, "corrected", 5, batch="2024-09-01"))
    expected = [("first", 1), ("kept", 2), ("between", 4), ("corrected", 5)]
    assert_rows_equal(wide.read().select("transaction_id", "item_price"), expected)
