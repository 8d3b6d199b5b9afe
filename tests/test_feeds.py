"""Tests that any reader of a published feed directory sees each document exactly once."""

import pytest

from tests.support import assert_rows_equal, write_landing_files, settings, write_table
from tests.test_daily_run import write_daily_input
from tillhouse.plans import file_jobs, jobs
from tillhouse.plans.staging import stage_feed
from tillhouse.storage.feeds import Feed
from tillhouse.storage.files import SharedPath
from tillhouse.storage.tables import Load
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.jobs import stream_basket_pricing


def test_republishing_overwrites_feed_for_all_readers(spark, tmp_path):
    for day, basket_ids in (("monday", "ab"), ("tuesday", "bc")):
        jobs.produce_transaction_feed(
            spark,
            write_daily_input(
                tmp_path / day, *({"id": basket_id} for basket_id in basket_ids)
            ),
            str(tmp_path),
        )
    for documents_df in (
        spark.read.json(f"{tmp_path}/feed"),
        file_jobs.load_staging(spark, f"{tmp_path}/feed"),
    ):
        assert_rows_equal(documents_df.select("id"), [("b",), ("c",)])


def test_failed_write_or_move_preserves_previous_feed(spark, tmp_path, monkeypatch):
    feed = Feed(spark, f"{tmp_path}/feed")
    original_move_to = SharedPath.move_to
    feed.replace(spark.range(1))
    with pytest.raises(Exception, match="made to fail"):
        feed.replace(
            spark.range(4).selectExpr(
                "if(id < 3, id, raise_error('made to fail')) AS id"
            )
        )

    def fail_on_draft_move(source, target):
        if "draft" in str(source):
            raise OSError("storage went away")
        original_move_to(source, target)

    monkeypatch.setattr(SharedPath, "move_to", fail_on_draft_move)
    with pytest.raises(OSError):
        feed.replace(spark.range(2))
    assert_rows_equal(spark.read.json(f"{tmp_path}/feed"), [(0,)])


def test_non_feed_directory_is_not_overwritten(spark, tmp_path):
    with pytest.raises(ValueError, match="other than a feed"):
        Feed(
            spark, write_landing_files(tmp_path / "notes", {"todo.txt": ["keep me"]})
        ).replace(spark.range(1))
    assert (tmp_path / "notes" / "todo.txt").exists()


def test_staging_is_atomic_and_preserves_feed_order_across_files_and_splits(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    feed = Feed(spark, f"{tmp_path}/feed")
    feed.replace(spark.range(3000, numPartitions=12).toDF("store_id"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        stage_feed(warehouse, feed, Load("good"))
    feed.replace(spark.range(1).selectExpr("'no number' AS store_id"))
    with pytest.raises(Exception, match="type fault"):
        stage_feed(warehouse, feed, Load("faulty"))
    assert [
        row.store_id
        for row in spark.table("staging.raw_data").orderBy("line_no").collect()
    ] == list(range(3000))


def test_streamed_documents_load_with_customer_details(spark, tmp_path):
    data_dir = write_daily_input(tmp_path / "data")
    defaults = {"date": "20241230", "product_ids": ["p0"], "name": "Zoé Li"}
    write_table(data_dir, "known_customers", [{"customer_id": 5, "card_number": "11"}])
    for batch in ([(1, "11"), (2, "22")], [(3, "33"), (4, "22")]):
        baskets = [
            defaults | {"id": f"t{n}", "basket_no": n, "card_number": card}
            for n, card in batch
        ]
        write_table(data_dir, "open_baskets", baskets)
        stream_basket_pricing(spark, data_dir, str(tmp_path))
    staged_df = file_jobs.load_staging(spark, f"{tmp_path}/live_pricing/feed")
    expected = [
        (f"t{basket_no}", customer_id, "ZoéLi@email.com")
        for basket_no, customer_id in enumerate([5, 6, 7, 6], 1)
    ]
    assert_rows_equal(staged_df.select("id", "customer.id", "customer.email"), expected)
