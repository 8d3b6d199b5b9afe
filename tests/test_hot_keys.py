"""Tests that skew handling balances partitions by per-key workload without dropping rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import assert_rows_equal, make_input_df, make_sale, settings
from tillhouse.models import customers
from tillhouse.models.layout import ONE_LOAD
from tillhouse.models.views import transactions_fact_view
from tillhouse.operators.skew import hot_key_condition, lookup_join, salted_join
from tillhouse.quality.customers import similar_customers
from tillhouse.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tillhouse.storage.scratch import materialize

NO_BROADCAST_CONF = {BROADCAST_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffle"])
def eight_tasks(request, spark):
    with settings(spark, request.param | {"spark.sql.shuffle.partitions": "8"}):
        yield


def assert_balanced_partitions(df, expected_count):
    """Assert the total row count and that each partition holds under 25% of it (twice an even eight-way share)."""
    row_hashes_df = df.select(
        spark_partition_id().alias("task"), F.hash("*").alias("row")
    )
    partition_sizes = [
        size
        for _, size, _ in row_hashes_df.groupBy("task")
        .agg(count("*"), F.max("row"))
        .collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < expected_count / 4
    )


def test_salted_join_splits_hot_key_from_single_partition(spark, crowded):
    skewed_df = spark.range(8000, numPartitions=1).selectExpr(
        "0 AS key", "id", "map(id, id) AS unhashable"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert_balanced_partitions(
            salted_join(skewed_df, spark.range(2).toDF("key"), ["key"], "inner").drop(
                "unhashable"
            ),
            8000,
        )


@pytest.mark.parametrize("hot_rows", ["8", "20000"], ids=["salted", "plain"])
def test_large_lookup_is_not_broadcast_despite_small_source_files(
    spark, capsys, hot_rows
):
    lookup_df = materialize(spark.range(10)).selectExpr(
        "explode(sequence(id * 1000, id * 1000 + 999)) AS key"
    )
    with settings(spark, {BROADCAST_BYTES: "100000", HOT_KEY_ROWS: hot_rows}):
        matched_df = lookup_join(
            spark.range(100).selectExpr("id % 2 - 1 AS key"),
            lookup_df,
            ["key"],
            "left_semi",
        )
        matched_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_rows_equal(matched_df, [(0,)] * 50)


def test_detects_more_than_1000_hot_keys(spark):
    df = spark.range(15_000).selectExpr("id % 1500 AS key")
    with settings(spark, {HOT_KEY_ROWS: "8", "spark.sql.shuffle.partitions": "200"}):
        assert df.filter(hot_key_condition(df, ["key"])).count() == 15_000


def test_cubic_fan_out_of_one_transaction_id_is_balanced_across_partitions(
    spark, eight_tasks
):
    rows = [
        make_sale(n, "stuck", customer=n, phone=f"555000{n:04}x{n + 10}")
        for n in range(100)
    ]
    assert_balanced_partitions(
        customers.mixed_phone_pairings(
            make_input_df(spark, "staged_transactions", rows)
        ),
        100**3,
    )


def test_similar_name_pairs_are_balanced_across_partitions(spark, eight_tasks):
    names = ["Jean Roy"] * 1066 + ["Jean Roye"] * 134
    rows = [
        make_sale(n, f"t{n}", customer=n, name=name, address="1 rue A G1A 2B3")
        for n, name in enumerate(names)
    ]
    assert_balanced_partitions(
        similar_customers(make_input_df(spark, "staged_transactions", rows)),
        1200 * 1199 // 2,
    )


def test_fact_view_balances_exact_duplicates_across_partitions(spark):
    duplicates_df = make_input_df(
        spark, "staged_transactions", [make_sale(1, "stuck", 5)] * 3200
    ).repartition(32)
    with settings(spark, {"spark.sql.files.minPartitionNum": "32"}):
        materialize(duplicates_df).createOrReplaceTempView("replays")
        fact_df = spark.sql(transactions_fact_view("replays", ONE_LOAD, partitions=8))
        assert_balanced_partitions(fact_df, 3200)
        assert_rows_equal(
            fact_df.select("transaction_item_id"),
            [(f"stuck-{n}",) for n in range(1, 3201)],
        )
