"""Tests comparing the skew-safe operators with naive equivalents, on data that triggers the hot-key code paths."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, struct, zeroifnull

from tests.support import assert_rows_equal
from tillhouse.operators import running
from tillhouse.operators.components import connected_components
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.operators.skew import hot_key_condition, salted_join


@pytest.fixture
def skewed(spark):
    """Return 600 rows: half with key 0, a sixth with a null key, and the rest two per key. A fifth of the values are null."""
    return spark.range(600, numPartitions=8).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id DIV 6 + 1 END AS key",
        "hash(id) AS place",
        "nullif(id % 5, 0) - 2 AS value",
    )


def largest_partition_share(df):
    sizes = [
        size
        for _, size in df.groupBy(spark_partition_id())
        .agg(count(struct("*")))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_only_high_frequency_keys_are_hot(skewed, crowded):
    assert_rows_equal(
        skewed.filter(hot_key_condition(skewed, ["key"])).select("key").distinct(),
        [(0,), (None,)],
    )
    assert hot_key_condition(skewed, ["place"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, crowded, how):
    right_df = spark.range(80).selectExpr("nullif(id DIV 2, 7) AS key", "id AS label")
    assert_rows_equal(
        salted_join(skewed, right_df, ["key"], how),
        skewed.join(right_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, crowded):
    joined_df = salted_join(
        skewed, spark.range(5).selectExpr("id AS key", "id AS label"), ["key"], "inner"
    )
    assert largest_partition_share(joined_df) < 0.8


def test_running_aggregates_carry_across_slices(skewed, crowded):
    value = col("value")
    aggregates = {
        "count": running.count_before(),
        "sum": running.sum_before(value),
        "max": running.max_before(value),
        "all": running.group_sum(value),
    }
    rows, expected = skewed.collect(), []
    for row in rows:
        group = [other for other in rows if other.key == row.key]
        preceding = [other for other in group if other.place < row.place]
        preceding_values, group_values = (
            [other.value for other in frame if other.value is not None]
            for frame in (preceding, group)
        )
        sums = [
            sum(values) if values else None
            for values in (preceding_values, group_values)
        ]
        expected.append(
            (
                *row,
                len(preceding) or None,
                sums[0],
                max(preceding_values, default=None),
                sums[1],
            )
        )
    assert_rows_equal(
        running.with_running_aggregates(
            skewed, ["key"], ["place"], aggregates, hot_key_condition(skewed, ["key"])
        ),
        expected,
    )


def test_hot_key_duplicates_are_numbered_without_gaps_across_partitions(spark, crowded):
    duplicates_df = spark.range(400, numPartitions=2).selectExpr(
        "'stuck' AS key", "1 AS place"
    )
    aggregates = {"before": running.count_before()}
    numbered_df = running.with_running_aggregates(
        duplicates_df,
        ["key"],
        ["place"],
        aggregates,
        hot_key_condition(duplicates_df, ["key"]),
        has_copies=True,
    )
    rows = numbered_df.select(zeroifnull("before"), spark_partition_id()).collect()
    assert sorted(row_number for row_number, _ in rows) == list(range(400))
    assert len({partition_id for _, partition_id in rows}) > 1


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-50, 250), 300)
    star = [(1500, leaf) for leaf in range(1000, 1200)]
    edges = [*zip(chain, chain[1:]), *star, (7000, 7001), (7001, 7000), (8000, 8000)]
    expected = [
        *((node, -50, 300) for node in chain),
        *((node, 1000, 201) for node in (1500, *range(1000, 1200))),
        *((node, 7000, 2) for node in (7000, 7001)),
    ]
    assert_rows_equal(
        connected_components(
            spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
        ),
        expected,
    )


def test_find_similar_texts_returns_all_matches_in_large_block(spark):
    def levenshtein(a, b):
        costs = list(range(len(b) + 1))
        for i, char_a in enumerate(a, start=1):
            prev_costs, costs = costs, [i]
            for j, char_b in enumerate(b):
                costs.append(
                    min(
                        prev_costs[j] + (char_a != char_b),
                        prev_costs[j + 1] + 1,
                        costs[j] + 1,
                    )
                )
        return costs[-1]

    rng = random.Random(0)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    # Synthetic names, with lengths both below and above the segment count.
    blocks = {
        "crowded": {
            add_typos(name)
            for name in ("li", "jean roy", "marie-ève de la tremblaye")
            for _ in range(60)
        },
        "quiet": {"li", "lin", "jean roy"},
    }
    texts = pa.Table.from_pylist(
        [
            {"block": block, "text": text}
            for block, names in blocks.items()
            for text in names
        ]
    )
    pairs = (
        (block, *pair, levenshtein(*pair))
        for block in blocks
        for pair in combinations(sorted(blocks[block]), 2)
    )
    assert_rows_equal(
        find_similar_texts(spark.createDataFrame(texts)),
        [pair for pair in pairs if pair[-1] <= 2],
    )
