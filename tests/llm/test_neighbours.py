"""Test nearest neighbour search against a brute-force comparison of every query with every vector."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, read_table
from tillhouse.llm.neighbours import (
    build_index,
    calibrate,
    nearest_neighbours,
    search,
    valid_vectors,
)
from tillhouse.llm.queries import nearest_embeddings


def embeddings(spark, rows):
    extra_columns = {
        name: lit("extra")
        for name in ("vector", "leaf", "shard", "score", "rank", "query_id")
    }
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>"
    ).withColumns(extra_columns)


def exact_neighbours(vectors, query_stride, k=5):
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()), float)
    norms = np.sqrt((values**2).sum(axis=1))
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (values * values[query]).sum(axis=1) / (norms * norms[query])
        top_k = [row for row in np.lexsort((ids, -scores)) if row != query][:k]
        yield from (
            (ids[query], rank, ids[row], float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        )


def recall(actual, expected):
    true_scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    hits = [row for row in actual if (row.query_id, row.vec_id) in true_scores]
    assert len(actual) == len(true_scores)
    assert all(
        row.score == pytest.approx(true_scores[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )
    return len(hits) / len(true_scores)


def test_searching_all_leaves_is_exact_with_duplicate_vectors(spark):
    values = np.random.default_rng(0).normal(size=(900, 9))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist()))
    df = embeddings(spark, vectors.items())
    index = build_index(df, branching=4, leaf_size=8, max_sample_bytes=200 * 9 * 8)
    result_df = search(
        index,
        valid_vectors(df.filter("vec_id % 10 = 0")),
        5,
        index.tree.leaves,
        shard_bytes=50 * 9 * 8,
    )
    assert index.leaf_offsets[-1] == 900
    assert_rows_equal(result_df, exact_neighbours(vectors, 10))


def test_clustered_vectors_reach_target_recall_with_few_leaf_visits(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(60, 16))[rng.integers(60, size=4000)] + rng.normal(
        0, 0.25, (4000, 16)
    )
    vectors = dict(enumerate(values.tolist()))
    df = embeddings(spark, vectors.items())
    index = build_index(df)
    queries = valid_vectors(df.filter("vec_id % 8 = 0"))
    calibration = calibrate(index, queries, 5, recall=0.96, max_queries=150)
    assert calibration.recall >= 0.96 and calibration.visits < index.tree.leaves / 10
    assert (
        recall(
            search(index, queries, 5, calibration.visits).collect(),
            exact_neighbours(vectors, 8),
        )
        >= 0.9
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e-300, 0.0]),
        (1, [5.0, 0.0]),
        (3, [1e300]),
        (2, [2.0, 0.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((10 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    result_df = nearest_neighbours(
        embeddings(spark, rows), col("vec_id") % 10 == 0, k=5
    )
    assert_rows_equal(result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_vectors_candidates_or_queries(spark, rows):
    assert_rows_equal(
        nearest_neighbours(embeddings(spark, rows), col("vec_id") == 0, k=5), []
    )


def test_recall_on_sample_embeddings(spark, large_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_table(large_dir, "embeddings")
    }
    assert (
        recall(
            nearest_embeddings(spark, large_dir).collect(),
            exact_neighbours(vectors, 50),
        )
        >= 0.9
    )
