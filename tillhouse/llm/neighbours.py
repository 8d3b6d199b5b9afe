"""Approximate nearest neighbour search by cosine similarity, using a k-means tree.

The tree is fitted on a bounded sample, and then every vector is assigned to a leaf. The leaves are concatenated
and split into equal-sized shards, so a skewed leaf simply spans several shards. A query is routed once to each shard
containing leaves it probes. The number of leaves to probe is calibrated against a full scan on a sample of queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    floor,
    forall,
    inline,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tillhouse.llm.batches import lengths_to_offsets, segment_ids, run_offsets
from tillhouse.llm.expressions import nested_literal
from tillhouse.llm.kmeans_tree import KMeansTree
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

_HITS_SCHEMA = "query_id long, vec_id long, score double, leaf int"
_MAX_BLOCK_CELLS = 1 << 21
_MIN_SHARD_ROWS = 512
# Matrix product rounding varies by row, so candidates within this tolerance of the top k are also rescored.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VectorIndex:
    """Every valid `vec_id` with its `vector` and `leaf`, plus each leaf's start offset in leaf order."""

    vectors: DataFrame
    tree: KMeansTree
    leaf_offsets: np.ndarray
    width: int


class Calibration(NamedTuple):
    """The number of leaves to probe per query, and the recall it achieved on the calibration queries."""

    visits: int
    recall: float


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int, recall: float = 0.96
) -> DataFrame:
    """Index all `embeddings` and run `search` for the rows matching `is_query`, calibrated to the target `recall`.

    Rows are excluded if `vec_id` is null, or the vector is null, zero or has a null or non-finite component.
    Duplicate ids are deduplicated, keeping the minimum vector. Shorter vectors are zero-padded.
    Ties go to the smaller id. Other columns are ignored, and empty input produces empty output.
    """
    index = build_index(embeddings)
    queries = materialize(valid_vectors(embeddings.filter(is_query)))
    return search(index, queries, k, calibrate(index, queries, k, recall).visits)


def valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one `vector` of doubles per `vec_id`, keeping only finite, non-zero values of `embedding`."""
    vectors = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_valid = forall("vector", lambda x: F.abs(x) < float("inf")) & exists(
        "vector", lambda x: x != 0
    )
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_valid)
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_index(
    embeddings: DataFrame,
    branching: int = 16,
    leaf_size: int = 32,
    max_sample_bytes: int = 16 << 20,
) -> VectorIndex:
    """Fit a tree on up to `max_sample_bytes` of vectors, down to `leaf_size` samples per leaf, and index all vectors."""
    vectors = materialize(valid_vectors(embeddings))
    count, dim = vectors.agg(
        F.count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    sample = _sample_vectors(vectors, count, max(1, max_sample_bytes // (8 * dim)))
    tree = KMeansTree(_Vectors.of(sample, dim).units(), branching, leaf_size)

    @arrow_udf("int")
    def assign_leaf(arrays: pa.Array) -> pa.Array:
        return pa.array(tree.assign(_to_scaled_matrix(arrays, dim)))

    indexed_df = materialize(vectors.withColumn("leaf", assign_leaf("vector")))
    sizes = dict(indexed_df.groupBy("leaf").count().collect())
    return VectorIndex(
        indexed_df,
        tree,
        lengths_to_offsets([sizes.get(leaf, 0) for leaf in range(tree.leaves)]),
        dim,
    )


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = 400,
) -> Calibration:
    """Find how many leaves must be probed to reach `recall` on a sample of up to `max_queries` of the `queries`."""
    sample = _Vectors.of(
        _sample_vectors(queries, queries.count(), max_queries), index.width
    )
    true_leaves = (
        _full_scan(index, sample, k)
        .groupBy("query_id")
        .agg(collect_list("leaf"))
        .collect()
    )
    unit_vectors = dict(zip(sample.ids.tolist(), sample.units()))
    required_probes = []
    for query_id, leaves in true_leaves:
        leaf_ranks = {
            leaf: rank
            for rank, leaf in enumerate(index.tree.best_bins(unit_vectors[query_id]), 1)
        }
        required_probes += [leaf_ranks[leaf] for leaf in leaves]
    if not required_probes:
        return Calibration(1, 1.0)
    n_probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
    return Calibration(n_probes, float(np.mean(np.array(required_probes) <= n_probes)))


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """For each of the `valid_vectors` in `queries`, find the k nearest other ids in its top `n_probes` leaves.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact cosine similarity as `score`. A query probes
    additional leaves if the first `n_probes` contain too few candidates.
    """
    tree = index.tree
    offsets = index.leaf_offsets
    dim = index.width
    n_partitions = get_shuffle_partitions(queries.sparkSession)
    # Shards are as large as memory allows, unless that would leave tasks idle.
    shard_rows = min(
        max(1, shard_bytes // (8 * dim)),
        max(_MIN_SHARD_ROWS, -(-int(offsets[-1]) // n_partitions)),
    )

    @arrow_udf("array<struct<shard: long, leaves: array<int>>>")
    def route_queries(arrays: pa.Array) -> pa.Array:
        routes = [
            _route_query(tree.best_bins(query), offsets, n_probes, k + 1, shard_rows)
            for query in _to_scaled_matrix(arrays, dim)
        ]
        return pa.array(
            routes,
            pa.list_(pa.struct({"shard": pa.int64(), "leaves": pa.list_(pa.int32())})),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for candidates, query_batch in _iter_shard_queries(batches, dim):
            yield _search_shard(candidates, query_batch, k, dim)

    bounds = nested_literal(offsets.tolist(), "array<long>")
    start = bounds[col("leaf")]
    end = bounds[col("leaf") + 1]
    shard = floor((start + pmod(xxhash64("vec_id"), end - start)) / shard_rows)
    routed_queries = queries.select("vec_id", "vector", inline(route_queries("vector")))
    # Sort each shard's bounded set of indexed vectors first, so any number of queries can be streamed against it.
    combined_df = index.vectors.withColumn("shard", shard).unionByName(
        routed_queries, allowMissingColumns=True
    )
    partitioned_df = combined_df.repartitionById(
        n_partitions, (col("shard") % n_partitions).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("shard", asc_nulls_last("leaf"))
    return _top_k_hits(sorted_df.mapInArrow(search_partition, _HITS_SCHEMA), k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    leaves: np.ndarray

    @staticmethod
    def of(rows: pa.Table | pa.RecordBatch, dim: int) -> "_Vectors":
        rows = pa.table(rows)
        values = _to_scaled_matrix(rows["vector"].combine_chunks(), dim)
        leaves = (
            rows["leaf"].fill_null(0).to_numpy()
            if "leaf" in rows.column_names
            else np.zeros(len(rows), np.int32)
        )
        return _Vectors(
            rows["vec_id"].to_numpy(),
            values,
            np.sqrt(np.square(values).sum(axis=1)),
            leaves,
        )

    def units(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        return self.values[rows] / self.norms[rows, None]


def _to_scaled_matrix(arrays: pa.Array, dim: int) -> np.ndarray:
    """Return the vectors as zero-padded rows, each scaled by a power of two to keep cosines exact and squares finite."""
    lengths = arrays.value_lengths().to_numpy()
    if lengths.max(initial=0) > dim:
        raise ValueError(f"a query has more than the index's {dim} components")
    matrix = np.zeros((len(arrays), dim))
    matrix[np.arange(dim) < lengths[:, None]] = arrays.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sample_vectors(vectors: DataFrame, total_count: int, sample_size: int) -> pa.Table:
    """Collect the `sample_size` vectors with the lowest id hashes, filtering out most other rows before the sort."""
    hash_fraction = shiftrightunsigned(xxhash64("vec_id"), 11) / 2.0**53
    return (
        vectors.filter(hash_fraction * total_count < 1.2 * sample_size + 50)
        .orderBy(hash_fraction)
        .limit(sample_size)
        .toArrow()
    )


def _route_query(
    ranked_leaves: Iterator[int],
    offsets: np.ndarray,
    n_probes: int,
    min_rows: int,
    shard_rows: int,
) -> list[tuple]:
    """Return a query's target shards, each with the leaves to probe in that shard."""
    leaves_by_shard, n_rows = {}, 0
    for rank, leaf in enumerate(ranked_leaves):
        if rank >= n_probes and n_rows >= min_rows:
            break
        start, end = offsets[leaf : leaf + 2].tolist()
        n_rows += end - start
        for shard in range(start // shard_rows, (end - 1) // shard_rows + 1):
            leaves_by_shard.setdefault(shard, []).append(leaf)
    return list(leaves_by_shard.items())


def _iter_shard_queries(
    batches: Iterator[pa.RecordBatch], dim: int
) -> Iterator[tuple[_Vectors, pa.RecordBatch]]:
    current_shard, buffer, candidates = None, [], None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        is_query = batch["leaf"].is_null().to_numpy(zero_copy_only=False)
        bounds = run_offsets(2 * shards + is_query)
        for start, end in zip(bounds, bounds[1:]):
            if shards[start] != current_shard:
                current_shard = shards[start]
                buffer = []
                candidates = None
            if not is_query[start]:
                buffer.append(batch[start:end])
            elif buffer:
                candidates = candidates or _Vectors.of(
                    pa.Table.from_batches(buffer), dim
                )
                yield candidates, batch[start:end]


def _search_shard(
    candidates: _Vectors, query_batch: pa.RecordBatch, k: int, dim: int
) -> pa.RecordBatch:
    """Score each leaf's vectors against the queries that probe it, and return the top k hits per query."""
    top_k = _TopKAccumulator(_Vectors.of(query_batch, dim), candidates, k)
    probed_leaves = query_batch["leaves"].flatten().to_numpy()
    leaf_order = np.argsort(probed_leaves, kind="stable")
    query_rows = segment_ids(
        lengths_to_offsets(query_batch["leaves"].value_lengths().to_numpy())
    )[leaf_order]
    bounds = run_offsets(probed_leaves[leaf_order])
    for leaf, start, end in zip(
        probed_leaves[leaf_order[bounds[:-1]]], bounds, bounds[1:]
    ):
        top_k.compare(
            query_rows[start:end],
            slice(*np.searchsorted(candidates.leaves, [leaf, leaf + 1])),
        )
    return top_k.hits()


def _full_scan(index: VectorIndex, queries: _Vectors, k: int) -> DataFrame:
    dim = index.width

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            top_k = _TopKAccumulator(queries, _Vectors.of(batch, dim), k)
            top_k.compare(np.arange(len(queries.ids)), slice(0, len(batch)))
            yield top_k.hits()

    return _top_k_hits(index.vectors.mapInArrow(scan_partition, _HITS_SCHEMA), k)


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


class _TopKAccumulator:
    """Tracks each query's k nearest neighbours among the candidates scored so far."""

    def __init__(self, queries: _Vectors, candidates: _Vectors, k: int):
        self._queries = queries
        self._members = candidates
        self._k = k
        self._scores = np.full((len(queries.ids), k), -np.inf)
        self._rows = np.zeros((len(queries.ids), k), np.int64)

    def compare(self, query_rows: np.ndarray, block: slice) -> None:
        unit_vectors = self._members.units(block)
        batch_size = max(1, _MAX_BLOCK_CELLS // max(1, unit_vectors.size))
        for start in range(0, len(query_rows) if len(unit_vectors) else 0, batch_size):
            batch_rows = query_rows[start : start + batch_size]
            approx_scores = self._queries.units(batch_rows) @ unit_vectors.T
            approx_scores[
                self._queries.ids[batch_rows, None] == self._members.ids[block]
            ] = -np.inf
            threshold = np.partition(
                np.hstack([approx_scores, self._scores[batch_rows]]), -self._k, axis=1
            )[:, [-self._k]]
            query_idx, candidate_idx = np.nonzero(
                approx_scores > threshold - _ROUNDING_TOLERANCE
            )
            self._admit(batch_rows[query_idx], block.start + candidate_idx)

    def _admit(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        queries = self._queries
        candidates = self._members
        affected = np.unique(query_rows)
        dots = (queries.values[query_rows] * candidates.values[candidate_rows]).sum(
            axis=1
        )
        scores = np.append(
            dots / (queries.norms[query_rows] * candidates.norms[candidate_rows]),
            self._scores[affected],
        )
        query_rows = np.append(query_rows, np.repeat(affected, self._k))
        candidate_rows = np.append(candidate_rows, self._rows[affected])
        order = np.lexsort((candidates.ids[candidate_rows], -scores, query_rows))
        top_k_idx = order[
            np.searchsorted(query_rows[order], affected)[:, None] + np.arange(self._k)
        ]
        self._scores[affected], self._rows[affected] = (
            scores[top_k_idx],
            candidate_rows[top_k_idx],
        )

    def hits(self) -> pa.RecordBatch:
        hit_idx = np.nonzero(self._scores > -np.inf)
        candidate_rows = self._rows[hit_idx]
        return pa.record_batch(
            {
                "query_id": self._queries.ids[hit_idx[0]],
                "vec_id": self._members.ids[candidate_rows],
                "score": self._scores[hit_idx],
                "leaf": self._members.leaves[candidate_rows],
            }
        )
