"""The top level of the signature trees, represented as DataFrames.

Each group of texts is sorted by size and partitioned into subtrees of bounded weight. Subtree pairs with compatible
size ranges are distributed across the cluster, and each task runs the dual-tree traversal down to individual texts.
Tasks emit only per-text link counts and a spanning forest, never the full edge list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
)

from tillhouse.llm.batches import bounded_slices, run_offsets
from tillhouse.llm.neighbourhoods import SimilarityConfig
from tillhouse.llm.shingles import shingle_sets
from tillhouse.llm.signature_tree import bitmaps, count_common_bits, find_similar_pairs
from tillhouse.operators.running import sum_before, with_sliced_running_aggregates
from tillhouse.operators.skew import salted_join
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

# Target subtree weight, measured as its shingle count plus a fixed overhead per text.
SUBTREE_WEIGHT = 400_000
_TEXT_WEIGHT = 500
_PAIR_KEYS = ("group", "lower", "upper")


def assign_subtrees(members: DataFrame, target_weight: int) -> DataFrame:
    """Assign each `node` in a `group` to a `subtree`. `settled` members get separate subtrees with negative ids."""
    keys = ["group", "settled"]
    aggregates = {"before": sum_before(col("size") + _TEXT_WEIGHT)}
    running_totals = with_sliced_running_aggregates(
        members, keys, ["size", "node"], aggregates
    )
    bucket = floor(coalesce("before", lit(0)) / target_weight)
    subtree = when(col("settled"), -1 - bucket).otherwise(bucket)
    return materialize(running_totals.withColumn("subtree", subtree).drop("before"))


def candidate_subtree_pairs(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each group's subtree pairs that pass the size filter, excluding pairs where both are settled."""
    summaries = _summarize_subtrees(members)
    lower = summaries.withColumnRenamed("subtree", "lower")
    upper = summaries.filter("subtree >= 0").toDF(
        "group", "upper", "upper_smallest", "upper_largest", "upper_texts"
    )
    size_bound = greatest("smallest", "upper_smallest") * float(similarity.min_percent)
    pairs = salted_join(lower, upper, ["group"], "inner").filter(
        100.0 * least("largest", "upper_largest") >= size_bound
    )
    return pairs.filter("lower < upper OR lower = upper AND texts > 1").select(
        *_PAIR_KEYS
    )


def adjacent_subtree_pairs(members: DataFrame) -> DataFrame:
    """Pair each subtree with itself and with its predecessor."""
    pairs = _summarize_subtrees(members).withColumnRenamed("subtree", "upper")
    pairs = pairs.withColumn("lower", explode(array(col("upper") - 1, "upper")))
    return pairs.filter("lower >= 0 AND (lower < upper OR texts > 1)").select(
        *_PAIR_KEYS
    )


def traverse(
    pairs: DataFrame, members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """For each subtree pair, return every linked `node`, its local component `root` and linked row count `links`."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, pair_offsets in _rebatch_by_pair(batches):
            sets = shingle_sets(table["text"].combine_chunks(), similarity.width)
            subtree, nodes, copies, prior_groups = (
                table[name].to_numpy()
                for name in ("subtree", "node", "copies", "earlier_groups")
            )
            roots = np.arange(len(nodes))
            link_counts = np.zeros(len(nodes), np.int64)
            for rows in map(slice, pair_offsets, pair_offsets[1:]):
                split = np.searchsorted(subtree[rows], subtree[rows][-1]) or None
                src, dst = _find_new_edges(
                    sets[rows], list(prior_groups[rows]), split, similarity.min_percent
                )
                roots[rows] = rows.start + _find_component_roots(
                    src, dst, rows.stop - rows.start
                )
                np.add.at(
                    link_counts[rows],
                    np.append(src, dst),
                    copies[rows][np.append(dst, src)],
                )
            yield pa.record_batch(
                {"node": nodes, "root": nodes[roots], "links": link_counts}
            ).filter(link_counts > 0)

    pair_subtrees = pairs.withColumn(
        "subtree", explode(array_distinct(array("lower", "upper")))
    )
    earlier_groups = F.filter("groups", lambda group: group < col("group")).alias(
        "earlier_groups"
    )
    pair_members = members.join(pair_subtrees, ["group", "subtree"]).select(
        *_PAIR_KEYS, "subtree", "node", "copies", earlier_groups
    )
    partitioned = pair_members.join(texts, "node").repartition(
        get_shuffle_partitions(texts.sparkSession), *_PAIR_KEYS
    )
    ordered = partitioned.sortWithinPartitions(*_PAIR_KEYS, "subtree")
    return materialize(
        ordered.mapInArrow(link_partition, "node long, root long, links long")
    )


def _summarize_subtrees(members: DataFrame) -> DataFrame:
    aggregates = (
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        count("*").alias("texts"),
    )
    return members.groupBy("group", "subtree").agg(*aggregates)


def _find_new_edges(
    sets: list, earlier_groups: list, split: int | None, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs that share no earlier group, so each pair is counted only in its first common group."""
    src, dst = find_similar_pairs(sets, split, min_percent)
    group_bitmaps = bitmaps(earlier_groups)
    is_new = count_common_bits(group_bitmaps, src, group_bitmaps, dst) == 0
    return src[is_new], dst[is_new]


def _rebatch_by_pair(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Yield size-bounded tables and their pair offsets, never splitting a subtree pair across tables."""
    pending = None
    for batch in batches:
        for rows in bounded_slices(batch["text"]):
            table = pa.Table.from_batches(
                [*(pending.to_batches() if pending else ()), batch[rows]]
            )
            pair_offsets = np.unique(
                np.concatenate(
                    [run_offsets(table[key].to_numpy()) for key in _PAIR_KEYS]
                )
            )
            pending = table[pair_offsets[-2] :]
            if pair_offsets[-2]:
                yield table[: pair_offsets[-2]], pair_offsets[:-1].tolist()
    if pending:
        yield pending, [0, len(pending)]


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        crosses_components = roots[src] != roots[dst]
        src = roots[src[crosses_components]]
        dst = roots[dst[crosses_components]]
    return roots
