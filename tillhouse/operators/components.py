"""Connected components over undirected edges between nodes `a` and `b`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse import session
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

# Conservative size estimate for one row of two node ids in a broadcast hash table.
_LABEL_BYTES = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated integer `node` with its `component` (the minimum node id in it) and component `size`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is mapped to the member of its
    neighbourhood with the minimum hash, and the edges are relabelled. The graph shrinks by a constant fraction per
    iteration, so chains take O(log n) iterations, and no node's adjacency list is ever collected in one place.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    while edge_count := edges.count():
        can_broadcast = 2 * edge_count * _LABEL_BYTES < session.get_broadcast_threshold(
            edges.sparkSession
        )
        mapping = _choose_representatives(edges, seed=len(contractions))
        mapping = mapping if can_broadcast else materialize(mapping)
        contractions.append((mapping, can_broadcast))
        edges = materialize(
            _normalize_edges(
                _relabel(
                    _relabel(edges, "a", mapping, can_broadcast),
                    "b",
                    mapping,
                    can_broadcast,
                )
            )
        )

    labels = edges.toDF("node", "label").limit(0)
    can_broadcast_labels = True
    for mapping, can_broadcast in reversed(contractions):
        labels = _relabel(mapping, "label", labels, can_broadcast_labels)
        can_broadcast_labels = can_broadcast
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(
        labels, components, ["label"], is_small=can_broadcast_labels
    ).drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = (
        struct(col(src).alias("node"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(inline(array(*directions)))


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("label")
        )

    representative = F.min(least(build_sort_key("node"), build_sort_key("other")))[
        "label"
    ]
    return _symmetrize_edges(edges).groupBy("node").agg(representative.alias("label"))


def _relabel(
    df: DataFrame, node_col: str, labels: DataFrame, can_broadcast_labels: bool
) -> DataFrame:
    """Replace the nodes in `node_col` with their labels, leaving unlabelled nodes unchanged."""
    labels = labels.select(col("node").alias(node_col), col("label").alias("_new"))
    joined = lookup_join(df, labels, [node_col], is_small=can_broadcast_labels)
    return joined.withColumn(node_col, coalesce("_new", node_col)).select(*df.columns)
