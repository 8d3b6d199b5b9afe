"""Weighted PageRank on an undirected graph, without expanding large cliques into pairwise edges.

All contributions are routed through hubs. Each node has its own hub, which its neighbours send to, and each
clique has one that all its members send to and receive from. A member cancels its own contribution by
sending the negated value to its own hub. A clique of n nodes therefore needs n links instead of n^2.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tillhouse.operators.skew import fits_broadcast, lookup_join
from tillhouse.storage.scratch import materialize

_STEPS_PER_CHECK = 4


def page_rank(
    edges: DataFrame, cliques: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each node's `name`, number of `neighbours` and PageRank `score`; the scores sum to 1.

    `edges` holds the node names `a` and `b` with a `weight`. Each row of `cliques` holds an array of two or more
    distinct `names`, and adds its `weight` to the edge between every pair of them.

    Iteration stops once a step changes no score by more than `tolerance` times the teleport term. The
    solution is a non-negative operator applied to that term, so every score's relative error is
    then within `tolerance` as well.
    """
    endpoints = materialize(_edge_endpoints(edges, cliques))
    nodes = materialize(_build_nodes(endpoints))
    can_broadcast = fits_broadcast(nodes)
    links = materialize(_build_links(endpoints, nodes, can_broadcast))
    receivers = links.filter((col("hub") == col("node")) | (col("hub") < 0)).select(
        "hub", "node"
    )

    node_count, total_strength = nodes.agg(count("*"), F.sum("strength")).first()
    teleport = (1 - damping) / max(node_count, 1)
    # An undirected graph has real eigenvalues, for which this momentum is optimal (Golub and Varga, 1961).
    momentum = 2 / (1 + math.sqrt(1 - damping**2)) - 1
    hub_aggs = [
        F.sum(col("guess") * col("share")).alias("inflow"),
        *(
            F.max(when(col("hub") == col("node"), col(name))).alias(name)
            for name in ("guess", "previous")
        ),
    ]
    score = teleport + damping * F.sum("inflow")
    node_aggs = [
        score.alias("score"),
        (score + momentum * (score - F.max("previous"))).alias("guess"),
        F.max("guess").alias("previous"),
    ]

    # Without teleportation, scores would be proportional to strength, which makes it a good initial estimate.
    initial_score = teleport + damping * col("strength") / lit(total_strength)
    scores = nodes.withColumns({"guess": initial_score, "previous": initial_score})
    max_delta = math.inf
    while max_delta > tolerance * teleport:
        for _ in range(_STEPS_PER_CHECK):
            hub_inflows = (
                lookup_join(links, scores, ["node"], "inner", is_small=can_broadcast)
                .groupBy("hub")
                .agg(*hub_aggs)
            )
            scores = hub_inflows.join(receivers, "hub").groupBy("node").agg(*node_aggs)
        scores = materialize(scores)
        max_delta = (
            scores.agg(F.max(F.abs(col("score") - col("previous")))).first()[0] or 0.0
        )
    return (
        scores.join(nodes, "node")
        .join(_count_neighbours(links, receivers), "node")
        .select("name", "neighbours", "score")
    )


def _edge_endpoints(edges: DataFrame, cliques: DataFrame) -> DataFrame:
    """Return one row per edge direction (`name`, `other`) and per clique member (`name`, negative `clique` id)."""
    directions = (
        struct(col(src).alias("name"), col(dst).alias("other"))
        for src, dst in ("ab", "ba")
    )
    with_ids = cliques.withColumns(
        {"clique": -1 - monotonically_increasing_id(), "partners": size("names") - 1}
    )
    members = with_ids.select(
        explode("names").alias("name"), "clique", "weight", "partners"
    )
    directed_edges = edges.select(
        inline(array(*directions)), "weight", lit(1).alias("partners")
    )
    return directed_edges.unionByName(members, allowMissingColumns=True)


def _build_nodes(endpoints: DataFrame) -> DataFrame:
    """Return each name's positive `node` id, `strength` (total edge weight) and `echo` (self-loop weight from its cliques)."""
    totals = endpoints.groupBy("name").agg(
        F.sum(col("weight") * col("partners")).alias("strength"),
        F.sum(when(isnotnull("clique"), col("weight")).otherwise(0)).alias("echo"),
    )
    return totals.withColumn("node", monotonically_increasing_id() + 1)


def _build_links(
    endpoints: DataFrame, nodes: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the fraction (`share`) of its score that each `node` sends to a `hub`."""
    node_hubs = nodes.selectExpr("name AS other", "node AS hub")
    senders = lookup_join(endpoints, nodes, ["name"], is_small=can_broadcast)
    out_links = lookup_join(senders, node_hubs, ["other"], is_small=can_broadcast)
    return out_links.selectExpr(
        "node", "coalesce(hub, clique) AS hub", "weight / strength AS share"
    ).union(nodes.selectExpr("node", "node", "-echo / strength"))


def _count_neighbours(links: DataFrame, receivers: DataFrame) -> DataFrame:
    """Count each node's distinct neighbours by OR-ing the sender bitmaps of its hubs, excluding the node itself."""
    return (
        links.groupBy("hub", bitmap_bucket_number("node").alias("bucket"))
        .agg(bitmap_construct_agg(bitmap_bit_position("node")).alias("senders"))
        .join(receivers, "hub")
        .groupBy("node", "bucket")
        .agg(bitmap_count(bitmap_or_agg("senders")).alias("heard"))
        .groupBy("node")
        .agg((F.sum("heard") - 1).alias("neighbours"))
    )
