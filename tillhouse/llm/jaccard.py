"""Exact Jaccard similarity self-join of documents on their word shingles.

Identical texts are deduplicated first. `find_candidate_groups` then assigns the distinct texts to groups. Each group
forms one signature tree, whose subtrees are traversed in pairs.

Counting links in a cluster of near-duplicates is quadratic in its distinct texts, with the work balanced across
tasks. Computing only the components avoids that cost: a first pass over adjacent subtrees connects most of a
cluster, and only the remaining texts are then compared with the others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tillhouse.llm.batches import prepare_arrow_text
from tillhouse.llm.expressions import WORD_PATTERN, sanitize_text
from tillhouse.llm.neighbourhoods import SimilarityConfig, find_candidate_groups
from tillhouse.llm.shingles import shingle_count
from tillhouse.llm.subtrees import (
    SUBTREE_WEIGHT,
    adjacent_subtree_pairs,
    assign_subtrees,
    candidate_subtree_pairs,
    traverse,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize, scratch_scope


def similarity_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    subtree_weight: int = SUBTREE_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Documents are linked if their similarity is at or above the threshold. `n_links` counts the other rows linked to
    a row, and `component_id` is the minimum `doc_id` in its connected component, including its own.

    Null texts and texts without words have no links. Duplicate rows count as copies of each other. Links depend only
    on the text, not the id; a component whose ids are all null has a null `component_id`. Other columns are ignored,
    and empty input returns an empty result.
    """
    shingle_counts = docs.select(
        "doc_id",
        _text_digest(),
        shingle_count("text", config.width).alias("n_shingles"),
    )
    clusters = _cluster_texts(docs, config, subtree_weight, count_links=True)
    return lookup_join(materialize(shingle_counts), clusters, ["digest"]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def deduplicate_by_similarity(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    subtree_weight: int = SUBTREE_WEIGHT,
) -> DataFrame:
    """Keep exactly one row per `similarity_classes` component: the one with the minimum `doc_id`, unchanged.

    Null ids sort last, and ties are broken by hash. Texts without words have no links, so all of them are kept.
    """
    clusters = _cluster_texts(docs, config, subtree_weight, count_links=False)
    rows = lookup_join(
        docs.select(struct("*").alias("row"), _text_digest()), clusters, ["digest"]
    )
    is_canonical = col("is_first") & col("row.doc_id").eqNullSafe(col("component_id"))
    canonical = (
        rows.filter(is_canonical)
        .groupBy("digest")
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
    )
    return (
        rows.filter(col("n_links").isNull())
        .select("row")
        .union(canonical.select("row"))
        .select("row.*")
    )


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _cluster_texts(
    docs: DataFrame, config: SimilarityConfig, subtree_weight: int, *, count_links: bool
) -> DataFrame:
    """Return `component_id`, `n_links` and `is_first` for each text `digest` whose rows have links.

    `is_first` marks the component's canonical text. If `count_links` is false, `n_links` is only a lower bound.
    """
    if config.width < 1 or not 0 < config.min_percent <= 100:
        raise ValueError(
            "shingles need a word or more, and the threshold is a percentage from 1 to 100"
        )
    rows = docs.select("doc_id", prepare_arrow_text().alias("text")).filter(
        col("text").rlike(WORD_PATTERN)
    )
    rows = rows.select("*", _text_digest(), xxhash64("text").alias("tag"))
    with scratch_scope() as keep:
        deduplicated = rows.groupBy("digest", "tag").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        nodes = materialize(
            deduplicated.withColumn("node", monotonically_increasing_id())
        )
        candidates = materialize(
            nodes.join(find_candidate_groups(rows.select("tag", "text"), config), "tag")
        )
        texts = lookup_join(
            rows.select("digest", "text"),
            candidates.select("digest", "node"),
            ["digest"],
            "inner",
        )
        texts = texts.select("node", "text").dropDuplicates(["node"])

        members = candidates.select(
            "node", "size", "copies", "groups", explode("groups").alias("group")
        )
        members = assign_subtrees(
            members.withColumn("settled", lit(False)), subtree_weight
        )
        if count_links:
            edges = traverse(
                candidate_subtree_pairs(members, config), members, texts, config
            )
        else:
            edges = _spanning_edges(members, texts, config, subtree_weight)
        return keep(_label_classes(nodes, edges))


def _spanning_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig, subtree_weight: int
) -> DataFrame:
    """Return enough edges to preserve the connected components, skipping only pairs already known to be connected."""
    edges = traverse(adjacent_subtree_pairs(members), members, texts, config)
    large_groups = members.filter("subtree > 1").select("group").distinct()
    if large_groups.isEmpty():
        return edges
    candidates = lookup_join(members, large_groups, ["group"], "semi").join(
        _find_components(edges), "node", "left"
    )
    candidates = materialize(candidates)
    component_sizes = (
        candidates.filter(col("component").isNotNull())
        .groupBy("group", "component")
        .count()
    )
    largest = component_sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    in_largest = (col("component") == col("largest")).eqNullSafe(True)
    candidates = assign_subtrees(
        lookup_join(candidates, largest, ["group"]).withColumn("settled", in_largest),
        subtree_weight,
    )
    return edges.union(
        traverse(candidate_subtree_pairs(candidates, config), candidates, texts, config)
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.select(col("node").alias("a"), col("root").alias("b"))
    ).drop("size")


def _label_classes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    link_counts = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(edges), "node")
    )
    linked = nodes.join(link_counts, "node", "left").select(
        "digest",
        "doc_id",
        coalesce("component", "node").alias("component"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    linked = materialize(linked.filter("n_links > 0"))
    canonical = linked.groupBy("component").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    )
    return lookup_join(linked, canonical, ["component"], "inner").select(
        "digest",
        col("first.doc_id").alias("component_id"),
        "n_links",
        (col("digest") == col("first.digest")).alias("is_first"),
    )
