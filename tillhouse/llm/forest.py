"""A random forest trained with MLlib and scored with native Spark SQL expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import aggregate, array_repeat, avg, lit, when

from tillhouse.llm.expressions import nested_literal, let
from tillhouse.storage.scratch import scratch_folder

_NODES_SCHEMA = "array<struct<feature: int, threshold: double, left: int, right: int, vote: double>>"


@dataclass(frozen=True)
class Forest:
    """A forest as a flat node list in which leaves point to themselves. JSON-serialisable via `dataclasses.asdict`."""

    nodes: Sequence[dict]
    roots: Sequence[int]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the leaf probability of label 1 for an array of doubles, averaged over all trees."""
        nodes = nested_literal(self.nodes, _NODES_SCHEMA)

        def average_votes(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                goes_left = values[node["feature"]] <= node["threshold"]
                return nodes[when(goes_left, node["left"]).otherwise(node["right"])]

            def add_vote(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + aggregate(array_repeat(lit(0), self.depth), nodes[root], descend)[
                        "vote"
                    ]
                )

            return aggregate(
                nested_literal(self.roots, "array<int>"), lit(0.0), add_vote
            ) / len(self.roots)

        return let(features, average_votes)


def fit_forest(
    examples: DataFrame, trees: int = 30, depth: int = 8, seed: int = 0
) -> Forest:
    """Fit a random forest to `features` (arrays of doubles) and a 0/1 `label`.

    If only one class is present, the forest always predicts it. For empty input, it predicts 0.5.
    """
    spark = examples.sparkSession
    mean_label = examples.agg(avg("label")).first()[0]
    if mean_label in (None, 0, 1):
        return Forest(
            [_make_leaf(0, 0.5 if mean_label is None else mean_label)], [0], 0
        )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed
    )
    model_path = f"{scratch_folder(spark)}/forest"
    classifier.fit(
        examples.select(array_to_vector("features").alias("features"), "label")
    ).save(model_path)
    # The saved model has one row per node, and each tree has fewer than 2^(depth + 1) nodes.
    rows = (
        spark.read.parquet(f"{model_path}/data")
        .toDF("tree", "node")
        .select("tree", "node.*")
        .collect()
    )
    rows.sort(key=lambda row: (row.tree, row.id))
    node_index = {(row.tree, row.id): index for index, row in enumerate(rows)}
    return Forest(
        [_make_node(row, node_index) for row in rows],
        [node_index[tree, 0] for tree in range(trees)],
        depth,
    )


def _make_leaf(index: int, vote: float) -> dict:
    return {"feature": 0, "threshold": 0.0, "left": index, "right": index, "vote": vote}


def _make_node(row: Row, node_index: dict[tuple[int, int], int]) -> dict:
    node = _make_leaf(
        node_index[row.tree, row.id], row.impurityStats[1] / sum(row.impurityStats)
    )
    if row.leftChild < 0:
        return node
    return node | {
        "feature": row.split.featureIndex,
        "threshold": row.split.leftCategoriesOrThreshold[0],
        "left": node_index[row.tree, row.leftChild],
        "right": node_index[row.tree, row.rightChild],
    }
