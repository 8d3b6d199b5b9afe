"""Co-occurrence counts and frequent itemsets over weighted baskets: sorted, distinct `items` and a `weight`."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
)

from tillhouse import session
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

# Items per side of a tile, which caps the pairs generated from one row at this number squared.
_TILE_SIZE = 64


def is_long_basket() -> Column:
    """Return a condition that is true for baskets spanning multiple tiles."""
    return size("items") > _TILE_SIZE


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return the weighted count of `baskets` that contain each `item`."""
    return (
        baskets.select(explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(_sum_weight("baskets"))
    )


def cooccurrences(baskets: DataFrame) -> DataFrame:
    """Return the weighted co-occurrence count (`together`) of each item pair `a` < `b`. `baskets` should be materialized."""
    return _generate_item_pairs(baskets).groupBy("a", "b").agg(_sum_weight("together"))


def trim_long_baskets(baskets: DataFrame, items_to_keep: DataFrame) -> DataFrame:
    """Prune long baskets, where irrelevant items are most expensive, down to `items_to_keep`."""
    pruned = lookup_join(
        _explode_baskets(baskets.filter(is_long_basket())),
        items_to_keep.select("item"),
        ["item"],
        "left_semi",
    )
    return baskets.filter(~is_long_basket()).unionByName(
        _collect_baskets(pruned, "basket").drop("basket")
    )


def mine_frequent_itemsets(baskets: DataFrame, min_support_count: int) -> DataFrame:
    """Return all itemsets, of any size, found in at least `min_support_count` baskets. `baskets` must be materialized.

    Itemsets grow by one item per pass, as in Apriori (Agrawal and Srikant, 1994): a basket generates a candidate
    only if it contains two frequent itemsets that differ in their last item. All state is kept in tables,
    whereas FP-growth would hold each item's entire conditional tree in one task's memory.
    """
    candidates = _explode_baskets(baskets).withColumn(
        "prefix", array().cast("array<string>")
    )
    levels = []
    while True:
        support_counts = candidates.groupBy("prefix", "item").agg(
            _sum_weight("baskets")
        )
        frequent = materialize(
            support_counts.filter(col("baskets") >= min_support_count)
        )
        levels.append(
            frequent.select(
                array_append("prefix", col("item")).alias("items"), "baskets"
            )
        )
        if frequent.groupBy("prefix").count().filter("count > 1").isEmpty():
            return reduce(DataFrame.union, levels)
        pruned = lookup_join(
            candidates, frequent.drop("baskets"), ["prefix", "item"], "left_semi"
        )
        extensible = materialize(
            _collect_baskets(pruned, "basket", "prefix").filter(size("items") > 1)
        )
        candidates = _generate_item_pairs(extensible).select(
            "basket",
            "weight",
            array_append("prefix", col("a")).alias("prefix"),
            col("b").alias("item"),
        )


def _generate_item_pairs(baskets: DataFrame) -> DataFrame:
    """Generate each basket's item pairs `a` < `b`, streamed into the caller's partial aggregation without materializing.

    Long baskets are first split into tiles, which are repartitioned across the cluster.
    """
    other_cols = baskets.drop("items").columns
    tiles = (
        baskets.filter(is_long_basket())
        .withColumn("i", explode(sequence(lit(1), size("items"), lit(_TILE_SIZE))))
        .withColumn("j", explode(sequence("i", size("items"), lit(_TILE_SIZE))))
        .select(
            *other_cols,
            F.slice("items", "i", _TILE_SIZE).alias("left"),
            F.slice("items", "j", _TILE_SIZE).alias("right")
        )
        .repartition(
            session.get_shuffle_partitions(baskets.sparkSession), "left", "right"
        )
    )
    untiled = baskets.filter(~is_long_basket()).select(
        *other_cols, col("items").alias("left"), col("items").alias("right")
    )
    return (
        untiled.union(tiles)
        .select(*other_cols, explode("left").alias("a"), "right")
        .select(*other_cols, "a", explode("right").alias("b"))
        .filter(col("a") < col("b"))
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode to one row per `item`, with a generated `basket` id that is stable across retries on materialized input."""
    with_ids = baskets.withColumn("basket", monotonically_increasing_id())
    return with_ids.select("basket", "weight", explode("items").alias("item"))


def _collect_baskets(exploded: DataFrame, *keys: str) -> DataFrame:
    """Regroup exploded items into one row per basket; the collected list is never longer than the source array."""
    return exploded.groupBy(*keys, "weight").agg(
        sort_array(collect_list("item")).alias("items")
    )


def _sum_weight(alias: str) -> Column:
    return F.sum("weight").alias(alias)
