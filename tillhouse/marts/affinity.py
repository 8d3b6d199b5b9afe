"""Market basket analysis. A basket is the set of products in a valid sale, including any not in the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tillhouse.models.sales import weighted_itemsets
from tillhouse.operators.baskets import (
    cooccurrences,
    mine_frequent_itemsets,
    is_long_basket,
    item_counts,
    trim_long_baskets,
)
from tillhouse.operators.page_rank import page_rank
from tillhouse.operators.skew import fits_broadcast, lookup_join
from tillhouse.storage.scratch import materialize


def product_pairs(staged: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with confidence and lift."""
    baskets = materialize(weighted_itemsets(staged))
    product_counts = materialize(
        item_counts(baskets).filter(col("baskets") >= min_baskets)
    )
    pair_count = col("together")
    pairs = cooccurrences(trim_long_baskets(baskets, product_counts)).filter(
        pair_count >= min_baskets
    )
    can_broadcast = fits_broadcast(product_counts)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs,
            product_counts.toDF(side, f"baskets_{side}"),
            [side],
            "inner",
            is_small=can_broadcast,
        )
    confidence = pair_count / col("baskets_a")
    return pairs.select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        "together",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * _count_baskets(baskets) / col("baskets_b")).alias("lift"),
    )


def frequent_itemsets(
    staged: DataFrame, inverse_min_support: int = 1000, min_baskets: int = 3
) -> DataFrame:
    """Return itemsets of any size with support >= 1 / `inverse_min_support` and at least `min_baskets` baskets."""
    baskets = materialize(weighted_itemsets(staged))
    basket_count = _count_baskets(baskets)
    return mine_frequent_itemsets(
        baskets, max(min_baskets, -(-basket_count // inverse_min_support))
    ).select(
        col("items").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def product_rank(staged: DataFrame) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count.

    Short baskets are aggregated into edges. Long baskets are passed as cliques to avoid expanding them into pairs.
    """
    baskets = materialize(weighted_itemsets(staged))
    edges = cooccurrences(baskets.filter(~is_long_basket())).withColumnRenamed(
        "together", "weight"
    )
    cliques = baskets.filter(is_long_basket()).withColumnRenamed("items", "names")
    return page_rank(edges, cliques).withColumnRenamed("name", "product_id")


def _count_baskets(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("weight")).first()[0] or 0
