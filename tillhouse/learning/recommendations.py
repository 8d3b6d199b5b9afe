"""Next-purchase product recommendations.

A purchase is modelled as two choices: a category, from the customer's category distribution smoothed towards
the global distribution, and then a product, by its popularity within that category.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count_distinct,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.models.products import latest_listings
from tillhouse.models.sales import customer_sales
from tillhouse.operators.running import count_before, group_sum, with_running_aggregates
from tillhouse.operators.skew import hot_key_condition, lookup_join
from tillhouse.storage.scratch import materialize

# Weight of the global category prior, as a pseudo-count of purchased products.
_PRIOR_PRODUCTS = 4.0
# The `shelf` key of the global ranking. Per-category keys are the category name prefixed with a slash.
_ALL_CATEGORIES = ""


def get_customer_purchases(
    staged: DataFrame, catalog: DataFrame, cutover: date
) -> DataFrame:
    """Materialise each customer's distinct catalogue products; `is_past` if first purchased before the cutover."""
    lines = customer_sales(staged).select(
        "customer_id", "sale_date", explode("product_ids").alias("product_id")
    )
    purchases = lines.groupBy("customer_id", "product_id").agg(
        (F.min("sale_date") < cutover).alias("is_past")
    )
    return materialize(
        lookup_join(purchases, _product_categories(catalog), ["product_id"], "inner")
    )


def rank_products(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each product's `rank` by buyer count and its purchase share, per category (`shelf`) and globally."""
    counts = (
        _product_categories(catalog)
        .join(history.groupBy("product_id").count(), "product_id", "left")
        .fillna(0)
    )
    exploded = materialize(
        counts.withColumn("shelf", explode(array("shelf", lit(_ALL_CATEGORIES))))
    )
    aggregates = {"ahead": count_before(), "overall": group_sum(col("count"))}
    ranked = with_running_aggregates(
        exploded,
        ["shelf"],
        [desc("count"), "product_id"],
        aggregates,
        hot_key_condition(exploded, ["shelf"]),
    )
    return ranked.select(
        "shelf",
        (zeroifnull("ahead") + 1).alias("rank"),
        "product_id",
        zeroifnull(try_divide("count", "overall")).alias("shelf_share"),
        (col("count") / max(history.count(), 1)).alias("shop_share"),
    )


def recommend(
    history: DataFrame, ranking: DataFrame, top_k: int = 10, *, personal: bool = True
) -> DataFrame:
    """Return each customer's `top_k` unpurchased products, ranked by popularity alone if `personal` is false.

    Scores decrease with rank within a `shelf`, so for a customer who has purchased n of its products, the
    best candidates are in its top n + `top_k`. Scoring only those is exact, and scales with the number of
    purchases rather than with the cross join of customers and products.
    """
    shelf_keys = array(lit(_ALL_CATEGORIES), *(["shelf"] if personal else []))
    counts = (
        history.select("customer_id", explode(shelf_keys).alias("shelf"))
        .groupBy("customer_id", "shelf")
        .count()
    )
    candidate_ranks = counts.withColumn(
        "rank", explode(sequence(lit(1), col("count") + top_k))
    )
    affinity = when(
        col("shelf") != _ALL_CATEGORIES, col("count") * col("shelf_share")
    ).otherwise(0)
    score = affinity + _PRIOR_PRODUCTS * col("shop_share")
    candidates = (
        lookup_join(candidate_ranks, ranking, ["shelf", "rank"], "inner")
        .select("customer_id", "product_id", score.alias("score"))
        .unionByName(
            history.select("customer_id", "product_id"), allowMissingColumns=True
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_owned"))
        .filter(~col("is_owned"))
    )
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    )
    return candidates.select("customer_id", rank.alias("place"), "product_id").filter(
        col("place") <= top_k
    )


def hit_rates(purchases: DataFrame, **recommendations_by_name: DataFrame) -> DataFrame:
    """Return the hit rate of each recommendation set, over existing customers who later bought a new product."""
    holdout = purchases.filter(~col("is_past")).select("customer_id", "product_id")
    periods = purchases.groupBy("customer_id").agg(
        (F.min("is_past") < F.max("is_past")).alias("in_both")
    )
    num_evaluated = periods.filter("in_both").count()
    hits = count_distinct("customer_id")
    rates = (
        recommendations.join(holdout, ["customer_id", "product_id"]).agg(
            lit(name).alias("lists"),
            lit(num_evaluated).cast("bigint").alias("judged"),
            hits.alias("hits"),
            try_divide(hits, lit(num_evaluated)).alias("hit_rate"),
        )
        for name, recommendations in recommendations_by_name.items()
    )
    return reduce(DataFrame.union, rates)


def _product_categories(catalog: DataFrame) -> DataFrame:
    shelf_key = concat_ws("", lit("/"), "category")
    return latest_listings(catalog).select("product_id", shelf_key.alias("shelf"))
