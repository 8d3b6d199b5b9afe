"""Product sales reports. Line items are aggregated before the catalogue join to avoid skew from best sellers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when, zeroifnull

from tillhouse.functions.money import as_money, safe_ratio, total
from tillhouse.functions.products import color_key
from tillhouse.models.products import latest_listings
from tillhouse.models.sales import dated_sales, sold_items, latest_sales
from tillhouse.operators.running import (
    group_sum,
    sum_before,
    with_sliced_running_aggregates,
)

# A product gets the first class whose threshold exceeds the cumulative revenue share (in percent) of
# the products ranked above it. The rest are class C.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products_by_month(
    staged: DataFrame, catalog: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top `places` products by revenue per month and category, with ties broken by lowest id."""
    product_sales = _aggregate_product_sales(dated_sales(staged), "sale_month").filter(
        col("product_id").isNotNull()
    )
    enriched = product_sales.join(
        latest_listings(catalog), "product_id", "left"
    ).fillna("unknown", ["category"])
    rank_window = Window.partitionBy("sale_month", "category").orderBy(
        desc("revenue"), "product_id"
    )
    ranked = enriched.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return ranked.select(
        "sale_month", "category", "place", "product_id", "units", "revenue"
    )


def brand_color_revenue(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate units and revenue by brand and colour, with each colour's share of brand revenue."""
    enriched = _aggregate_product_sales(latest_sales(staged)).join(
        latest_listings(catalog), "product_id", "left"
    )
    grouped = enriched.fillna("unknown", ["brand"]).groupBy(
        "brand", color_key(col("primary_color")).alias("color")
    )
    totals = grouped.agg(
        F.sum("units").alias("units"), total("revenue").alias("revenue")
    )
    return totals.withColumn(
        "brand_share",
        safe_ratio(col("revenue"), F.sum("revenue").over(Window.partitionBy("brand"))),
    )


def product_abc(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each catalogue product by cumulative revenue as 'A', 'B', 'C', 'no_revenue' or 'unsold'."""
    catalog_ids = catalog.select("product_id").dropna().distinct()
    products = catalog_ids.join(
        _aggregate_product_sales(latest_sales(staged)), "product_id", "left"
    ).select(
        "product_id",
        zeroifnull("units").alias("units"),
        as_money("revenue").alias("revenue"),
    )
    revenue = col("revenue")
    positive_revenue = when(revenue > 0, revenue)
    aggregates = {
        "before": sum_before(positive_revenue),
        "overall": group_sum(positive_revenue),
    }
    ranked = with_sliced_running_aggregates(
        products, [], [revenue.desc(), "product_id"], aggregates
    )
    preceding_revenue = zeroifnull("before")
    total_revenue = col("overall")
    abc_class = when(col("units") == 0, "unsold").when(revenue <= 0, "no_revenue")
    for label, threshold in ABC_THRESHOLDS.items():
        abc_class = abc_class.when(
            preceding_revenue * 100 < total_revenue * threshold, label
        )
    return ranked.select(
        *products.columns,
        safe_ratio(preceding_revenue + positive_revenue, total_revenue).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def _aggregate_product_sales(sales: DataFrame, *keys: str) -> DataFrame:
    per_product = sold_items(sales).groupBy(*keys, "product_id")
    return per_product.agg(count("*").alias("units"), total("price").alias("revenue"))
