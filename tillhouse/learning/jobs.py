"""Machine learning jobs that run on a directory of input tables.

Output tables are written under `out`. If it is omitted, they go to scratch storage until the application ends.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    anomalies,
    colors,
    forecast,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.marts.customers import rfm_metrics
from tillhouse.sources.inputs import CUTOVER, read_catalog, read_staged
from tillhouse.storage.outputs import save

_log = logging.getLogger(__name__)


def customer_segments(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit five customer segments, save them as `segment_model`, and assign each customer to one."""
    customers = rfm_metrics(read_staged(spark, data_dir))
    return segments.assign_segments(
        customers, save(segments.fit_segments(customers), out, "segment_model")
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Recommend ten products per customer from sales before the cutover, and evaluate them on later sales."""
    catalog = read_catalog(spark, data_dir)
    purchases = recommendations.get_customer_purchases(
        read_staged(spark, data_dir), catalog, cutover
    )
    history = purchases.filter("is_past")
    ranking = recommendations.rank_products(history, catalog)
    personal = save(recommendations.recommend(history, ranking), out, "recommendations")
    popular = recommendations.recommend(history, ranking, personal=False)
    _report_metrics(
        recommendations.hit_rates(purchases, personal=personal, popular=popular),
        out,
        "recommendation_hit_rates",
    )
    return personal


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, out: str | None = None, cutover: date = CUTOVER
) -> DataFrame:
    """Predict each customer's probability of buying within 90 days of the cutover, and evaluate on later sales."""
    predictions = repeat_purchase.predict_repeat_purchase(
        read_staged(spark, data_dir), cutover
    )
    _report_metrics(
        repeat_purchase.evaluate(predictions), out, "repeat_purchase_accuracy"
    )
    return predictions


def store_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    start: date = date(2025, 4, 1),
) -> DataFrame:
    """Forecast four weeks of daily revenue per store, alongside the actuals."""
    return save(
        forecast.forecast_store_revenue(read_staged(spark, data_dir), start),
        out,
        "store_revenue_forecast",
    )


def color_imputation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Impute missing colours from product names and descriptions, and save the resulting catalogue."""
    imputed = save(
        colors.impute_colors(read_catalog(spark, data_dir)), out, "catalog_with_colors"
    )
    return imputed.select("product_id", "known_color", "predicted_color", "color")


def unusual_transactions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each transaction from its amount, basket and card usage."""
    scores = anomalies.score_transactions(
        read_staged(spark, data_dir), read_catalog(spark, data_dir)
    )
    return save(scores, out, "transaction_scores")


def _report_metrics(metrics: DataFrame, out: str | None, name: str) -> None:
    """Save and log a small table of model evaluation metrics."""
    for row in save(metrics, out, name).collect():
        _log.info("%s: %s", name, row.asDict())
