"""Repeat-purchase propensity model."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from tillhouse.models.sales import customer_sales
from tillhouse.storage.scratch import materialize


def predict_repeat_purchase(
    staged: DataFrame, cutover: date, horizon_days: int = 90
) -> DataFrame:
    """Predict the `probability` of a purchase within `horizon_days` of the cutover for customers with a prior sale.

    A logistic regression is trained on a snapshot taken one horizon earlier, so no data from the cutover
    onwards leaks into its features or labels. `bought_again` is the observed outcome.
    """
    train_cutoff = cutover - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_history_features(
            customer_sales(staged), [train_cutoff, cutover], horizon_days
        )
    )
    probability = _fit_logistic_regression(
        snapshots.filter(col("as_of") == train_cutoff)
    )
    return snapshots.filter(col("as_of") == cutover).select(
        "customer_id",
        "transactions",
        "recency_days",
        "bought_again",
        probability.alias("probability"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics with the exact ROC AUC, which is null unless both classes are present."""
    num_customers, num_buyers = predictions.agg(
        count("*"), count_if("bought_again")
    ).first()
    auc = None
    if 0 < num_buyers < num_customers:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", numBins=0
        )
        auc = evaluator.evaluate(
            predictions.withColumn("label", col("bought_again").cast("double"))
        )
    return predictions.sparkSession.range(1, numPartitions=1).select(
        lit(num_customers).cast("bigint").alias("customers"),
        lit(num_buyers).cast("bigint").alias("bought_again"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def _build_history_features(
    sales: DataFrame, as_of_dates: list[date], horizon_days: int
) -> DataFrame:
    age_days = datediff("as_of", "sale_date")
    is_past = age_days > 0
    grouped_sales = sales.withColumn("as_of", explode(lit(as_of_dates))).groupBy(
        "customer_id", "as_of"
    )
    return grouped_sales.agg(
        count_if(is_past).alias("transactions"),
        count_if(age_days.between(1, horizon_days)).alias("recent_transactions"),
        F.min(when(is_past, age_days)).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        bool_or(age_days.between(1 - horizon_days, 0)).alias("bought_again"),
    ).filter(col("transactions") > 0)


def _fit_logistic_regression(training: DataFrame) -> Column:
    num_customers, num_buyers = training.agg(
        count("*"), count_if("bought_again")
    ).first()
    if not 0 < num_buyers < num_customers:
        return lit((num_buyers + 1) / (num_customers + 2))
    features = [
        log1p(name)
        for name in (
            "transactions",
            "recent_transactions",
            "recency_days",
            "tenure_days",
        )
    ]
    examples = training.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(examples)
    # Round off floating-point noise from summation order so the probabilities are reproducible.
    weights = model.coefficients.toArray().round(5).tolist()
    log_odds = sum(
        (weight * feature for weight, feature in zip(weights, features)),
        round(model.intercept, 5),
    )
    return 1 / (1 + exp(-log_odds))
