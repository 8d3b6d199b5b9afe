"""Tests that the ML models beat simple baselines on holdout data, avoid leakage, and handle edge-case or empty input."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_input_df,
    read_table,
    make_sale,
    write_table,
)
from tillhouse.learning import colors, jobs, repeat_purchase, segments
from tillhouse.sources.inputs import CUTOVER
from tillhouse.storage.tables import Table


def customer_sales(data_dir):
    """Yield (customer ID, sale date, row) for each deduplicated transaction with a customer and a valid date."""
    for row in brute_force.get_latest_transactions(
        read_table(data_dir, "staged_transactions")
    ):
        customer = brute_force.customer_field(row, "id")
        sale_date = brute_force.parse_sale_date(row)
        if customer is not None and sale_date:
            yield customer, sale_date, row


def load_purchase_history(data_dir):
    """Return the catalog product IDs and each customer's purchases of them, split into train and holdout at the cutover."""
    catalog_ids = {
        row["product_id"] for row in read_table(data_dir, "product_catalog")
    } - {None}
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, sale_date, row in customer_sales(data_dir):
        for product in catalog_ids.intersection(brute_force.product_ids(row)):
            (train if sale_date < CUTOVER else holdout)[customer].add(product)
    return catalog_ids, train, holdout


def validate_recommendations(result_df, catalog_ids, train):
    """Return the recommendations by customer.

    Asserts that each list is as long as possible and contains only catalog products the customer has not bought.
    """
    recommendations = defaultdict(dict)
    for customer, rank, product in result_df.collect():
        recommendations[customer][product] = rank
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        assert recommendations[customer].keys() <= catalog_ids and purchased.isdisjoint(
            recommendations[customer]
        )
        assert sorted(recommendations[customer].values()) == list(
            range(1, min(10, len(catalog_ids) - len(purchased)) + 1)
        )
    return recommendations


@pytest.mark.parametrize(
    "job",
    [
        jobs.customer_segments,
        jobs.product_recommendations,
        jobs.repeat_purchase_model,
        jobs.store_revenue_forecast,
        jobs.color_imputation,
        jobs.unusual_transactions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert_rows_equal(job(spark, empty_dir), [])


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir", "large_dir"])
def test_segments_have_low_variance_and_saved_model_reproduces_assignments(
    spark, request, folder, tmp_path
):
    result_df = jobs.customer_segments(
        spark, request.getfixturevalue(folder), str(tmp_path)
    )
    pdf = result_df.toPandas()
    spend = pdf.monetary.astype(float).clip(lower=0)
    features = np.column_stack(
        [pdf.recency_days, np.log1p(pdf.frequency), np.log1p(spend)]
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(0) for segment in range(5)]
    )
    assert ((features - centroids[pdf.segment]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == pdf.segment
    ).mean() >= 0.95

    model_df = Table(spark, f"{tmp_path}/segment_model").read()
    assert_rows_equal(
        segments.assign_segments(result_df.drop("segment"), model_df),
        result_df.collect(),
    )


def test_identical_customers_share_one_segment(spark, tmp_path):
    write_table(
        tmp_path,
        "staged_transactions",
        [make_sale(n, f"t{n}", -5, customer=n) for n in range(3)],
    )
    assert_rows_equal(
        jobs.customer_segments(spark, str(tmp_path)),
        [(n, 0, 1, -5, 0) for n in range(3)],
    )


def test_recommendations_beat_popularity_baseline(spark, large_dir, tmp_path):
    catalog_ids, train, holdout = load_purchase_history(large_dir)
    recommendations = validate_recommendations(
        jobs.product_recommendations(spark, large_dir, str(tmp_path)),
        catalog_ids,
        train,
    )
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    best_sellers = sorted(
        catalog_ids, key=lambda product: (-buyer_counts[product], product)
    )
    ground_truth = {
        customer: new_products
        for customer in train
        if (new_products := holdout[customer] - train[customer])
    }

    model_hits = sum(
        not new_products.isdisjoint(recommendations[customer])
        for customer, new_products in ground_truth.items()
    )
    baseline_hits = sum(
        not new_products.isdisjoint(
            islice(
                (product for product in best_sellers if product not in train[customer]),
                10,
            )
        )
        for customer, new_products in ground_truth.items()
    )
    assert model_hits >= 1.1 * baseline_hits
    report_df = (
        Table(spark, f"{tmp_path}/recommendation_hit_rates").read().drop("hit_rate")
    )
    assert_rows_equal(
        report_df,
        [
            ("personal", len(ground_truth), model_hits),
            ("popular", len(ground_truth), baseline_hits),
        ],
    )


def test_recommendation_lists_are_short_only_when_catalog_is_exhausted(
    spark, odd_dir, crowded
):
    catalog_ids, train, _ = load_purchase_history(odd_dir)
    assert validate_recommendations(
        jobs.product_recommendations(spark, odd_dir), catalog_ids, train
    )


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(
    spark, medium_dir, tmp_path
):
    pdf = jobs.repeat_purchase_model(spark, medium_dir, str(tmp_path)).toPandas()
    positives = pdf.bought_again.sum()
    negatives = (~pdf.bought_again).sum()
    auc = (
        pdf.probability.rank()[pdf.bought_again].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= 0.72
    assert Table(
        spark, f"{tmp_path}/repeat_purchase_accuracy"
    ).read().first().area_under_roc == pytest.approx(auc)

    pre_cutover_df = make_input_df(
        spark,
        "staged_transactions",
        [row for _, day, row in customer_sales(medium_dir) if day < CUTOVER],
    )
    predictions_df = repeat_purchase.predict_repeat_purchase(
        pre_cutover_df, CUTOVER
    ).select("customer_id", "probability")
    assert_rows_equal(predictions_df, zip(pdf.customer_id, pdf.probability))


def test_repeat_purchase_features_and_labels_on_edge_cases(spark, odd_dir):
    ages_by_customer = defaultdict(list)
    for customer, sale_date, _ in customer_sales(odd_dir):
        ages_by_customer[customer].append((CUTOVER - sale_date).days)
    expected = [
        (
            customer,
            len(past_ages),
            min(past_ages),
            any(-90 < age <= 0 for age in sale_ages),
            True,
        )
        for customer, sale_ages in ages_by_customer.items()
        if (past_ages := [age for age in sale_ages if age > 0])
    ]
    result_df = jobs.repeat_purchase_model(spark, odd_dir)
    assert_rows_equal(
        result_df.withColumn("probability", result_df.probability.between(0, 1)),
        expected,
    )


def test_forecast_beats_mean_baseline(spark, large_dir):
    pdf = jobs.store_revenue_forecast(spark, large_dir).toPandas()
    errors = (
        pdf[["forecast", "baseline"]].sub(pdf.actual.astype(float), axis=0).abs().sum()
    )
    assert errors.forecast <= 0.9 * errors.baseline
    assert pdf.forecast.between(0, math.inf, inclusive="left").all()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_holdout(
    spark, tmp_path
):
    start = date(2025, 4, 1)
    days = [start - timedelta(age) for age in range(1, 71)]
    sales = [(1, day, 10 * day.isoweekday()) for day in days] + [
        (1, days[3], 5600),
        (1, start, 999),
    ]
    sales += [(2, day, 1) for day in days[:59]] + [(None, day, 1000) for day in days]
    rows = [
        make_sale(n, f"t{n}", amount, day=f"{day:%Y%m%d}", store=store)
        for n, (store, day, amount) in enumerate(sales)
    ]
    write_table(
        tmp_path,
        "staged_transactions",
        [*rows, make_sale(-1, "junk", 7, day="20250230", store=1)],
    )

    pdf = (
        jobs.store_revenue_forecast(spark, str(tmp_path))
        .orderBy("sale_date")
        .toPandas()
    )
    assert list(zip(pdf.store_id, pdf.sale_date)) == [
        (1, start + timedelta(n)) for n in range(28)
    ]
    assert list(pdf.actual) == [999] + [0] * 27
    assert list(pdf.baseline) == pytest.approx([140] * 28)
    assert list(pdf.forecast) == pytest.approx(
        [10 * day.isoweekday() for day in pdf.sale_date], abs=1
    )


def test_color_imputation_meets_accuracy_threshold(spark, small_dir):
    pdf = jobs.color_imputation(spark, small_dir).toPandas()
    labeled_pdf = pdf[pdf.known_color.notna()]
    assert (labeled_pdf.predicted_color == labeled_pdf.known_color).mean() >= 0.7
    assert set(pdf.predicted_color) <= set(labeled_pdf.known_color)
    assert pdf.color.equals(pdf.known_color.fillna(pdf.predicted_color))


@pytest.mark.parametrize(
    "own_color, color", [("Blue", "blue"), (' "NA"', "red"), (None, "red")]
)
def test_own_color_does_not_leak_into_prediction(spark, crowded, own_color, color):
    listings = [
        ("a", "Ruby hat", "Red"),
        ("b", "Navy hat", "blue"),
        ("c", None, '"Blue"'),
        ("", "ruby", "green"),
    ]
    listings += [
        ("d", "Navy sock", "blue"),
        ("d", "RUBY sock", own_color),
        (None, "ruby", "green"),
    ]
    columns = ("product_id", "product_name", "primary_color")
    catalog = [
        dict(zip(columns, listing), row_no=n) for n, listing in enumerate(listings)
    ]
    imputed_df = colors.impute_colors(make_input_df(spark, "product_catalog", catalog))
    sock_df = imputed_df.where("product_id = 'd'").select(
        "predicted_color", "color", "is_filled"
    )
    assert_rows_equal(sock_df, [("red", color, own_color != "Blue")])


def test_injected_anomalies_score_highest_with_expected_reason(spark, tmp_path):
    rng = random.Random(0)

    def make_card_sale(n, *prices):
        return make_sale(
            n,
            f"t{n}",
            *(prices or [10] * rng.randint(1, 3)),
            customer=n % 20,
            card_number=f"card {n % 20}",
        )

    anomalies = {
        "amount": make_card_sale(1000, *[10] * 40),
        "giveaway": make_card_sale(1001, 10, 10, "0.10"),
        "overcharge": make_card_sale(1004, 20),
        "product": make_card_sale(1002)
        | {"items": [{"product_id": "unlisted", "price": 20}]},
        "card": make_card_sale(1003, 10, 10)
        | {"customer": {"id": 3, "card_number": "card 4"}},
    }
    write_table(
        tmp_path,
        "staged_transactions",
        [*map(make_card_sale, range(600)), *anomalies.values()],
    )
    catalog = [
        {"row_no": n, "product_id": f"p{n}", "price_inr": "600"} for n in range(40)
    ]
    write_table(tmp_path, "product_catalog", catalog)
    top_df = (
        jobs.unusual_transactions(spark, str(tmp_path))
        .orderBy("score", ascending=False)
        .limit(len(anomalies))
    )
    assert_rows_equal(
        top_df.select("transaction_id", "reason"),
        [(row["id"], reason) for reason, row in anomalies.items()],
    )


def test_each_edge_case_transaction_gets_one_finite_anomaly_score(
    spark, odd_dir, crowded
):
    scores_df = jobs.unusual_transactions(spark, odd_dir).selectExpr(
        "transaction_id", "score BETWEEN 0 AND 100"
    )
    assert_rows_equal(
        scores_df,
        [
            (row["id"], True)
            for row in brute_force.get_latest_transactions(
                read_table(odd_dir, "staged_transactions")
            )
        ],
    )
