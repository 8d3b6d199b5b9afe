"""Small test cases with hand-computed expected results, covering ties, nulls and boundaries."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, make_sale, write_table
from tillhouse.cli import main
from tillhouse.marts import jobs as marts
from tillhouse.plans import jobs as plans
from tillhouse.quality import jobs as quality


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, staged=(), options=None, **tables):
        for name, rows in (tables | {"staged_transactions": list(staged)}).items():
            write_table(tmp_path, name, rows)
        return job(spark, str(tmp_path), **(options or {}))

    return run_job


def make_rate_document(day, cad, inr):
    return {
        "rate_date": date.fromisoformat(day),
        "status": 200,
        "body": f'{{"eur": {{"cad": {cad}, "inr": {inr}}}}}',
    }


def make_listings(*prices):
    return [
        {"row_no": n, "product_id": f"p{n}", "price_inr": price}
        for n, price in enumerate(prices)
    ]


def test_duplicate_transaction_ids_cross_join_phones_and_extensions(run):
    rows = [
        make_sale(1, "a", customer=1, phone="111-222-3333x44"),
        make_sale(2, "a", customer=2, phone="555-666-7777"),
    ]
    rows += [
        make_sale(3, None, customer=3, phone="111-222-3333x44"),
        *[make_sale(4, "b", customer=4, phone="123x4")] * 2,
    ]
    # Each row sharing the transaction ID selects a phone format, which is then applied to both rows' phones.
    phones = ("111-222-3333", "--", "122-233-3344", "555-666-7777")
    cross_joined = [
        (customer, phone, extension)
        for customer in (1, 2)
        for phone in phones
        for extension in ("44", None)
    ]
    dimension_df = run(plans.customers_dim_joined, rows).select(
        "customer_id", "phone", "extension"
    )
    assert_rows_equal(
        dimension_df, [*cross_joined, (3, None, None), (4, "123-123-123", None)]
    )


def test_refund_matching_classifies_every_refund_and_matches_each_purchase_once(run):
    prices = [10, 20, -20, 30, -31, -10, -10]
    rows = [
        make_sale(n, f"t{n}", price, day=f"2024060{n + 1}")
        for n, price in enumerate(prices)
    ]
    rows += [
        make_sale(10, "nobody", -1, customer=None),
        make_sale(11, "never", -1, day="20240230"),
    ]
    refunds_df = run(marts.refund_matching, rows).select(
        "transaction_id", "purchase_id", "days_kept", "verdict"
    )
    matched = [
        ("t2", "t1", 1, "covered"),
        ("t4", "t3", 1, "above_price"),
        ("t5", "t0", 5, "covered"),
    ]
    untraceable = [
        (transaction_id, None, None, "untraceable")
        for transaction_id in ("nobody", "never")
    ]
    assert_rows_equal(
        refunds_df, [*matched, ("t6", None, None, "no_purchase"), *untraceable]
    )


def test_stale_feed_is_reported_missing_through_as_of_date(run):
    freshness_df = run(
        quality.feed_freshness, [make_sale(1, "a")], {"as_of": date(2024, 6, 3)}
    )
    assert_rows_equal(
        freshness_df.selectExpr("day(batch_date)", "status"),
        [(1, "normal"), (2, "missing"), (3, "missing")],
    )


def test_currency_conversion_reports_first_error_per_item(run):
    days = ["junk", "20240602", "20240601"]
    baskets = [
        {"basket_no": n, "id": "a", "date": day, "product_ids": ["p0"]}
        for n, day in enumerate(days)
    ]
    baskets[2]["product_ids"] += [None, "p1", "p2"]
    tables = {
        "product_catalog": make_listings("0.05", "1,2", "99999999"),
        "rate_documents": [make_rate_document("2024-06-01", 5, 2)],
    }
    items_df = run(plans.convert_currency, open_baskets=baskets, **tables).select(
        "price_cad", "problem"
    )
    problems = ("date", "rate", "product", "price", "overflow")
    assert_rows_equal(
        items_df, [(Decimal("0.13"), None), *((None, problem) for problem in problems)]
    )


def test_price_audit_tolerance_is_one_cent(run):
    tables = {
        "product_catalog": make_listings("100", "100", "100"),
        "rate_documents": [make_rate_document("2024-06-01", 1, 50)],
    }
    audit_df = run(
        quality.price_audit,
        [make_sale(1, "a", 9), make_sale(2, "a", 2.01, 2.02, 1.98, 7)],
        **tables,
    )
    assert_rows_equal(
        audit_df.select("position", "expected_price", "difference"),
        [(2, 2, Decimal("0.02")), (3, 2, Decimal("-0.02"))],
    )


def test_rfm_assigns_equal_scores_to_ties(run):
    purchases = [
        (1, 1, 5),
        (2, 1, 5),
        (3, 3, 5),
        (4, 4, -1),
        (5, 5, 4),
        (5, 2, 4),
        (None, 9, 1),
    ]
    rows = [
        make_sale(n, f"t{n}", price, day=f"2024060{day}", customer=customer_id)
        for n, (customer_id, day, price) in enumerate(purchases)
    ]
    expected = [
        (1, 4, 1, 5, 1, 1, 2),
        (2, 4, 1, 5, 1, 1, 2),
        (3, 2, 1, 5, 3, 1, 2),
        (4, 1, 1, -1, 4, 1, 1),
    ]
    assert_rows_equal(run(marts.customer_rfm, rows), [*expected, (5, 0, 2, 8, 5, 5, 5)])


def test_asof_join_uses_only_batches_before_sale_date(run):
    rows = [make_sale(1, "a", address="first"), make_sale(2, None, address="second")]
    rows += [
        make_sale(
            3,
            "b",
            day="20240602",
            batch="2024-06-02",
            address="second",
            card_number="1",
        )
    ]
    sales_df = run(marts.sales_customer_asof, rows).drop("customer_id", "sale_date")
    assert_rows_equal(
        sales_df,
        [("a", None, None, None, None), ("b", date(2024, 6, 1), "second", False, True)],
    )


def test_writing_card_tokens_to_result_requires_secret(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        main(["customers_masked", odd_dir, "--result", f"{tmp_path}/result"])
    assert not (tmp_path / "result").exists()


def test_revenue_bridge_components_sum_to_revenue(run):
    rates = [
        make_rate_document("2024-05-01", 1, 50),
        make_rate_document("2024-06-01", 3, 100),
    ]
    tables = {"product_catalog": make_listings(*["100"] * 4), "rate_documents": rates}
    bridge_df = run(
        marts.revenue_bridge, [make_sale(1, "a", 3, 2.5, 4, -1, 7)], **tables
    )
    assert_rows_equal(
        bridge_df,
        [(date(2024, 6, 1), Decimal("15.5"), 6, 3, Decimal("-0.5"), 1, -1, 7)],
    )


def test_rollup_counts_distinct_customers_and_separates_subtotals_from_null_store(run):
    rows = [
        make_sale(1, "a", 9),
        make_sale(2, "a", 1),
        make_sale(3, "b", 2, store=None),
    ]
    rows += [
        make_sale(4, "c", 4, day="20250101", customer=None),
        make_sale(5, "d", 8),
        make_sale(6, "d", 8, day="20240230"),
    ]
    stores = [
        ("store", 2024, 6, 12001, 1, 1, 1),
        ("store", 2024, 6, None, 1, 1, 2),
        ("store", 2025, 1, 12001, 1, 0, 4),
    ]
    months = [("month", 2024, 6, None, 2, 1, 3), ("month", 2025, 1, None, 1, 0, 4)]
    years = [("year", 2024, None, None, 2, 1, 3), ("year", 2025, None, None, 1, 0, 4)]
    assert_rows_equal(
        run(marts.revenue_rollup, rows),
        [*stores, *months, *years, ("total", None, None, None, 3, 1, 7)],
    )


def test_revenue_trend_moves_sale_to_previous_window_after_seven_days(run):
    trend_df = run(
        marts.store_revenue_trend,
        [make_sale(1, "a", 10, day="20240531"), make_sale(2, "b", 5, day="20240607")],
    )
    days_without_sales = [
        (date(2024, 6, day), 0, 10, 0, 0, None) for day in range(1, 7)
    ]
    days_with_sales = [
        (date(2024, 5, 31), 10, 10, 0, 10, None),
        (date(2024, 6, 7), 5, 5, 10, 5, 0.5),
    ]
    assert_rows_equal(trend_df.drop("store_id"), days_without_sales + days_with_sales)


def test_product_starting_at_abc_threshold_gets_lower_class(run):
    classes_df = run(
        marts.product_abc,
        [make_sale(1, "a", 80, 15, 5, 0)],
        product_catalog=make_listings(*["1"] * 5),
    )
    with_revenue = [
        ("p0", 1, 80, 0.8, "A"),
        ("p1", 1, 15, 0.95, "B"),
        ("p2", 1, 5, 1.0, "C"),
    ]
    assert_rows_equal(
        classes_df,
        [*with_revenue, ("p3", 1, 0, None, "no_revenue"), ("p4", 0, 0, None, "unsold")],
    )


def test_cohorts_use_earliest_sale_and_calendar_months(run):
    rows = [make_sale(1, "a", 2, day="20250101"), make_sale(2, "b", 1, day="20241231")]
    cohorts_df = run(
        marts.cohort_retention,
        [*rows, make_sale(3, "c", 4, day="20241201", customer=8)],
    )
    assert_rows_equal(
        cohorts_df,
        [(date(2024, 12, 1), 0, 2, 2, 5, 1.0), (date(2024, 12, 1), 1, 2, 1, 2, 0.5)],
    )


def test_only_first_sale_of_unknown_customer_is_new(run):
    rows = [
        make_sale(1, "z", 1),
        make_sale(2, "a", 2),
        make_sale(3, "b", 4, customer=8),
        make_sale(4, "c", 8, customer=None),
    ]
    segments_df = run(
        marts.new_vs_returning, rows, known_customers=[{"customer_id": 8}] * 2
    ).drop("sale_month")
    assert_rows_equal(
        segments_df,
        [("new", 1, 1, 0.25), ("returning", 2, 6, 0.5), ("anonymous", 1, 8, 0.25)],
    )


def test_late_arriving_sale_is_ordered_by_sale_date(run):
    rows = [
        make_sale(1, "z", 1, day="20240605"),
        make_sale(2, "a", 2, day="20240605"),
        make_sale(3, "late"),
    ]
    gaps_df = run(marts.repeat_purchase_gaps, rows).drop("customer_id", "sale_date")
    assert_rows_equal(
        gaps_df, [("late", 1, None, 0, 0), ("z", 2, 4, 1, 1), ("a", 3, 0, 2, 3)]
    )


def test_top_products_breaks_ties_by_product_id(run):
    top_df = run(
        marts.top_products_by_month,
        [make_sale(1, "a", 1, 1, 1, 1, 1, 2)],
        product_catalog=make_listings("1"),
    )
    expected = [
        ("unknown", rank, product)
        for rank, product in enumerate(["p5", "p0", "p1", "p2", "p3"], 1)
    ]
    assert_rows_equal(top_df.select("category", "place", "product_id"), expected)


def redelivered_sales():
    first_batch = [
        *[make_sale(1, "a", 1)] * 2,
        make_sale(2, "b", 2),
        make_sale(3, "c", 4, 8),
        make_sale(4, None, 16),
    ]
    return [
        *first_batch,
        make_sale(5, "b", 2, batch="2024-06-02"),
        make_sale(6, "c", 8, 4, batch="2024-06-02"),
    ]


def test_duplicates_are_classified_as_replayed_resent_or_corrected(run):
    duplicates_df = run(quality.duplicate_deliveries, redelivered_sales()).drop(
        "first_batch", "last_batch"
    )
    assert_rows_equal(
        duplicates_df,
        [
            ("a", 2, 1, 1, "replayed", 1),
            ("b", 2, 2, 1, "resent", 2),
            ("c", 2, 2, 2, "corrected", 12),
        ],
    )


def test_batch_reconciliation_counts_each_row_once(run):
    batches_df = run(quality.batch_reconciliation, redelivered_sales())
    assert_rows_equal(
        batches_df,
        [
            (date(2024, 6, 1), 5, 1, 1, 2, 1, 6, 32, 1),
            (date(2024, 6, 2), 2, 0, 0, 0, 2, 3, 14, 14),
        ],
    )


def test_late_arrival_profile_uses_first_delivery_and_inclusive_seven_day_bucket(run):
    batch_days = [9, *[10] * 17, 17, 18]
    rows = [
        make_sale(n, f"t{n}", day="20240610", batch=f"2024-06-{day:02d}")
        for n, day in enumerate(batch_days)
    ]
    profile_df = run(
        quality.late_arrival_profile,
        [*rows, make_sale(99, "t1", day="20240610", batch="2024-12-01")],
    )
    assert_rows_equal(profile_df, [(date(2024, 6, 1), 20, 1, 17, 1, 1, 7, 8)])


def test_rates_are_forward_filled_and_never_backfilled(run):
    baskets = [
        {"basket_no": n, "id": "a", "date": day}
        for n, day in enumerate(["20240601", "20240603", "junk"])
    ]
    rates = [
        make_rate_document("2024-05-30", 1, 50),
        make_rate_document("2024-06-02", 0, 50),
        make_rate_document("2024-06-03", 1, 25),
    ]
    filled_df = run(quality.rate_gap_fill, open_baskets=baskets, rate_documents=rates)
    expected = [
        (1, Decimal("0.02"), 2, 1),
        (2, Decimal("0.02"), 3, 0),
        (3, Decimal("0.04"), 0, 1),
    ]
    assert_rows_equal(
        filled_df.selectExpr("day(sale_date)", "rate", "age_days", "baskets"), expected
    )


def test_postal_area_is_parsed_from_end_of_latest_address(run):
    rows = [
        make_sale(1, "a", 1, address="old G1A 2B3"),
        make_sale(2, None, address="new h2x1y4  "),
    ]
    rows += [
        make_sale(3, "b", 2, customer=8, address="G1A 2B3 QC"),
        make_sale(4, "c", 4, customer=None),
    ]
    assert_rows_equal(
        run(marts.revenue_by_postal_area, rows),
        [("H2X", 1, 1, 1), ("unknown", 1, 2, 6)],
    )
