"""Tests that approximate aggregates match exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests import brute_force
from tests.support import read_table
from tillhouse.marts import jobs


@pytest.fixture(scope="module", params=["odd_dir", "large_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir):
    return read_table(data_dir, "staged_transactions")


@pytest.fixture(scope="module")
def visits(rows):
    distinct_visits = {
        (
            brute_force.parse_sale_date(row),
            row["store_id"],
            brute_force.customer_field(row, "id"),
        )
        for row in rows
    }
    return [
        (day, store, customer)
        for day, store, customer in distinct_visits
        if day and customer is not None
    ]


def assert_estimates(estimates, groups):
    assert estimates == pytest.approx(
        {key: len(members) for key, members in groups.items()}, rel=0.05, abs=2
    )


def test_approx_distinct_customers_at_every_grouping_level(spark, data_dir, visits):
    groups = defaultdict(set)
    for day, store, customer in visits:
        month = day.replace(day=1)
        groups["store_month", store, month].add(customer)
        groups["store", store, None].add(customer)
        groups["month", None, month].add(customer)
        groups["total", None, None].add(customer)
    result = jobs.approx_distinct_customers(spark, data_dir).collect()
    assert_estimates({row[:3]: row.customers for row in result}, groups)


def test_approx_active_customers_on_every_calendar_day(spark, data_dir, visits):
    customers_by_day = {}
    for day, _, customer in visits:
        customers_by_day.setdefault(day, set()).add(customer)
    calendar = (
        [
            min(customers_by_day) + timedelta(n)
            for n in range((max(customers_by_day) - min(customers_by_day)).days + 1)
        ]
        if customers_by_day
        else []
    )
    result = jobs.approx_active_customers(spark, data_dir).collect()
    for window_days in (7, 28):
        active_by_day = {
            day: set().union(
                *(
                    customers_by_day.get(day - timedelta(lag), ())
                    for lag in range(window_days)
                )
            )
            for day in calendar
        }
        estimates = {row.sale_date: row[f"active_{window_days}d"] for row in result}
        assert_estimates(estimates, active_by_day)
        assert all(estimates[day] == 0 for day in calendar if not active_by_day[day])


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir, rows):
    groups = defaultdict(list)
    for row in brute_force.get_latest_transactions(rows):
        if day := brute_force.parse_sale_date(row):
            groups[day.replace(day=1), row["store_id"]].append(
                sum(brute_force.item_prices(row))
            )
    result = jobs.approx_basket_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.transactions for row in result} == {
        key: len(amounts) for key, amounts in groups.items()
    }
    for row in result:
        amounts = sorted(groups[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = math.floor((quantile - 0.005) * len(amounts))
            max_rank = math.ceil((quantile + 0.005) * len(amounts))
            assert estimate in amounts[max(min_rank - 1, 0) : max_rank]


def test_all_heavy_hitters_are_found_with_counts_within_error_bound(
    spark, data_dir, rows
):
    exact_units = Counter(
        product for row in rows for product in brute_force.product_ids(row)
    )
    exact_total = exact_units.total()
    result = jobs.approx_heavy_products(spark, data_dir).collect()
    assert {
        product
        for product, count in exact_units.items()
        if count >= 0.005 * exact_total
    } <= {row[0] for row in result}
    for product, estimate, total_units in result:
        assert total_units == exact_total
        assert exact_units[product] >= 0.004 * exact_total
        assert abs(estimate - exact_units[product]) <= 0.001 * exact_total
