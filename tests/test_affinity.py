"""Tests for product affinity against a brute-force reference, with baskets large enough to be tiled or stored as cliques."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force, odd_rows
from tests.support import assert_rows_equal, make_input_df, make_sale
from tillhouse.marts import affinity


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    product_ids = [f"s{n}" for n in range(3000)]
    basket_items = [
        rng.sample(product_ids, size) + ["p0", "p1", "p0"] for size in (70, 150, 150)
    ]
    basket_items += [rng.sample(product_ids[:12], rng.randint(1, 5)) for _ in range(80)]
    basket_items += [
        ["é", "z"],
        ["é", "😀"],
        ["alone"],
        *[["a", "b", "c", "d"]] * 3,
        *[[f"twice {n}" for n in range(65)]] * 2,
    ]
    sales = [
        make_sale(-n - 1000, f"m{n}") | {"items": [{"product_id": p} for p in ids]}
        for n, ids in enumerate(basket_items)
    ]
    return odd_rows.staged_transactions() + sales


@pytest.fixture(scope="module")
def baskets(rows):
    return [
        basket
        for row in brute_force.get_latest_transactions(rows)
        if (basket := frozenset(brute_force.product_ids(row)))
    ]


@pytest.fixture
def staged(spark, rows):
    return make_input_df(spark, "staged_transactions", rows)


def pair_counts(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def test_counts_all_pairs_in_large_baskets(staged, baskets):
    expected = [
        (*pair, count) for pair, count in pair_counts(baskets).items() if count >= 2
    ]
    assert_rows_equal(
        affinity.product_pairs(staged, min_baskets=2).select(
            "product_a", "product_b", "together"
        ),
        expected,
    )


def test_finds_frequent_itemsets_of_every_size(staged, baskets, crowded):
    def extend_itemset(itemset, candidate_baskets):
        for product in sorted(frozenset().union(*candidate_baskets)):
            matching_baskets = [
                basket for basket in candidate_baskets if product in basket
            ]
            if len(matching_baskets) >= 3 and all(product > other for other in itemset):
                yield [*itemset, product], len(itemset) + 1, len(matching_baskets), len(
                    matching_baskets
                ) / len(baskets)
                yield from extend_itemset([*itemset, product], matching_baskets)

    assert_rows_equal(affinity.frequent_itemsets(staged), extend_itemset([], baskets))


@pytest.mark.parametrize("fixtures", [(), ("crowded",)], ids=["broadcast", "salted"])
def test_product_rank_matches_exact_pagerank_on_expanded_graph(
    staged, baskets, request, fixtures
):
    for name in fixtures:
        request.getfixturevalue(name)
    edges = pair_counts(baskets)
    index = {
        product: n
        for n, product in enumerate({product for pair in edges for product in pair})
    }
    weights = np.zeros((len(index), len(index)))
    for (a, b), count in edges.items():
        weights[index[a], index[b]] = weights[index[b], index[a]] = count
    teleport = np.full(len(index), 0.15 / len(index))
    solution = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / weights.sum(0), teleport
    )

    ranked_rows = affinity.product_rank(staged).collect()
    assert {row.product_id: row.neighbours for row in ranked_rows} == dict(
        zip(index, (weights > 0).sum(0))
    )
    assert {row.product_id: row.score for row in ranked_rows} == pytest.approx(
        dict(zip(index, solution)), rel=1e-3
    )
    assert sum(row.score for row in ranked_rows) == pytest.approx(1)
