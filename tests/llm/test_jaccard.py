"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
    split,
)
from tests.support import assert_rows_equal, read_table
from tillhouse.llm import jaccard, neighbourhoods, signature_tree
from tillhouse.llm.jaccard import deduplicate_by_similarity, similarity_classes
from tillhouse.llm.neighbourhoods import SimilarityConfig
from tillhouse.llm.queries import near_copy_classes

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def is_similar(a, b, percent):
    return 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) > 0 and 100 * len(
        a & b
    ) >= percent * len(a | b)


def expected_classes(rows, similarity):
    shingle_sets = [shingles(row["text"], similarity.width) for row in rows]
    components = [{n} for n in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], similarity.min_percent):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[n]["doc_id"] for n in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row["doc_id"], len(shingle_sets[n]), component_ids[n], degrees[n])
        for n, row in enumerate(rows)
    ]


def near_duplicate_rows():
    """Build a large near-duplicate cluster, a long similarity chain, texts sharing a passage, and short texts."""
    rng = random.Random(0)
    original, chain_words, passage = (
        split(generate_text(seed, count))
        for seed, count in ((10, 120), (11, 400), (12, 60))
    )
    texts = [
        [f"x{rng.randrange(9)}" if rng.random() < 0.012 else word for word in original]
        for _ in range(120)
    ]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 4)]
    texts += [passage + split(generate_text(100 + n, n // 2)) for n in range(60)]
    texts += [
        rng.choices(["a", "b", "B", "É", "é"], k=rng.randrange(9)) for _ in range(150)
    ]
    rng.shuffle(texts)
    return (
        make_rows([*map(" ".join, texts), generate_text(1, 29_900)]) + edge_case_rows()
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(3, 90), SimilarityConfig(5, 80)]
)
def test_classes_and_links_are_exact_when_groups_span_many_subtrees(
    spark, crowded, similarity
):
    rows = near_duplicate_rows()
    assert_rows_equal(
        similarity_classes(
            make_documents_df(spark, rows), similarity, subtree_weight=9000
        ),
        expected_classes(rows, similarity),
    )


def test_classes_are_exact_without_frequent_shingle_tracking(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "_MAX_FREQUENT", 0)
    rows = near_duplicate_rows()
    similarity = SimilarityConfig(2, 60)
    assert_rows_equal(
        similarity_classes(make_documents_df(spark, rows, partitions=1), similarity),
        expected_classes(rows, similarity),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in (("a", 12), ("A", 11), ("b", 11), ("b", 10))
    ]
    expected = [(0, 10, 0, 1), (1, 9, 0, 1), (2, 9, 2, 0), (3, 8, 3, 0)]
    assert_rows_equal(
        similarity_classes(
            make_documents_df(spark, make_rows(texts)), SimilarityConfig(3, 90)
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark):
    null_id_rows = [
        {"doc_id": None, "text": generate_text(20, count), "source": None}
        for count in (200, 200, 199)
    ]
    rows = near_duplicate_rows() + null_id_rows
    docs = make_documents_df(spark, rows)
    deduplicated_df = deduplicate_by_similarity(docs, subtree_weight=4000)
    classes = expected_classes(rows, SimilarityConfig())
    expected = [(doc_id,) for doc_id, *_, degree in classes if not degree]
    expected += {(component_id,) for *_, component_id, degree in classes if degree}
    assert_rows_equal(deduplicated_df.select("doc_id"), expected)
    assert (
        deduplicated_df.columns == docs.columns
        and deduplicated_df.exceptAll(docs).isEmpty()
    )


def test_large_cluster_is_deduplicated_with_linear_work(spark, monkeypatch):
    row_counts, traverse = [], jaccard.traverse
    monkeypatch.setattr(
        jaccard,
        "traverse",
        lambda *args: row_counts.append(args[0].count()) or traverse(*args),
    )
    texts = [f"{generate_text(0, 100)} visitor{n}" for n in range(1000)] + [
        f"{generate_text(0, 100)} {generate_text(1, 26)}"
    ]
    deduplicated_df = deduplicate_by_similarity(
        make_documents_df(spark, make_rows(texts)), subtree_weight=6000
    )
    assert_rows_equal(deduplicated_df.select("doc_id"), [(0,), (1000,)])
    assert sum(row_counts) < 4 * 100


def test_empty_input_returns_no_classes(spark):
    assert_rows_equal(similarity_classes(make_documents_df(spark, [])), [])


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=70),
    st.integers(1, 100),
    st.booleans(),
)
def test_traversal_finds_each_similar_pair_once(sets, percent, has_two_trees):
    split_index = len(sets) // 3 + 1 if has_two_trees else None
    actual = signature_tree.find_similar_pairs(
        [np.array(sorted(values)) for values in sets], split_index, percent
    )
    candidates = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if split_index is None or a < split_index <= b
    ]
    assert sorted(map(tuple, np.sort(actual, axis=0).T)) == [
        (a, b) for a, b in candidates if is_similar(sets[a], sets[b], percent)
    ]


def test_traversal_prunes_most_pairs_at_internal_nodes(monkeypatch):
    visit_counts = []
    promising = signature_tree._promising
    monkeypatch.setattr(
        signature_tree,
        "_promising",
        lambda *args: visit_counts.append(len(args[1])) or promising(*args),
    )
    sets = [
        np.arange(20 + group) + 1000 * group for group in range(200) for _ in range(4)
    ]
    assert len(signature_tree.find_similar_pairs(sets, None, 90)[0]) == 200 * 6
    assert sum(visit_counts) < 0.02 * len(sets) ** 2 / 2


def test_sample_corpus_matches_reference(spark, medium_dir):
    assert_rows_equal(
        near_copy_classes(spark, medium_dir),
        expected_classes(read_table(medium_dir, "documents"), SimilarityConfig(3, 90)),
    )
