"""Test source mixing: target sizes, epoch limits, sampling probabilities and determinism."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, struct

from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
    split,
)
from tests.support import LARGE_DATA_CONF, assert_rows_equal, read_table, settings
from tillhouse.llm.mixing import MixConfig, mix, plan_mix
from tillhouse.llm.queries import source_mix


def expected_targets(sizes):
    weights = {
        name: (3, 1, 2)[n % 3]
        for n, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                name: 2 * sizes[name]
                for name in uncapped
                if targets[name] > 2 * sizes[name]
            }
        ):
            return targets | capped
        capped |= newly_capped


def assert_valid_mix(plan, rows):
    sizes, by_source = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["source"]] += len(split(row["text"]))
    for row in plan:
        by_source[row.source].append(row)
    expected = Counter((row["doc_id"], len(split(row["text"]))) for row in rows)
    assert Counter((row.doc_id, row.size) for row in plan) == expected
    for name, target in expected_targets(sizes).items():
        source_rows, epochs = by_source[name], (
            int(target // sizes[name]) if sizes[name] else 0
        )
        assert all(
            row.source_size == sizes[name] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            epochs <= row.copies <= min(epochs + 1, 2)
            and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def skewed_rows():
    rows = edge_case_rows(long_words=3000) + make_rows([None, " "], 8000, "silent")
    for index, (name, count) in enumerate(
        {"hot": 300, "Z": 2, "a": 40, "é": 25, "😀": 30, "￿": 60, "": 9}.items()
    ):
        rows += make_rows(
            (generate_text(n, 10 + n % 50) for n in range(count)), 1000 * index, name
        )
    return rows


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows = skewed_rows()
    plan = plan_mix(make_documents_df(spark, rows)).collect()
    assert_valid_mix(plan, rows)
    with settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(
            plan_mix(make_documents_df(spark, rows[::-1], partitions=5)), plan
        )


def test_mix_replicates_full_rows_according_to_plan(spark):
    docs = make_documents_df(
        spark, skewed_rows() + make_rows([generate_text(0, 30_000)], 9500, "long")
    )
    mixed_df = mix(docs)
    assert mixed_df.columns == docs.columns and mixed_df.subtract(docs).isEmpty()
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_mix(docs).collect() for _ in range(row.copies)],
    )


def test_source_with_mostly_duplicate_rows_meets_target(spark):
    (base_row,) = make_rows([generate_text(0, 20)], 500, "web")
    duplicates = [
        base_row | {"lang": lang} for lang in ("en", "fr", None) for _ in range(100)
    ]
    rows = (
        make_rows((generate_text(n, 20) for n in range(1, 41)), 0, "web") + duplicates
    )
    plan = plan_mix(make_documents_df(spark, rows)).collect()
    assert_valid_mix(plan, rows)
    mixed_rows = mix(make_documents_df(spark, rows)).select("doc_id", "lang").collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    with settings(spark, LARGE_DATA_CONF):
        assert_rows_equal(
            mix(make_documents_df(spark, rows[::-1], partitions=5)).select(
                "doc_id", "lang"
            ),
            mixed_rows,
        )


def test_sampling_is_proportional_to_quality(spark):
    docs = spark.range(8000).selectExpr(
        "id doc_id", "'' text", "string(id DIV 2) source"
    )
    metrics = struct(
        lit(10).alias("size"), (1 + 2 * (col("doc_id") % 2)).alias("quality")
    )
    sample_counts = dict(
        plan_mix(docs, MixConfig([1], volume=0.5), metrics)
        .groupBy("quality")
        .sum("copies")
        .collect()
    )
    assert sum(sample_counts.values()) == 4000 and sample_counts[3] == pytest.approx(
        3000, abs=100
    )


def test_excludes_unweighted_sources_and_caps_copies_at_max_epochs(spark):
    rows = [row for name in ("a", "b", None) for row in make_rows(["x y"], source=name)]
    plan = plan_mix(
        make_documents_df(spark, rows),
        MixConfig({"a": 5, None: 1}, volume=10, max_epochs=3),
    )
    assert_rows_equal(plan.select("source", "copies"), [("a", 3), ("b", 0), (None, 3)])


def test_repetitive_and_symbol_heavy_texts_score_lower_than_prose(spark):
    texts = [
        generate_text(0, 200),
        "again " * 200,
        generate_text(0, 200).replace(" ", "$$$ "),
    ]
    prose_score, *noise_scores = (
        row.quality
        for row in plan_mix(make_documents_df(spark, make_rows(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert max(noise_scores) < prose_score / 3


def test_empty_input_returns_empty_plan(spark):
    assert_rows_equal(plan_mix(make_documents_df(spark, [])), [])


def test_sample_corpus_produces_valid_mix(spark, medium_dir):
    assert_valid_mix(
        source_mix(spark, medium_dir).collect(), read_table(medium_dir, "documents")
    )
