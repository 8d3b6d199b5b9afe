"""Tests for quality rules against a pure Python reference, and for host-level blocking."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import (
    assert_native_plans,
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
    split,
)
from tests.support import assert_rows_equal, read_table
from tillhouse.llm.queries import host_rule_verdicts
from tillhouse.llm.quality_rules import (
    fit_beta_prior,
    extract_host,
    apply_quality_rules,
)
from tillhouse.storage.scratch import materialize

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(row):
    text = row["text"] or ""
    words = split(text)
    lines = [line for line in text.split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark, crowded):
    rng = random.Random(0)
    parts = ["a ", "b ", "A ", "a", "\n", "\r\n", " ", "#|", "é "]
    rows = edge_case_rows() + make_rows(
        "".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(200)
    )
    assert_rows_equal(
        apply_quality_rules(make_documents_df(spark, rows)).select(*COUNT_COLUMNS),
        map(counts, rows),
    )


def test_values_at_threshold_pass(spark):
    unique_words = [f"w{n:03}" for n in range(100)]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, make_rows(map(" ".join, texts), source=None))
    )
    expected = [
        (0, ["short"], False),
        (1, [], True),
        (2, [], True),
        (3, ["repetitive"], False),
    ]
    assert_rows_equal(result_df.select("doc_id", "failed_rules", "kept"), expected)


def test_host_is_blocked_only_with_sufficient_evidence(spark, crowded):
    def make_host_rows(host, n_good, n_bad):
        return make_rows(
            [generate_text(n, 80) for n in range(n_good)] + ["buy now " * 40] * n_bad,
            source=host,
        )

    rows = (
        make_host_rows("https://www.spam.example/a", 4, 36)
        + make_host_rows("tiny.example", 1, 2)
        + make_host_rows(None, 1, 9)
    )
    for i in range(20):
        rows += make_host_rows(f"site{i}.example", 19, 1)
    passed_df = apply_quality_rules(make_documents_df(spark, rows)).filter(
        "NOT base_failed AND NOT coalesce(host, '') LIKE 'site%'"
    )
    expected = [("spam.example", True, False)] * 4 + [
        ("tiny.example", False, True),
        (None, False, True),
    ]
    assert_rows_equal(passed_df.select("host", "host_blocked", "kept"), expected)


def test_recovers_beta_prior_with_skewed_host_sizes(spark):
    rng = np.random.default_rng(0)
    doc_counts = np.append(rng.integers(1, 60, 5000), 10**7)
    failure_counts = rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts)))
    hosts_df = spark.createDataFrame(
        zip(doc_counts.tolist(), failure_counts.tolist()),
        "n_documents long, n_failed long",
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((2, 8), rel=0.15)


def test_extract_host_normalizes_domains(spark):
    cases = {
        "HTTP://WWW.A.example:80/x?y": "a.example",
        "m.b.example.": "b.example",
        "m.org": "m.org",
    }
    cases |= {" ": None, "http://": None}
    origins_df = spark.createDataFrame([(origin,) for origin in cases], "origin string")
    assert_rows_equal(
        origins_df.select("origin", extract_host(col("origin"))), cases.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(apply_quality_rules(make_documents_df(spark, [])), [])


def test_keeps_good_sample_documents_without_python_udfs(
    spark, medium_dir, written_plans
):
    result_df = materialize(host_rule_verdicts(spark, medium_dir))
    assert_native_plans(written_plans)
    assert_rows_equal(
        result_df.select(*COUNT_COLUMNS),
        map(counts, read_table(medium_dir, "documents")),
    )
    labels = {row["doc_id"]: row["quality"] for row in read_table(medium_dir, "labels")}
    assert all(
        row.kept == labels.get(row.doc_id, row.kept)
        for row in result_df.filter("NOT base_failed").collect()
    )
