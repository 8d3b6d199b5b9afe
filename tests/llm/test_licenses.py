"""Test the license scan against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from tests.llm.samples import (
    assert_native_plans,
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
)
from tests.support import assert_rows_equal, read_table
from tillhouse.llm.license_notices import PHRASES, TEMPLATES
from tillhouse.llm.licenses import find_matching_blocks, scan_licenses
from tillhouse.llm.queries import license_labels
from tillhouse.storage.scratch import materialize

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word")


def words_of(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def phrase_places(row):
    words = words_of(row["text"])
    starts = [
        n
        for phrase in map(str.split, PHRASES)
        for n in range(len(words))
        if words[n : n + len(phrase)] == phrase
    ]
    return (
        row["doc_id"],
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
    )


def expected_matches(rows, templates, percent):
    stride = max(len(text.split()) for _, text in templates)
    for row in rows:
        for paragraph_index, words in enumerate(
            map(words_of, row["text"].split(".\n"))
        ):
            for start in range(0, len(words), stride):
                block = set(words[start : start + 2 * stride])
                candidates = [
                    (label, block & set(text.split()), len(set(text.split())))
                    for label, text in templates
                ]
                matches = [
                    match
                    for match in candidates
                    if 100 * len(match[1]) >= percent * match[2]
                ]
                for label, overlap, template_size in matches:
                    if not any(
                        overlap < other_overlap for _, other_overlap, _ in matches
                    ):
                        yield row["doc_id"], paragraph_index, start, label, len(
                            overlap
                        ) / template_size


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_block_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{n}" for n in range(24)]
    templates = [
        (f"t{n}", " ".join(rng.sample(vocabulary[:20], rng.randint(1, 9))))
        for n in range(12)
    ]
    paragraphs = [
        " ".join(rng.choices(vocabulary, range(1, 25), k=rng.randint(1, 60)))
        for _ in range(240)
    ]
    rows = make_rows(".\n".join(paragraphs[n : n + 3]) for n in range(0, 240, 3))
    assert_rows_equal(
        find_matching_blocks(make_documents_df(spark, rows), templates, percent),
        expected_matches(rows, templates, percent),
    )


def test_line_wrapped_templates_match_only_their_own_label(spark):
    notices = [text.upper().replace(" ", "\n# ", 1) for _, text in TEMPLATES]
    texts = [
        f"{generate_text(n, 300 + n)} {notice} {generate_text(n, 50)}"
        for n, notice in enumerate(notices)
    ]
    scanned_df = scan_licenses(make_documents_df(spark, make_rows(texts)))
    assert_rows_equal(
        scanned_df.select("doc_id", "labels", "score"),
        [(n, [label], 1.0) for n, (label, _) in enumerate(TEMPLATES)],
    )


def test_handles_edge_case_rows_and_phrases(spark, crowded):
    notice = {
        "doc_id": None,
        "text": "CC-BY-NC cc by nc; under\nthe MIT_license",
        "source": None,
    }
    rows = (
        edge_case_rows()
        + [notice, notice]
        + make_rows(
            [
                f"{generate_text(0, 30_000)} apache license version 2",
                "cc by ncé",
                "cc by",
            ]
        )
    )
    scanned_df = scan_licenses(make_documents_df(spark, rows))
    assert_rows_equal(scanned_df.select(*BASE_COLUMNS), map(phrase_places, rows))
    expected = [(None, ["cc-by-nc", "mit"], ["cc-by-nc", "mit"])] * 2 + [
        (0, ["apache-2"], ["apache-2"])
    ]
    assert_rows_equal(
        scanned_df.filter("score > 0 OR size(labels) > 0").select(
            "doc_id", "base_labels", "labels"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(scan_licenses(make_documents_df(spark, [])), [])


def test_sample_corpus_is_scanned_without_python_udfs(spark, medium_dir, written_plans):
    scanned_df = materialize(license_labels(spark, medium_dir))
    rows = read_table(medium_dir, "documents")
    assert_native_plans(written_plans)
    assert_rows_equal(scanned_df.select(*BASE_COLUMNS), map(phrase_places, rows))
    for label, phrase in (("gpl-3", "GNU General"), ("mit", "MIT License")):
        expected_ids = [
            (row["doc_id"],)
            for row in rows
            if phrase.lower() in " ".join(words_of(row["text"]))
        ]
        assert_rows_equal(
            scanned_df.filter(scanned_df.labels.contains(label)).select("doc_id"),
            expected_ids,
        )
