"""Test anchor-based PII detection against full-text regex matching. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from tests.llm.samples import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    make_rows,
)
from tests.support import assert_rows_equal, read_table
from tillhouse.llm.pii import BASE_KINDS, find_pii_spans, redact
from tillhouse.llm.queries import personal_data_spans


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(digits(str(digit * (1 + n % 2))))
            for n, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def expected_base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_anchor_expansion_matches_regexes_on_fuzzed_text(spark):
    rng = random.Random(0)
    parts = [
        *"@@...+- ()a0129",
        "25",
        "256",
        "007",
        "1.2.",
        "é",
        "😀",
        "٣",
        "x.y",
        "+1 ",
        "4111 1111 1111 1111",
        "5555",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(6000)]
    rows = edge_case_rows() + make_rows(
        [*texts, f"{generate_text(0, 30_000)} last@example.com"]
    )
    actual = (
        make_documents_df(spark, rows)
        .select("text", find_pii_spans("text").alias("spans"))
        .collect()
    )
    assert len(actual) == len(rows) and {
        span.kind for row in actual for span in row.spans
    } == set(BASE_KINDS)
    assert [
        row.text
        for row in actual
        if list(map(tuple, row.spans)) != expected_base_spans(row.text)
    ] == []


def test_long_anchor_runs_are_scanned_in_linear_time(spark):
    texts = [part * 200_000 for part in ("a@", "1", "+1", "1.", "a")] + [
        "9" * 10_000 + ".1.1.1"
    ]
    spans_df = make_documents_df(spark, make_rows(texts)).select(
        "doc_id", find_pii_spans("text").alias("spans")
    )
    assert_rows_equal(
        spans_df.filter("size(spans) > 0").selectExpr("doc_id", "size(spans)"),
        [(3, 50_000)],
    )


def test_redacts_pii_and_preserves_other_text(spark):
    cases = {
        "Write to zoé 😀 mailto:a.b@mail.example.com.": "Write to zoé 😀 mailto:[EMAIL].",
        "from 192.0.2.1 or +1 (555) 555-0100!": "from [IP] or [PHONE]!",
        "root@192.0.2.1 paid with 4111-1111-1111-1111": "[EMAIL] paid with [CARD]",
        "ann [at] example [dot] org": "[SPELLED_EMAIL]",
        "ftp://ann:hunter2@files/x": "ftp://[URL_LOGIN]@files/x",
        "Tel: (555) 555-0100, fax 12": "Tel: [LOCAL_PHONE], fax 12",
        "IBAN GB82 WEST 1234 5698 7654 32 please": "IBAN [IBAN] please",
        "my account number is 12345678.": "my account number is [ACCOUNT].",
        "SSN: 123-45-6789; passport no. X1234567": "SSN: [NATIONAL_ID]; passport no. [PASSPORT]",
        "at 12 Old Elm Street, 7 rue du Port": "at [STREET_ADDRESS], [STREET_ADDRESS]",
        "in der Lindenstraße 4a": "in der [STREET_ADDRESS]",
    }
    non_pii = [
        None,
        "",
        generate_text(0, 500),
        "IBAN GB83 WEST 1234 5698 7654 32",
        "hotel 5550100",
        "version 1.2.3.400",
    ]
    non_pii += [
        "4111 1111 1111 1112",
        "a 12 mile road",
        "accounting 12345678",
        "see https://example.com:80/a@b",
    ]
    cases |= {text: text for text in non_pii}
    assert_rows_equal(
        make_documents_df(spark, make_rows(cases)).select("text", redact("text")),
        cases.items(),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        make_documents_df(spark, []).select(find_pii_spans("text"), redact("text")), []
    )


def test_sample_corpus_matches_reference(spark, medium_dir):
    def build_expected_row(row):
        spans = expected_base_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        return (
            row["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert_rows_equal(
        personal_data_spans(spark, medium_dir),
        map(build_expected_row, read_table(medium_dir, "documents")),
    )
