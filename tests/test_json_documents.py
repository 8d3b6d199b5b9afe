"""Tests for JSON Lines parsing: per-line outcomes, typed documents and schema drift."""

import random
from collections import defaultdict

import pytest

from tests import brute_force, odd_rows
from tests.support import assert_rows_equal, make_input_df, read_table
from tillhouse.plans.jobs import load_with_quarantine
from tillhouse.quality.jobs import customer_extra_fields, schema_drift_report
from tillhouse.sources.documents import PARSE_ERROR_TYPES, parse_lines
from tillhouse.storage.warehouse import Warehouse

JSON_TYPE_NAMES = {
    str: "string",
    brute_force.JsonNumber: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
}


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_raw_lines(spark, lines):
    return parse_lines(
        make_input_df(spark, "landed_lines", odd_rows.to_line_rows({"file": lines}))
    )


def iter_landed_documents(input_dir):
    for row in read_table(input_dir, "landed_lines"):
        try:
            documents = brute_force.parse_json_objects(row["line"])
        except brute_force.LoadError:
            continue
        for position, document in enumerate(documents, start=1):
            yield row["file_name"], row["line_no"], position, document


def test_edge_case_lines_have_expected_parse_outcome(spark):
    lines_df = make_input_df(
        spark, "landed_lines", odd_rows.to_line_rows(odd_rows.LINES)
    )
    assert_rows_equal(
        parse_lines(lines_df)
        .filter("outcome <> file_name")
        .select("file_name", "line_no", "outcome"),
        [],
    )


def test_fuzzed_lines_match_python_reference_parser(spark):
    rng, lines = random.Random(0), []
    # Synthetic documents with one byte deleted, replaced or inserted.
    for line in odd_rows.LINES["loaded"][:4] * 600:
        offset = rng.randrange(len(line))
        noise = rng.choice(
            [b"", *(bytes([byte]) for byte in b'{}[]",:\\ \t-.05eN\xe9')]
        )
        lines.append(line[:offset] + noise + line[offset + rng.randrange(2) :])
    expected = [
        (line_no, *brute_force.parse_line(line))
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_rows_equal(
        parse_raw_lines(spark, lines).select("line_no", "outcome", "documents"),
        expected,
    )


def test_quarantines_malformed_lines_and_stages_valid_lines(spark, data_dir, tmp_path):
    lines = read_table(data_dir, "landed_lines")
    parse_results = [
        (
            row["file_name"],
            row["line_no"],
            *brute_force.parse_line(row["line"]),
            row["line"],
        )
        for row in lines
    ]
    assert_rows_equal(
        load_with_quarantine(spark, data_dir, str(tmp_path)),
        [
            (*metadata, len(documents), line.decode(errors="replace").encode() != line)
            for *metadata, documents, line in parse_results
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    assert_rows_equal(
        warehouse.table("staging.raw_data"), brute_force.build_staged_rows(lines)
    )
    malformed = [
        (file_name, line_no, outcome, line)
        for file_name, line_no, outcome, _, line in parse_results
        if outcome in PARSE_ERROR_TYPES
    ]
    assert_rows_equal(warehouse.table("staging.quarantine"), malformed)


def test_drift_report_lists_every_path_and_type(spark, data_dir):
    def prefix_fields(value, prefix):
        return (
            [(prefix + key, child) for key, child in value.items()]
            if isinstance(value, dict)
            else []
        )

    def iter_fields(document):
        columns = brute_force.lowercase_keys(document)
        yield from ((key.lower(), value) for key, value in document.items())
        yield from prefix_fields(columns.get("customer"), "customer.")
        for item in columns["items"] if isinstance(columns.get("items"), list) else []:
            yield from prefix_fields(item, "items.")

    files_by_field = defaultdict(list)
    for file_name, *_, document in iter_landed_documents(data_dir):
        for path_and_type in {
            (path, JSON_TYPE_NAMES.get(type(value), "object"))
            for path, value in iter_fields(document)
        }:
            files_by_field[path_and_type].append(file_name)
    schema_fields = dict(iter_fields(brute_force.DOCUMENT))
    expected = [
        (*field, len(files), min(files), max(files), field[0] in schema_fields)
        for field, files in files_by_field.items()
    ]
    assert_rows_equal(schema_drift_report(spark, data_dir), expected)


def test_extra_customer_fields_preserve_path_and_original_text(spark, data_dir):
    def iter_leaf_fields(path, value):
        if isinstance(value, dict):
            for key, child in value.items():
                yield from iter_leaf_fields(f"{path}.{key}", child)
        else:
            text = str(value).lower() if isinstance(value, bool) else value
            yield path, JSON_TYPE_NAMES[type(value)], (
                text if isinstance(text, str) else None
            )

    expected = [
        (*location, *leaf)
        for *location, document in iter_landed_documents(data_dir)
        if isinstance(
            customer := brute_force.lowercase_keys(document).get("customer"), dict
        )
        for key in customer.keys() - brute_force.CUSTOMER.keys()
        for leaf in iter_leaf_fields(key, customer[key])
    ]
    assert expected
    assert_rows_equal(customer_extra_fields(spark, data_dir), expected)
