"""Valid edge-case input loads unchanged, and no landing file is silently dropped."""

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests import odd_rows
from tests.support import (
    assert_rows_equal,
    make_input_df,
    write_landing_files,
    settings,
)
from tillhouse.plans import file_jobs
from tillhouse.sources.documents import parse_lines
from tillhouse.sources.rates import compute_cross_rates
from tillhouse.storage.warehouse import Warehouse


def test_string_over_default_parser_limit_loads_on_fast_and_strict_paths(spark):
    document = odd_rows.DOCUMENT | {"id": "x" * 20_000_001}
    lines = odd_rows.to_line_rows(
        {
            "file": [
                json.dumps(doc).encode() for doc in (document, document | {"extra": 1})
            ]
        }
    )
    parsed = parse_lines(make_input_df(spark, "landed_lines", lines))
    assert_rows_equal(
        parsed.selectExpr("outcome", "length(documents[0].id)"),
        [("loaded", 20_000_001)] * 2,
    )


def test_nested_duplicate_keys_are_allowed_regardless_of_session_config(spark):
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    lines = odd_rows.to_line_rows(
        {"file": [b'{"id": "a", "meta": {"k": 1, "k": 2}}', b'{"id": "a", "id": "a"}']}
    )
    with settings(spark, {conf_key: "false"}):
        parsed = parse_lines(make_input_df(spark, "landed_lines", lines).repartition(2))
        assert_rows_equal(
            parsed.select("line_no", "outcome"), [(1, "loaded"), (2, "shape")]
        )


def test_cross_rates_depend_only_on_quote_ratio(spark):
    quotes = [
        ("150000", "10000000"),
        ("1.23456789e-12", "1e-10"),
        ("1e300", "3e300"),
        ("1", "8192"),
        ("1", "2e12"),
    ]
    quotes += [
        ("0.9999999999999999999", "2e12"),
        ("1e-40", "1"),
        ('" 00.50 "', '".25"'),
        ("9999.9", "1.0"),
    ]
    exact_rates = [
        (Decimal(cad.strip('"')) / Decimal(inr.strip('"'))) for cad, inr in quotes
    ]
    expected = [
        rate.quantize(Decimal("1e-12"), ROUND_HALF_UP) for rate in exact_rates
    ] + [None, None]
    bodies = [
        f'{{"x": {{"k": 1, "k": 2}}, "eur": {{"cad": {cad}, "inr": {inr}}}}}'
        for cad, inr in quotes
    ]
    bodies += [
        '{"eur": {"cad": 10000, "inr": 1}}',
        '{"eur": {"cad": 1e200, "inr": 1e-100}}',
    ]
    rows = [
        {"rate_date": date(2024, 1, day), "status": 200, "body": body}
        for day, body in enumerate(bodies, 1)
    ]
    rates = compute_cross_rates(
        make_input_df(spark, "rate_documents", rows)
    ).selectExpr("day(rate_date)", "inr_to_cad", "problem")
    assert_rows_equal(
        rates,
        [
            (day, rate, "rate" if rate is None else None)
            for day, rate in enumerate(expected, 1)
        ],
    )


def test_every_landing_file_gets_a_status_or_fails_the_load(spark, tmp_path):
    document = ['{"id": "a"}']
    files = {
        "a.json": document,
        "none.json": [],
        "_b.json": document,
        "day/.c.json": document,
        "day/_SUCCESS": [],
    }
    landing_dir = write_landing_files(tmp_path / "landing [1]", files)
    report = file_jobs.daily_load_run(spark, landing_dir).select(
        "file_name", "status", "staged_rows"
    )
    expected_loaded = [("a.json", "loaded", 1), ("none.json", "loaded", 0)]
    assert_rows_equal(
        report,
        [*expected_loaded, ("_b.json", "skipped", 0), ("day/.c.json", "skipped", 0)],
    )
    with pytest.raises(ValueError, match="_b.json"):
        file_jobs.load_staging(spark, landing_dir, files=["_b.json", "a.json"])
    assert_rows_equal(
        file_jobs.load_staging(spark, f"{landing_dir}/a.json").select("file_name"),
        [("a.json",)],
    )


def test_semistructured_staging_preserves_fields_outside_schema(spark, tmp_path):
    customer = {
        "é": None,
        "Name": "A",
        "loyalty": {"tier": "gold", "since": [2020, {"month": 5}]},
    }
    items = [None, {"price": "12,50", "gift": True}, 2.675]
    files = {
        "good.json": [
            json.dumps(
                [
                    {"ID": 1.5, "Customer": customer, "items": items, "dropped": 1},
                    {"customer": None},
                ]
            ),
            '{"store_id": "7", "items": [], "customer": {"loyalty": {"tier": 1}, "loyalty": {"tier": 2}}}',
        ],
        "text.json": ["{}", '{"customer": "{}"}'],
        "object.json": ['{"items": {}}'],
    }
    out = str(tmp_path / "warehouse")
    first, second, third = sorted(
        file_jobs.load_semistructured_staging(
            spark, write_landing_files(tmp_path / "in", files), out
        ).collect()
    )
    assert (
        first.id,
        json.loads(first.customer_json),
        json.loads(first.items_json),
    ) == ("1.5", customer, items)
    assert first[-3:] == (["Name", "loyalty", "é"], 3, "gold")
    assert second[1:] == (1, 2, *[None] * 8)
    assert (third.store_id, *third[-3:]) == (7, ["loyalty"], 0, None)

    month_query = "SELECT customer:loyalty.since[1].month::int FROM staging.raw_documents WHERE id IS NOT NULL"
    assert_rows_equal(spark.sql(month_query), [(5,)])
    aborted = (
        Warehouse(spark, out).table("staging.file_status").filter("status = 'aborted'")
    )
    assert_rows_equal(
        aborted.select("file_name", "first_error_line"),
        [("text.json", 2), ("object.json", 1)],
    )


def test_semistructured_staging_preserves_numeric_precision(spark, tmp_path):
    items_json = f'[1e400,2.67499999999999999999e0,{"7" * 40},"1e5"]'
    landing_dir = write_landing_files(
        tmp_path, {"a.json": [f'[{{}}, {{"customer": null, "ITEMS": {items_json}}}]']}
    )
    staged = file_jobs.load_semistructured_staging(spark, landing_dir)
    assert_rows_equal(
        staged.select("customer_json", "items_json"), [(None, None), (None, items_json)]
    )
