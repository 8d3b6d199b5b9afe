"""Tests for the scalar column functions. All phone numbers, names and card numbers are synthetic."""

import hashlib
import hmac
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr, lit

from tests.support import assert_rows_equal
from tillhouse.functions import addresses, baskets, cards, contact_sql, dates, products

VALUE = "value"


def assert_cases(spark, cases, *rules):
    """Check the rules against each case, a tuple of an input value followed by one expected output per rule."""
    input_df = spark.createDataFrame(pa.table({VALUE: [case[0] for case in cases]}))
    assert_rows_equal(
        input_df.select(VALUE, *(rule(col(VALUE)) for rule in rules)), cases
    )


def in_sql(rule):
    return lambda _: expr(rule(VALUE))


def test_phone_formatting(spark):
    cases = [
        ("1-514-555-0134 x123", "514-555-0134", "555-013-4123", "514-555-0134", "123"),
        ("+1 (514) 555-0134", "--", "514-555-0134", "514-555-0134", None),
        ("555-0134", "--", "555-555-0134", "555-555-0134", None),
        ("514 555-0134x", "514-555-0134", "514-555-0134", "514-555-0134", None),
        ("514 555-0134x1", "514-555-0134", "145-550-1341", "514-555-0134", None),
        ("514.555.0134X77", "--", "455-501-3477", "455-501-3477", None),
        ("514-555-0134x12x34", "514-555-0134", "550-134-1234", "514-555-0134", "12x34"),
        ("x99", "--", "99-99-99", "--", "99"),
        ("٥١٤", "--", "--", "--", None),
        ("", "--", "--", "--", None),
        (None, None, None, None, None),
    ]
    formatters = (
        contact_sql.phone_with_extension,
        contact_sql.phone_without_extension,
        contact_sql.format_phone,
    )
    assert_cases(
        spark, cases, *map(in_sql, formatters), in_sql(contact_sql.phone_extension)
    )


def test_name_splitting_and_email_derivation(spark):
    cases = [
        ("Jean", "Jean", "", "Jean@email.com"),
        ("A B C", "A", "B", "ABC@email.com"),
        ("A  B", "A", "", "AB@email.com"),
        ("Zoé\u00a0Li\t", "Zoé\u00a0Li\t", "", "ZoéLi@email.com"),
        ("", "", "", "@email.com"),
        (None, None, None, None),
    ]
    assert_cases(
        spark,
        cases,
        in_sql(contact_sql.first_name),
        in_sql(contact_sql.last_name),
        addresses.derive_email,
    )


def test_address_parsing(spark):
    cases = [
        ("12 rue A\nQC h7a1b2 ", "12 rue A, QC h7a1b2 ", "H7A1B2", "12"),
        ("apt. 1, Québec H7A 1B2\n", "apt. 1, Québec H7A 1B2, ", None, None),
        ("3 Apt. 1, QC H7A 1B2", None, "H7A1B2", "3"),
        ("Suite 1, QC", None, None, None),
        ("Que\u0301bec, qc", None, None, None),
    ]
    assert_cases(
        spark,
        cases,
        addresses.street_address,
        addresses.postal_code,
        addresses.house_number,
    )


def test_date_parsing_accepts_only_valid_yyyymmdd(spark):
    invalid_dates = [
        "20230229",
        "20241301",
        "2024-02-29",
        "2024022",
        "202402290",
        " 20240229",
        "20240229\n",
        "00000101",
        None,
    ]
    assert_cases(
        spark,
        [("20240229", date(2024, 2, 29)), *((text, None) for text in invalid_dates)],
        dates.real_day,
    )


def test_reformat_date_raises_on_invalid_date(spark):
    assert_cases(spark, [("20240229", "2024-02-29"), (None, None)], dates.reformat_date)
    with pytest.raises(SparkRuntimeException, match="20240230"):
        assert_cases(spark, [("20240230", None)], dates.reformat_date)


def test_store_code_appends_item_count(spark):
    assert_cases(
        spark,
        [(["p"] * 3, 12003), ([None] * 12, 120012), (None, None)],
        baskets.store_code,
    )


def test_price_conversion_is_exact_and_rounds_half_up(spark):
    def convert_at_half_rate(raw_price):
        return products.convert_price(
            products.list_price(raw_price), lit(Decimal("0.500000000000"))
        )

    valid_cases = [
        ("5.35", Decimal("5.35"), Decimal("2.68")),
        (" 0.01 ", Decimal("0.01"), Decimal("0.01")),
    ]
    invalid_cases = [
        (text, None, None)
        for text in ("1,299", "NA", "", "-1", "1.", "1.234", "123456789", None)
    ]
    assert_cases(
        spark, valid_cases + invalid_cases, products.list_price, convert_at_half_rate
    )


def test_color_normalization(spark):
    cases = [(" Blue", " Blue", "blue"), ('"Red"', "Red", "red")]
    cases += [('""', "NA", "na"), (" ", " ", "na"), (None, "NA", "na")]
    assert_cases(spark, cases, products.normalize_color, products.color_key)


def test_card_validation_and_masking(spark):
    cases = [
        ("9900000000000002", True, "************0002"),
        ("9900000000000003", False, "************0003"),
        ("00000", False, "*0000"),
        ("0042", False, "****"),
        (None, False, None),
    ]
    assert_cases(spark, cases, cards.is_valid_card, cards.mask_card)


# Dummy secrets, one shorter and one longer than the SHA-256 block size.
@pytest.mark.parametrize("secret", ["short", "long " * 20])
def test_card_token_is_hmac_encoded_as_letters(spark, secret):
    digest = hmac.new(secret.encode(), b"0042", hashlib.sha256).hexdigest()
    token = digest.translate(str.maketrans("0123456789", "ghijklmnop"))
    assert_cases(
        spark,
        [("0042", token), (None, None)],
        lambda card: cards.card_token(spark, card, secret),
    )


def test_token_secret_does_not_leak_into_query_plans(spark, capsys):
    secret = "made up"
    spark.range(1).select(
        cards.card_token(spark, col("id").cast("string"), secret)
    ).explain(extended=True)
    plans = capsys.readouterr().out.lower()
    assert not any(
        bytes(byte ^ pad for byte in secret.encode()).hex() in plans
        for pad in (0, 0x36, 0x5C)
    )
