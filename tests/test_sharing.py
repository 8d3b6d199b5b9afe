"""Tests for tables shared downstream: the masked dimension, the development sample and the validated transactions."""

import math

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, read_table, write_table
from tillhouse.quality import jobs
from tillhouse.storage.tables import Table


def test_masking_keeps_one_row_per_customer_and_card(spark, tmp_path):
    # The card numbers and secrets are dummy values.
    cards = [
        (1, "9900000000000002"),
        (1, "9900 0000 0000 0002"),
        (2, "9900000000000002"),
        (2, "0042"),
    ]
    cards += [(3, None), (3, " "), (None, "0042")]
    write_table(
        tmp_path,
        "known_customers",
        [
            {"customer_id": customer_id, "card_number": card}
            for customer_id, card in cards
        ],
    )

    def mask_and_collect_tokens(secret):
        masked_df = jobs.customers_masked(spark, str(tmp_path), secret=secret)
        masked_card = "************0002"
        assert_rows_equal(
            masked_df.drop("card_token"),
            [
                (1, masked_card, True),
                (2, masked_card, True),
                (2, "****", False),
                (3, None, False),
            ],
        )
        return {row.card_token for row in masked_df.collect()}

    first_tokens = mask_and_collect_tokens("one")
    assert len(first_tokens) == 3
    assert first_tokens == mask_and_collect_tokens("one")
    assert first_tokens & mask_and_collect_tokens("other") == {None}


def test_persisting_masked_table_requires_secret(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        jobs.customers_masked(spark, odd_dir, str(tmp_path))


def test_sample_is_deterministic_and_keeps_all_rows_for_ten_percent_of_customers(
    spark, medium_dir, odd_dir
):
    memberships = []
    for data_dir in (medium_dir, odd_dir):
        sample_df = jobs.dev_customer_sample(spark, data_dir)
        rows = [
            brute_force.project_row(row, *sample_df.columns)
            for row in read_table(data_dir, "staged_transactions")
        ]
        all_ids = {row[-1] for row in rows} - {None}
        sampled_ids = {row.customer_id for row in sample_df.collect()}
        assert sampled_ids <= all_ids
        assert abs(len(sampled_ids) - len(all_ids) / 10) <= 1 + 1.2 * math.sqrt(
            len(all_ids)
        )
        assert_rows_equal(sample_df, [row for row in rows if row[-1] in sampled_ids])
        memberships.append({customer: customer in sampled_ids for customer in all_ids})
    assert all(
        memberships[0][customer] == memberships[1][customer]
        for customer in memberships[0].keys() & memberships[1].keys()
    )


def test_every_staged_row_is_either_clean_or_quarantined(spark, small_dir, tmp_path):
    jobs.transaction_validation(spark, small_dir, str(tmp_path))
    clean, quarantined = (
        {
            row.arrival_no
            for row in Table(spark, f"{tmp_path}/{name}_transactions").read().collect()
        }
        for name in ("clean", "quarantined")
    )
    assert clean and quarantined and not clean & quarantined
    assert clean | quarantined == {
        row["arrival_no"] for row in read_table(small_dir, "staged_transactions")
    }
