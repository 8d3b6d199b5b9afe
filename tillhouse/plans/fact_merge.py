"""Idempotent upserts into the fact table: replays are ignored and corrections replace earlier line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct

from tillhouse.models.transactions import FACT_COLUMNS, document_lines
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.skew import fits_broadcast, lookup_join
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table


def merge_load(
    staged_df: DataFrame, fact_table: Table, quarantine_table: Table
) -> None:
    """Upsert staged rows by transaction id, keeping the highest `arrival_no` regardless of load order.

    The fact table is partitioned by `batch_date`. Change detection reads only its key columns and filters them
    without a shuffle, unless the load's ids are too large to broadcast. Only partitions containing an updated
    transaction are rewritten. Rows with a null id are quarantined.
    """
    _quarantine_rows(staged_df.filter(col("id").isNull()), quarantine_table)
    latest_df = latest_documents(staged_df)
    if not fact_table.exists():
        fact_table.append(build_merged_fact_rows(latest_df), partition_by="batch_date")
        return

    # Select one row per transaction: its first line item, or its placeholder row if it has no items.
    first_lines_df = fact_table.read().filter(
        coalesce(col("transaction_item_id").endswith("-1"), lit(True))
    )
    existing_df = first_lines_df.selectExpr(
        "transaction_id AS id", "arrival_no AS stored_no", "batch_date AS stored_day"
    )
    if fits_broadcast(incoming_ids_df := staged_df.select("id")):
        existing_df = existing_df.join(broadcast(incoming_ids_df), "id", "left_semi")
    is_insert = col("stored_no").isNull()
    is_update = col("arrival_no") > col("stored_no")
    with scratch_scope():
        changes_df = materialize(
            latest_df.join(existing_df, "id", "left").filter(is_insert | is_update)
        )
        if (
            partition_changes := changes_df.select(
                is_insert.alias("is_new"), "stored_day"
            )
            .distinct()
            .collect()
        ):
            affected_dates = [
                row.stored_day for row in partition_changes if not row.is_new
            ]
            updated_ids_df = changes_df.filter(~is_insert).select(
                col("id").alias("transaction_id")
            )
            unchanged_df = lookup_join(
                fact_table.read(affected_dates),
                updated_ids_df,
                ["transaction_id"],
                "left_anti",
            )
            fact_table.rewrite(
                affected_dates,
                unchanged_df.unionByName(build_merged_fact_rows(changes_df)),
            )


def merge_new_arrivals(
    journal_df: DataFrame, fact_table: Table, quarantine_table: Table
) -> None:
    """Merge the journal rows whose `arrival_no` is above the fact table's high watermark."""
    watermark = (
        fact_table.read().agg(F.max("arrival_no")).first()[0]
        if fact_table.exists()
        else None
    )
    merge_load(
        (
            journal_df
            if watermark is None
            else journal_df.filter(col("arrival_no") > watermark)
        ),
        fact_table,
        quarantine_table,
    )


def merged_lines(fact_table: Table) -> DataFrame:
    """Return the merged fact table's line items, each with the `arrival_no` of its source record."""
    return (
        fact_table.read()
        .filter(col("transaction_item_id").isNotNull())
        .select(*FACT_COLUMNS, "arrival_no")
    )


def latest_documents(staged_df: DataFrame) -> DataFrame:
    """Return the latest record for each non-null id, with the `customer` struct pruned to its id."""
    documents_df = staged_df.filter(col("id").isNotNull()).withColumn(
        "customer", struct("customer.id")
    )
    return latest_per_key(documents_df, ["id"], "arrival_no")


def build_merged_fact_rows(documents_df: DataFrame) -> DataFrame:
    """Build the merged fact rows. An empty transaction keeps a null-key placeholder so replays can't restore old items."""
    return document_lines(
        documents_df.hint("rebalance", "batch_date"),
        ["arrival_no", "batch_date"],
        keep_empty=True,
    )


def _quarantine_rows(invalid_df: DataFrame, quarantine_table: Table) -> None:
    existing_df = quarantine_table.read_or_empty(invalid_df.schema).select("arrival_no")
    new_df = invalid_df.dropDuplicates(["arrival_no"]).join(
        existing_df, "arrival_no", "left_anti"
    )
    if not quarantine_table.exists() or not new_df.isEmpty():
        quarantine_table.append(new_df)
