"""Rollback of faulty batches from the journal and the merged fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tillhouse.functions.money import total
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.fact_merge import latest_documents, build_merged_fact_rows
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table


def roll_back_batches(
    batch_dates: Sequence[date], journal: Table, fact: Table, rollback_log: Table
) -> None:
    """Drop the batches for `batch_dates` and restore the deliveries they superseded.

    The journal and fact table are partitioned by `batch_date`, so no existing row is rewritten: partitions are dropped
    and only restored lines are written. `rollback_log` records the transactions whose latest delivery was dropped.
    Each of the three steps is atomic and idempotent, so an interrupted rollback can simply be rerun.
    """
    with scratch_scope():
        affected_ids = materialize(
            fact.read(batch_dates).select("transaction_id").distinct()
        )
        if not affected_ids.isEmpty():
            rollback_log.append(
                affected_ids.subtract(rollback_log.read_or_empty(affected_ids.schema))
            )
            remaining = journal.read().filter(
                ~col("batch_date").isin(list(batch_dates)).eqNullSafe(True)
            )
            prior_deliveries = lookup_join(
                remaining, affected_ids.toDF("id"), ["id"], "left_semi"
            )
            fact.rewrite(
                batch_dates, build_merged_fact_rows(latest_documents(prior_deliveries))
            )
    if not (rows_to_drop := journal.read(batch_dates)).isEmpty():
        journal.rewrite(batch_dates, rows_to_drop.limit(0))


def withdrawal_outcomes(fact: Table, rollback_log: Table) -> DataFrame:
    """Report every transaction ever merged as 'kept', 'restored' or 'removed', along with its current state."""
    current = (
        fact.read()
        .groupBy("transaction_id")
        .agg(
            F.max("arrival_no").alias("arrival_no"),
            F.max("customer_id").alias("customer_id"),
            count("transaction_item_id").alias("line_count"),
            total("item_price").alias("revenue"),
        )
    )
    affected_ids = rollback_log.read_or_empty(
        current.select("transaction_id").schema
    ).withColumn("affected", lit(True))
    action = (
        when(isnull("affected"), "kept")
        .when(isnull("arrival_no"), "removed")
        .otherwise("restored")
    )
    outcomes = current.join(affected_ids, "transaction_id", "full").fillna(
        0, ["line_count", "revenue"]
    )
    return outcomes.select(
        "transaction_id", action.alias("action"), *current.columns[1:]
    )
