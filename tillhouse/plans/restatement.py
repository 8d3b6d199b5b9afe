"""Incremental restatement of the revenue table for late-arriving and corrected transactions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    stack,
    struct,
    trunc,
    when,
)

from tillhouse.functions.money import as_money, total
from tillhouse.models.sales import deliveries
from tillhouse.operators.skew import fits_broadcast
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Load, Table

_GROUP_KEYS = ("sale_date", "store_id")


def compute_revenue_deltas(
    existing: DataFrame, incoming: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute each group's `transactions` and `revenue` deltas from `incoming`, omitting unchanged groups.

    Both inputs hold transaction versions: `transaction_id`, `arrival_no`, `amount` and the group keys. A
    superseded version is retracted from its group. A single aggregation finds each ID's latest version with
    and without the incoming rows, so partial aggregation reduces hot keys before the shuffle.
    """
    incoming_ids = incoming.select("transaction_id")
    if fits_broadcast(incoming_ids):
        existing = existing.join(broadcast(incoming_ids), "transaction_id", "left_semi")

    def get_latest_version(order_col: str) -> Column:
        version = struct(
            *(max_by(name, order_col).alias(name) for name in (*group_keys, "amount"))
        )
        return when(F.max(order_col).isNotNull(), version)

    changed_transactions = (
        existing.withColumn("earlier_no", col("arrival_no"))
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(
            get_latest_version("earlier_no").alias("old"),
            get_latest_version("arrival_no").alias("new"),
        )
        .filter(~col("new").eqNullSafe(col("old")))
    )
    signed = changed_transactions.select(
        stack(lit(2), lit(1), "new", lit(-1), "old").alias("sign", "entry")
    )
    return (
        signed.filter(col("entry").isNotNull())
        .select("sign", "entry.*")
        .groupBy(*group_keys)
        .agg(
            F.sum("sign").alias("transactions"),
            total(col("sign") * col("amount")).alias("revenue"),
        )
        .filter((col("transactions") != 0) | (col("revenue") != 0))
    )


def apply_revenue_deltas(
    stored: DataFrame, deltas: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return each group's totals before and after applying the deltas, using 0 where the group is absent."""
    was_stored = col("was_stored")
    baseline = stored.select(*deltas.columns).withColumn("was_stored", lit(True))
    return (
        baseline.unionByName(deltas.withColumn("was_stored", lit(False)))
        .groupBy(*group_keys)
        .agg(
            F.sum(when(was_stored, col("transactions")).otherwise(0)).alias(
                "old_transactions"
            ),
            F.sum("transactions").alias("new_transactions"),
            total(when(was_stored, col("revenue"))).alias("old_revenue"),
            total("revenue").alias("new_revenue"),
        )
    )


def restated_snapshot(restated: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Convert the output of `apply_revenue_deltas` to revenue table rows, dropping empty groups."""
    return restated.filter(col("new_transactions") > 0).select(
        *group_keys,
        col("new_transactions").alias("transactions"),
        as_money("new_revenue").alias("revenue")
    )


def restate_daily_revenue(
    existing: DataFrame, incoming: DataFrame, table: Table, load: Load
) -> DataFrame:
    """Apply the `incoming` staged rows to a revenue table that already reflects the `existing` staged rows.

    Only affected month partitions are rewritten. Returns the old and new totals for each changed date and
    store, or no rows if the load was already applied.
    """
    if table.has_applied(load):
        incoming = incoming.limit(0)
    existing, incoming = (
        deliveries(df.filter(col("id").isNotNull())) for df in (existing, incoming)
    )
    deltas = materialize(
        compute_revenue_deltas(existing, incoming, _GROUP_KEYS).filter(
            col("sale_date").isNotNull()
        )
    )
    month = trunc("sale_date", "month")
    months = [row[0] for row in deltas.select(month).distinct().collect()]
    restated = apply_revenue_deltas(
        table.read(months) if table.exists() else deltas.limit(0), deltas, _GROUP_KEYS
    )
    snapshot = (
        restated_snapshot(restated, _GROUP_KEYS)
        .withColumn("sale_month", month)
        .hint("rebalance", "sale_month")
    )
    table.rewrite(months, snapshot, partition_by="sale_month", load=load)
    return restated.filter(
        "old_transactions <> new_transactions OR old_revenue <> new_revenue"
    )


def refresh_daily_revenue(journal: DataFrame, table: Table, cutover: date) -> DataFrame:
    """Initialize the revenue table from pre-cutover batches if needed, then apply unprocessed journal rows.

    The table stores an `arrival_no` watermark, so each call processes only later arrivals.
    Returns the changed groups with their old and new totals.
    """
    is_before_cutover = col("batch_date") < cutover
    arrival_no = col("arrival_no")
    watermark = journal.agg(F.max(arrival_no)).first()[0]
    if not table.exists():
        restate_daily_revenue(
            journal.limit(0),
            journal.filter(is_before_cutover),
            table,
            Load("closing", reached=watermark),
        )
    is_applied = arrival_no <= lit(table.version.reached)
    if not table.has_applied(Load("arrivals")):
        is_applied &= is_before_cutover
    is_applied = is_applied.eqNullSafe(True)
    load = Load("arrivals", table.version.number, watermark)
    return restate_daily_revenue(
        journal.filter(is_applied), journal.filter(~is_applied), table, load
    )
