"""Streaming aggregation of weekly revenue per store."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    expr,
    max_by,
    sequence,
    trunc,
)

from tillhouse.functions.dates import real_day
from tillhouse.models.sales import deliveries
from tillhouse.plans.restatement import (
    apply_revenue_deltas,
    restated_snapshot,
    compute_revenue_deltas,
)
from tillhouse.storage.tables import Load
from tillhouse.streaming.runtime import StreamJob

WEEKLY_REVENUE = "weekly_revenue"
LATE_ROWS = "late_rows"
_COUNTED = "counted_sales"
_GROUP = ("week_start", "store_id")


def track_weekly_revenue(
    job: StreamJob, staged_df: DataFrame, grace_days: int = 7
) -> None:
    """Maintain revenue per week and store. Rows arriving more than `grace_days` after the sale go to `LATE_ROWS`.

    A correction may move a sale to another week or store, so counted sales are recorded in a ledger partitioned
    by month. State tracks each transaction's latest version and the range of weeks across its versions, so a
    micro-batch reads only the ledger partitions that may contain rows to retract.
    """
    delay_days = datediff("batch_date", real_day(col("date")))
    with_id_df = staged_df.filter(col("id").isNotNull())
    on_time_df = deliveries(with_id_df.filter(delay_days <= grace_days)).withColumn(
        "week_start", trunc("sale_date", "week")
    )
    latest_df = on_time_df.groupBy("transaction_id").agg(
        *(
            max_by(col_name, "arrival_no").alias(col_name)
            for col_name in ("arrival_no", *_GROUP, "amount")
        ),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        (count("*") > 1).alias("is_repeated"),
    )
    job.for_each_increment(
        WEEKLY_REVENUE,
        latest_df,
        lambda updates_df, load: _write_revenue_updates(job, updates_df, load),
    )
    job.append_files(LATE_ROWS, with_id_df.filter(delay_days > grace_days))


def _write_revenue_updates(job: StreamJob, updates_df: DataFrame, load: Load) -> None:
    revenue_table = job.table(WEEKLY_REVENUE)
    ledger_table = job.table(_COUNTED)
    month = trunc("week_start", "month").alias("month")
    sales_df = updates_df.select(
        "transaction_id", "arrival_no", *_GROUP, "amount", month
    )
    # Commit the totals first: if only the ledger were committed before a crash, the replay would compute no deltas.
    if not revenue_table.has_applied(load):
        previous_df = (
            ledger_table.read(_get_affected_months(updates_df.filter("is_repeated")))
            if ledger_table.exists()
            else sales_df.limit(0)
        )
        deltas_df = compute_revenue_deltas(previous_df, sales_df, _GROUP)
        restated_df = apply_revenue_deltas(
            revenue_table.read_or_empty(deltas_df.schema), deltas_df, _GROUP
        )
        revenue_table.replace(restated_snapshot(restated_df, _GROUP), load=load)
    ledger_table.append(
        sales_df.hint("rebalance", "month"), partition_by="month", load=load
    )


def _get_affected_months(updates_df: DataFrame) -> list[date]:
    months = sequence(
        trunc("first_week", "month"), "last_week", expr("INTERVAL 1 MONTH")
    )
    return [row[0] for row in updates_df.select(explode(months)).distinct().collect()]
