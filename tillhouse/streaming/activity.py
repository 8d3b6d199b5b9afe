"""Streaming card and customer activity. Late rows are never dropped, and corrections do not retract earlier rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.functions.cards import normalize_card_number
from tillhouse.models.sales import deliveries
from tillhouse.operators.skew import fits_broadcast, lookup_join, salted_join
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import Load
from tillhouse.streaming.runtime import StreamJob, deduplicate_stream

ALERTS = "card_alerts"
CARD_SALES = "card_sales"
CUSTOMER_SESSIONS = "customer_spells"
_REDATED = "redated_transactions"
_ALERT_KEY = ("card", "window_start")
_CARD_DAY_KEY = ("card", "sale_date")

MAX_GAP_DAYS = 14
# Dates within a period are at most MAX_GAP_DAYS apart, so a period's sales always fall in a single session.
_PERIOD_DAYS = MAX_GAP_DAYS + 1
# Exceeds the number of periods in years 1 to 9999, so the approx_top_k sketch never evicts and its counts are exact.
_MAX_PERIODS = 10_000 * 366 // _PERIOD_DAYS


def track_card_velocity(
    job: StreamJob,
    staged_df: DataFrame,
    window_days: int = 7,
    min_transactions: int = 3,
) -> None:
    """Maintain an alert for each card and sliding window with at least `min_transactions` distinct transactions.

    The query is stateless. Each micro-batch appends one row per sale to a table partitioned by month and recomputes
    only the affected windows. Distinct counts run only on windows with enough rows to trigger an alert.
    """
    max_offset_days = window_days - 1

    def update_alerts(batch_df: DataFrame, load: Load) -> None:
        sales_table = job.table(CARD_SALES)
        month = trunc("sale_date", "month")
        new_sales_df = (
            batch_df.distinct()
            .withColumn("sale_month", month)
            .hint("rebalance", "sale_month")
        )
        sales_table.append(new_sales_df, partition_by="sale_month", load=load)

        affected_dates_df = (
            batch_df.select("sale_date")
            .distinct()
            .select(
                _explode_date_range(
                    "sale_date", -max_offset_days, max_offset_days
                ).alias("sale_date")
            )
        )
        sales_df = sales_table.read(
            [row[0] for row in affected_dates_df.select(month).distinct().collect()]
        )
        if fits_broadcast(cards_df := batch_df.select("card")):
            sales_df = lookup_join(
                sales_df, cards_df, ["card"], "left_semi", is_small=True
            )
        candidates_df = lookup_join(
            sales_df,
            materialize(
                _find_candidate_windows(
                    sales_df, batch_df, max_offset_days, min_transactions
                )
            ),
            _CARD_DAY_KEY,
            "inner",
        )
        window_groups = candidates_df.withColumn(
            "window_start", explode("window_starts")
        ).groupBy(*_ALERT_KEY)
        counts_df = window_groups.agg(
            count_distinct("transaction_id").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
        )
        job.changelog(ALERTS, _ALERT_KEY).upsert(
            counts_df.filter(col("transactions") >= min_transactions), load
        )

    card = normalize_card_number(col("card_number")).alias("card")
    sales_df = _get_dated_transactions(staged_df).select(
        card, "sale_date", "transaction_id", "customer_id"
    )
    job.for_each_increment(
        CARD_SALES, sales_df.filter(col("card").isNotNull()), update_alerts
    )


def read_card_alerts(job: StreamJob) -> DataFrame:
    return job.changelog(ALERTS, _ALERT_KEY).read()


def track_customer_sessions(job: StreamJob, staged_df: DataFrame) -> None:
    """Maintain customer sessions (runs of sale dates at most 14 days apart), merging them as late sales arrive.

    Per-customer state holds the sale dates and the count of distinct (transaction ID, date) pairs per period, so it
    is bounded by the number of calendar days. Per-transaction state holds the transaction's dates. Only
    transactions with multiple dates reach the sink, which subtracts their duplicate counts.
    """
    sales_df = (
        _get_dated_transactions(staged_df)
        .select("customer_id", "transaction_id", "sale_date")
        .dropna()
    )
    grouping_key = explode(array(lit(None), "transaction_id"))
    events_df = deduplicate_stream(sales_df, sales_df.columns).withColumn(
        "transaction_id", grouping_key
    )
    is_customer_row = col("transaction_id").isNull()
    history_df = (
        events_df.withColumn(
            "period", when(is_customer_row, _period_index(col("sale_date")))
        )
        .groupBy("customer_id", "transaction_id")
        .agg(
            sort_array(collect_set("sale_date")).alias("days"),
            expr(f"approx_top_k(period, {_MAX_PERIODS}, {_MAX_PERIODS})").alias(
                "periods"
            ),
        )
    )
    updates_df = history_df.filter(is_customer_row | (size("days") > 1))
    job.for_each_increment(
        CUSTOMER_SESSIONS,
        updates_df,
        lambda batch_df, load: _upsert_sessions(job, batch_df, load),
    )


def read_customer_sessions(job: StreamJob) -> DataFrame:
    return job.changelog(CUSTOMER_SESSIONS, ["customer_id"]).read()


def _get_dated_transactions(staged_df: DataFrame) -> DataFrame:
    return deliveries(staged_df).filter(
        "transaction_id IS NOT NULL AND sale_date IS NOT NULL"
    )


def _explode_date_range(date_col: str, start_offset: int, end_offset: int) -> Column:
    return explode(
        sequence(date_add(date_col, start_offset), date_add(date_col, end_offset))
    )


def _find_candidate_windows(
    sales_df: DataFrame, batch_df: DataFrame, max_offset_days: int, min_sales: int
) -> DataFrame:
    """Return `window_starts` per card and date, for windows affected by the batch that have at least `min_sales` rows.

    A window's row count is an upper bound on its distinct ID count, so no other window can create or change an alert.
    """
    stored_df = sales_df.select(
        *_CARD_DAY_KEY, lit(1).alias("sales"), lit(False).alias("is_touched")
    )
    agg_exprs = F.sum("sales").alias("sales"), F.max("is_touched").alias("is_touched")
    daily_df = (
        stored_df.union(batch_df.select(*_CARD_DAY_KEY, lit(0), lit(True)))
        .groupBy(*_CARD_DAY_KEY)
        .agg(*agg_exprs)
    )
    # One row per card and day bounds the skew. Partitioning by card lets the window aggregation avoid another shuffle.
    windows_df = daily_df.repartition("card").withColumn(
        "window_start", _explode_date_range("sale_date", -max_offset_days, 0)
    )
    candidates_df = (
        windows_df.groupBy(*_ALERT_KEY)
        .agg(*agg_exprs)
        .filter(col("is_touched") & (col("sales") >= min_sales))
    )
    window_dates_df = candidates_df.withColumn(
        "sale_date", _explode_date_range("window_start", 0, max_offset_days)
    )
    return window_dates_df.groupBy(*_CARD_DAY_KEY).agg(
        collect_list("window_start").alias("window_starts")
    )


def _period_index(date_col: Column) -> Column:
    return floor(unix_date(date_col) / _PERIOD_DAYS)


def _upsert_sessions(job: StreamJob, updates_df: DataFrame, load: Load) -> None:
    """Replace all sessions of each updated customer, which also removes sessions that were merged into others."""
    is_customer_row = col("transaction_id").isNull()
    redated_changelog = job.changelog(_REDATED, ["customer_id", "transaction_id"])
    redated_changelog.upsert(updates_df.filter(~is_customer_row).drop("periods"), load)

    sessions_df = _build_customer_sessions(updates_df.filter(is_customer_row))
    days_in_session = size(
        F.filter("days", lambda day: day.between(col("first_date"), col("last_date")))
    )
    duplicate_counts_df = (
        salted_join(redated_changelog.read(), sessions_df, ["customer_id"], "inner")
        .groupBy("customer_id", "first_date")
        .agg(F.sum(greatest(days_in_session - 1, lit(0))).alias("repeats"))
    )
    session_counts_df = sessions_df.join(
        duplicate_counts_df, ["customer_id", "first_date"], "left"
    ).select(
        *sessions_df.drop("sightings").columns,
        (col("sightings") - zeroifnull("repeats")).alias("transactions"),
    )
    job.changelog(CUSTOMER_SESSIONS, ["customer_id"]).upsert(session_counts_df, load)


def _build_customer_sessions(customers_df: DataFrame) -> DataFrame:
    days = col("days")

    def find_boundary_indices(offset: int) -> Column:
        """Return the indices in `days` where a session starts (`offset` -1) or ends (`offset` 1)."""
        return F.filter(
            sequence(lit(0), size(days) - 1),
            lambda i: coalesce(
                F.abs(datediff(days[i], get(days, i + offset))) > MAX_GAP_DAYS,
                lit(True),
            ),
        )

    first_date = days[col("first")]
    last_date = days[col("last")]
    session_periods = F.filter(
        "periods",
        lambda period: period["item"].between(
            _period_index(first_date), _period_index(last_date)
        ),
    )
    return customers_df.select(
        "*",
        inline(arrays_zip(find_boundary_indices(-1), find_boundary_indices(1))).alias(
            "first", "last"
        ),
    ).select(
        "customer_id",
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        (col("last") - col("first") + 1).cast("bigint").alias("active_days"),
        aggregate(
            session_periods["count"],
            lit(0).cast("bigint"),
            lambda acc, count: acc + count,
        ).alias("sightings"),
    )
