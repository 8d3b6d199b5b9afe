"""Anomaly detection that flags transactions for review.

Each sale gets five anomaly signals. Each signal is converted to a surprisal, the negative log10 of the
fraction of sales that are at least as extreme, which puts all signals on one scale without thresholds
(empirical tail scoring; Li et al., 2022). A surprisal of 3 corresponds to one sale in a thousand.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    log,
    log10,
    log1p,
    rint,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions.cards import normalize_card_number
from tillhouse.functions.money import as_money
from tillhouse.models.products import list_prices
from tillhouse.models.sales import sold_items, latest_sales
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.storage.scratch import materialize

SIGNALS = ("amount", "overcharge", "giveaway", "product", "card")

# Shrinkage prior: a customer's baseline nears full weight only with far more than this many other sales.
_PRIOR_SALES = 3
# Signals are logarithms below 100, binned in steps of 0.1, so each has at most 1,000 bins.
_BINS_PER_UNIT = 10


def score_transactions(
    staged: DataFrame, catalog: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score the latest version of each sale, with per-signal surprisals, their sum (`score`) and the top signal (`reason`).

    - amount: far above the store's baseline and the customer's baseline from their other sales
    - overcharge: an item costs far more than its list price at the most common exchange rate
    - giveaway: an item costs far less, or is free or refunded; scored separately so that it can't mask an overcharge
    - product: items that are missing from the catalog
    - card: a card that the customer rarely uses, or that many customers share
    """
    card = normalize_card_number(col("card_number")).alias("card")
    id_cols = ["transaction_id", "customer_id", "store_id", "sale_date"]
    sales = materialize(
        latest_sales(staged).select(
            *id_cols, as_money("amount").alias("amount"), card, "items"
        )
    )
    signals_df = _add_customer_signals(sales.drop("items")).join(
        _basket_signals(sales, catalog), "transaction_id", "left"
    )
    binned_df = materialize(
        signals_df.select(*id_cols, "amount", *map(_bin_signal, SIGNALS))
    )

    surprisals = {name: col(f"{name}_surprise") for name in SIGNALS}
    score = sum(surprisals.values())
    reasons = (
        struct(surprisal.alias("surprise"), lit(name).alias("name"))
        for name, surprisal in surprisals.items()
    )
    score_cols = {
        "score": score,
        "reason": when(score > 0, greatest(*reasons)["name"]),
        "flagged": score >= threshold,
    }
    return binned_df.select(
        *id_cols, "amount", *_surprisal_columns(binned_df)
    ).withColumns(score_cols)


def _add_customer_signals(sales: DataFrame) -> DataFrame:
    """Add `amount_signal` and `card_signal` to the materialized sales."""
    log_amount = log1p(F.abs("amount"))
    store_baselines = sales.groupBy("store_id").agg(
        avg(log_amount).alias("store_usual")
    )
    baseline = coalesce("store_usual", lit(sales.agg(avg(log_amount)).first()[0]))
    enriched_df = lookup_join(sales, store_baselines, ["store_id"]).withColumn(
        "excess", log_amount - baseline
    )
    customer_stats = enriched_df.groupBy("customer_id").agg(
        F.sum("excess").alias("excess_sum"), count("*").alias("sales")
    )
    customer_baseline = (col("excess_sum") - col("excess")) / (
        col("sales") - 1 + _PRIOR_SALES
    )

    card_usage = materialize(
        sales.select("customer_id", "card")
        .dropna()
        .groupBy("customer_id", "card")
        .count()
    )
    card_stats = salted_join(
        card_usage,
        card_usage.groupBy("card").agg(count("*").alias("holders")),
        ["card"],
    )
    enriched_df = salted_join(enriched_df, customer_stats, ["customer_id"], probe=sales)
    return salted_join(
        enriched_df, card_stats, ["customer_id", "card"], probe=sales
    ).select(
        *sales.columns,
        (col("excess") - zeroifnull(customer_baseline)).alias("amount_signal"),
        (log(col("sales") / col("count")) + log("holders")).alias("card_signal"),
    )


def _basket_signals(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute `overcharge_signal`, `giveaway_signal` and `product_signal` for each sale that has items."""
    line_items = lookup_join(
        sold_items(sales),
        list_prices(catalog).withColumn("is_listed", lit(True)),
        ["product_id"],
    )
    charged_price = when(col("price") <= 0, 0.01).otherwise(col("price"))
    log_rate = log(try_divide(charged_price, "price_inr"))
    rate_counts = (
        line_items.groupBy((rint(log_rate * 100) / 100).alias("log_rate"))
        .count()
        .dropna()
    )
    modal_log_rate = rate_counts.agg(
        F.max(struct("count", "log_rate"))["log_rate"]
    ).first()[0]
    return line_items.groupBy("transaction_id").agg(
        (F.max(log_rate) - lit(modal_log_rate)).alias("overcharge_signal"),
        (lit(modal_log_rate) - F.min(log_rate)).alias("giveaway_signal"),
        log1p(count_if(isnull("is_listed"))).alias("product_signal"),
    )


def _bin_signal(name: str) -> Column:
    """Discretize the signal into integer bins. Null and negative (non-anomalous) values map to bin 0."""
    return floor(greatest(f"{name}_signal", lit(0)) * _BINS_PER_UNIT).alias(
        f"{name}_grade"
    )


def _surprisal_columns(binned_df: DataFrame) -> list[Column]:
    bin_cols = [f"{name}_grade" for name in SIGNALS]
    histograms = (
        binned_df.unpivot([], bin_cols, "signal", "grade")
        .groupBy("signal", "grade")
        .count()
    )
    signal_window = Window.partitionBy("signal")
    inverse_tail_prob = F.sum("count").over(signal_window) / F.sum("count").over(
        signal_window.orderBy(desc("grade"))
    )
    surprisal_rows = histograms.select(
        "signal", "grade", log10(inverse_tail_prob).alias("surprise")
    ).collect()

    def lookup_surprisal(bin_col: str) -> Column:
        map_entries = ", ".join(
            f"{row.grade}L, {row.surprise}D"
            for row in sorted(surprisal_rows)
            if row.signal == bin_col
        )
        return expr(f"CAST(map({map_entries}) AS map<bigint,double>)")[col(bin_col)]

    return [
        lookup_surprisal(bin_col).alias(f"{name}_surprise")
        for name, bin_col in zip(SIGNALS, bin_cols)
    ]
