"""Data quality checks for the staged transaction journal: validation, profiling, duplicates, late arrivals and gaps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    exists,
    explode,
    get,
    inline,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    trunc,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from tillhouse.functions.baskets import (
    basket_amount,
    document_digest,
    store_code,
    unit_count,
)
from tillhouse.functions.dates import real_day
from tillhouse.functions.flags import active_flag_names
from tillhouse.functions.money import as_money, total
from tillhouse.models.sales import deliveries, latest_sales
from tillhouse.operators.calendar import date_spine
from tillhouse.operators.latest import earliest_per_key
from tillhouse.schemas import CUSTOMER, DOCUMENT, ITEM


def violated_rules() -> Column:
    """Return the names of the validation rules that a staged row violates."""
    items = col("items")
    sale_date = real_day(col("date"))
    return active_flag_names(
        missing_id=_is_missing(col("id")),
        bad_date=sale_date.isNull(),
        future_date=sale_date > col("batch_date"),
        no_items=unit_count(items) == 0,
        missing_customer=col("customer.id").isNull(),
        store_code=(unit_count(items) > 0)
        & ~col("store_id").eqNullSafe(store_code(items)),
        missing_product=exists(items["product_id"], _is_missing),
        bad_price=exists(items["price"], lambda price: price.isNull() | (price <= 0)),
    )


def split_valid_and_invalid(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return valid rows (unchanged, with no shuffle) and deduplicated invalid rows with their violated `rules`."""
    validated = staged.withColumn("rules", violated_rules())
    is_valid = size("rules") == 0
    return (
        validated.filter(is_valid).drop("rules"),
        validated.filter(~is_valid).distinct(),
    )


def staging_profile(staged: DataFrame) -> DataFrame:
    """Profile each field's null, empty and exact distinct counts and max length, using one shuffle of value counts."""
    row_fields = {
        field.name: field
        for field in DOCUMENT
        if isinstance(field.dataType, AtomicType)
    }
    row_fields |= {f"customer.{field.name}": field for field in CUSTOMER}
    item_fields = {f"items.{field.name}": field for field in ITEM}
    fields = row_fields | item_fields

    def unpivot(df: DataFrame, paths: dict[str, StructField]) -> DataFrame:
        entries = (
            struct(lit(path).alias("field"), col(path).cast("string").alias("value"))
            for path in paths
        )
        return df.select(inline(array(*entries)))

    field_values = unpivot(staged, row_fields).union(
        unpivot(staged.select(explode("items").alias("items")), item_fields)
    )
    value, count = col("value"), col("count")
    is_string = col("field").isin(
        [path for path, field in fields.items() if field.dataType == StringType()]
    )
    metrics = {
        "value_count": F.sum(count),
        "null_count": F.sum(when(value.isNull(), count)),
        "empty_count": F.sum(when(value == "", count)),
        "distinct_count": F.count(value),
        "top_count": F.max(when(value.isNotNull(), count)),
    }
    all_fields = staged.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fields))).alias("field")
    )
    return (
        field_values.groupBy("field", "value")
        .count()
        .unionByName(all_fields, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            *(zeroifnull(metric).alias(name) for name, metric in metrics.items()),
            F.max(when(is_string, length(value))).alias("max_length"),
        )
    )


def batch_reconciliation(staged: DataFrame) -> DataFrame:
    """Reconcile each batch's delivered rows and append-only fact totals with what remains after deduplication."""
    row_count = col("count")
    has_id = col("transaction_id").isNotNull().alias("has_id")
    delivery_counts = (
        deliveries(staged)
        .groupBy("batch_date", "arrival_no", has_id, "units", "amount")
        .count()
    )
    delivered_totals = delivery_counts.groupBy("batch_date").agg(
        F.sum(row_count).alias("delivered"),
        F.sum(row_count - 1).alias("replays"),
        count_if(~col("has_id")).alias("without_id"),
        count_if("has_id").alias("with_id"),
        F.sum(row_count * col("units")).alias("appended_lines"),
        total(row_count * col("amount")).alias("appended_revenue"),
    )
    current_totals = latest_sales(staged).groupBy("batch_date")
    current_totals = current_totals.agg(
        F.count("*").alias("standing"), total("amount").alias("amount")
    )
    return delivered_totals.join(current_totals, "batch_date", "left").select(
        "batch_date",
        "delivered",
        "replays",
        "without_id",
        (col("with_id") - zeroifnull("standing")).alias("superseded"),
        zeroifnull("standing").alias("standing"),
        "appended_lines",
        "appended_revenue",
        as_money("amount").alias("standing_revenue"),
    )


def duplicate_deliveries(staged: DataFrame) -> DataFrame:
    """Classify duplicate transaction ids as 'replayed', 'resent' or 'corrected' and report the overcounted revenue."""
    row_count = col("count")
    amount = col("amount")
    records = staged.filter(col("id").isNotNull()).select(
        "id",
        "arrival_no",
        "batch_date",
        document_digest().alias("digest"),
        basket_amount(col("items")).alias("amount"),
    )
    by_transaction = (
        records.groupBy(*records.columns)
        .count()
        .groupBy(col("id").alias("transaction_id"))
    )
    version_count = count_distinct("digest")
    return by_transaction.agg(
        F.sum(row_count).alias("row_count"),
        F.count("*").alias("deliveries"),
        version_count.alias("versions"),
        when(version_count > 1, "corrected")
        .when(F.count("*") > 1, "resent")
        .otherwise("replayed")
        .alias("kind"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        as_money(total(row_count * amount) - max_by(amount, "arrival_no")).alias(
            "excess_revenue"
        ),
    ).filter(col("row_count") > 1)


def late_arrival_profile(staged: DataFrame) -> DataFrame:
    """Summarize the delay in days from sale to first arrival, per sale month. The percentile is exact."""
    first_arrivals = earliest_per_key(
        deliveries(staged.filter(col("id").isNotNull())),
        ["transaction_id"],
        "arrival_no",
    )
    delay, count = col("delay"), col("count")
    histogram = (
        first_arrivals.filter(col("sale_date").isNotNull())
        .withColumns(
            {
                "sale_month": trunc("sale_date", "month"),
                "delay": datediff("batch_date", "sale_date"),
            }
        )
        .groupBy("sale_month", "delay")
        .count()
    )
    month_window = Window.partitionBy("sale_month")
    reaches_p95 = (
        F.sum(count).over(month_window.orderBy(delay)) * 100
        >= F.sum(count).over(month_window) * 95
    )
    delay_buckets = {
        "early": delay < 0,
        "same_day": delay == 0,
        "within_week": delay.between(1, 7),
        "later": delay > 7,
    }
    return (
        histogram.withColumn("covers_95", reaches_p95)
        .groupBy("sale_month")
        .agg(
            F.sum(count).alias("transactions"),
            *(
                F.sum(when(condition, count).otherwise(0)).alias(name)
                for name, condition in delay_buckets.items()
            ),
            F.min(when(col("covers_95"), delay)).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def feed_freshness(
    staged: DataFrame, as_of: date | None = None, weeks: int = 8, factor: float = 2.0
) -> DataFrame:
    """Return the `delivered` row count and latest sale date for each day from the first batch to the last, or `as_of`.

    The baseline, `usual`, is the median batch size for the same weekday over the preceding `weeks`. `status` is 'missing'
    if there is no batch, 'low' or 'high' if its size deviates from the baseline by more than `factor`, else 'normal'.
    """
    by_batch = deliveries(staged).groupBy("batch_date")
    batch_stats = by_batch.agg(
        F.count("*").alias("delivered"),
        F.max(when(col("sale_date") <= col("batch_date"), col("sale_date"))).alias(
            "newest_sale"
        ),
    )
    row_count = col("delivered")
    prior_counts = col("earlier")
    baseline = col("usual")
    lookback_window = (
        Window.partitionBy(weekday("batch_date"))
        .orderBy("batch_date")
        .rowsBetween(-weeks, -1)
    )
    median_low, median_high = (
        get(prior_counts, ((size(prior_counts) - offset) / 2).cast("int"))
        for offset in (1, 0)
    )
    status = (
        when(row_count.isNull(), "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("normal")
    )
    return (
        date_spine(staged, "batch_date", as_of)
        .join(batch_stats, "batch_date", "left")
        .withColumn(
            "earlier", sort_array(collect_list(row_count).over(lookback_window))
        )
        .withColumn("usual", (median_low + median_high) / 2)
        .select(
            "batch_date",
            zeroifnull(row_count).alias("delivered"),
            "newest_sale",
            baseline,
            status.alias("status"),
        )
    )


def _is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")
