"""Customer value and behaviour reports.

The walk-in account is a hot key with a large share of all sales, so per-customer windows either run on
monthly aggregates or use `with_running_aggregates` to handle the skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    min_by,
    months_between,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.money import as_money, total
from tillhouse.models.sales import customer_sales, dated_sales, deliveries
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.running import (
    count_before,
    group_sum,
    max_before,
    sum_before,
    with_running_aggregates,
    with_sliced_running_aggregates,
)
from tillhouse.operators.skew import hot_key_condition
from tillhouse.storage.scratch import materialize

RFM_SCORES = 5


def customer_value(staged: DataFrame) -> DataFrame:
    """Return lifetime metrics per customer. The favourite product has the most units, with ties broken by lowest id."""
    line_items = customer_sales(staged).select(
        "*", posexplode_outer("product_ids").alias("index", "product_id")
    )
    is_first_item = zeroifnull("index") == 0
    per_product = line_items.groupBy("customer_id", "product_id").agg(
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        count_if(is_first_item).alias("transactions"),
        F.sum(when(is_first_item, col("amount"))).alias("amount"),
        count("*").alias("units"),
    )
    favourite_sort_key = when(
        col("product_id").isNotNull(), struct(-col("units"), "product_id")
    )
    return per_product.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("transactions").alias("transactions"),
        total("amount").alias("revenue"),
        count("product_id").alias("products"),
        F.min(favourite_sort_key)["product_id"].alias("favourite_product"),
    )


def rfm_metrics(staged: DataFrame) -> DataFrame:
    """Return `recency_days`, `frequency` and `monetary` per customer, from a materialized aggregate.

    Recency is relative to the latest sale date across all customers.
    """
    customers = materialize(
        customer_sales(staged)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_date"),
            count("*").alias("frequency"),
            total("amount").alias("monetary"),
        )
    )
    latest_sale_date = customers.agg(F.max("last_date")).first()[0]
    recency = datediff(lit(latest_sale_date), "last_date")
    return customers.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm(staged: DataFrame) -> DataFrame:
    """Assign exact RFM quintile scores from the number of customers ranked strictly lower. Ties share a score.

    Only the histograms of the three measures are sorted. This gives the minimum value for each score, at
    most fifteen thresholds, and customers are scored against those without a join.
    """
    customers = rfm_metrics(staged)
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = customers.select(
        *(as_money(value).alias(name) for name, value in measures.items())
    )
    histograms = (
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    aggregates = {
        "worse": sum_before(col("count")),
        "everyone": group_sum(col("count")),
    }
    ranked = with_sliced_running_aggregates(
        histograms, ["measure"], ["value"], aggregates
    )
    score = expr(f"1 + {RFM_SCORES} * zeroifnull(worse) DIV everyone").alias("score")
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("value").alias("value")).collect()
    )

    def build_score_column(name: str) -> Column:
        candidates = (
            when(measures[name] >= row.value, row.score)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *candidates))

    return customers.withColumns({name: build_score_column(name) for name in measures})


def cohort_retention(staged: DataFrame) -> DataFrame:
    """Return monthly active customers, revenue and retention for each first-purchase-month cohort."""
    monthly_sales = (
        customer_sales(staged)
        .groupBy("customer_id", "sale_month")
        .agg(F.sum("amount").alias("amount"))
    )
    monthly_sales = monthly_sales.withColumn(
        "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        months_between("sale_month", "cohort_month").cast("int").alias("months_since")
    )
    activity = monthly_sales.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), total("amount").alias("revenue")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "revenue",
        (col("active_customers") / cohort_size).alias("retention"),
    )


def new_vs_returning(staged: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Aggregate monthly sales by customer type. Only the first sale of a customer not in the dimension is 'new'."""
    monthly_sales = dated_sales(staged).groupBy("customer_id", "sale_month")
    monthly_sales = monthly_sales.agg(
        count("*").alias("sales"),
        F.sum("amount").alias("amount"),
        min_by("amount", struct("sale_date", "arrival_no")).alias("first_amount"),
    )
    existing_customers = (
        customer_dim.select("customer_id").distinct().withColumn("is_stored", lit(True))
    )
    is_anonymous = col("customer_id").isNull()
    is_first_month = col("sale_month") == F.min("sale_month").over(
        Window.partitionBy("customer_id")
    )
    new_sales = (is_first_month & ~is_anonymous & col("is_stored").isNull()).cast(
        "bigint"
    )
    monthly_sales = monthly_sales.join(
        existing_customers, "customer_id", "left"
    ).withColumn("new_sales", new_sales)

    def build_segment(customer_type: Column, sales: Column, amount: Column) -> Column:
        return struct(
            customer_type.alias("customer_type"),
            sales.alias("sales"),
            as_money(amount).alias("amount"),
        )

    new_amount = when(col("new_sales") == 1, col("first_amount")).otherwise(0)
    other_type = when(is_anonymous, "anonymous").otherwise("returning")
    segments = array(
        build_segment(lit("new"), col("new_sales"), new_amount),
        build_segment(
            other_type, col("sales") - col("new_sales"), col("amount") - new_amount
        ),
    )
    return (
        monthly_sales.select("sale_month", inline(segments))
        .filter(col("sales") > 0)
        .groupBy("sale_month", "customer_type")
        .agg(F.sum("sales").alias("transactions"), total("amount").alias("revenue"))
        .withColumn(
            "share",
            col("transactions")
            / F.sum("transactions").over(Window.partitionBy("sale_month")),
        )
    )


def repeat_purchase_gaps(staged: DataFrame) -> DataFrame:
    """Number each customer's purchases, adding days since the previous purchase and cumulative revenue."""
    aggregates = {
        "purchases": count_before(),
        "previous_date": max_before(col("sale_date")),
        "spent": sum_before(col("amount")),
    }
    sales = customer_sales(staged).select(
        "transaction_id", "customer_id", "sale_date", "arrival_no", "amount"
    )
    return with_running_aggregates(
        sales,
        ["customer_id"],
        ["sale_date", "arrival_no"],
        aggregates,
        _hot_customer_condition(staged),
    ).select(
        "transaction_id",
        "customer_id",
        "sale_date",
        (zeroifnull("purchases") + 1).alias("purchase_no"),
        datediff("sale_date", "previous_date").alias("days_since_previous"),
        as_money("amount").alias("amount"),
        as_money(zeroifnull("spent") + col("amount")).alias("running_revenue"),
    )


def sales_customer_asof(staged: DataFrame) -> DataFrame:
    """Compare each sale's address and card with the latest customer record delivered before the sale date.

    The as-of join is implemented as a union and a running aggregate per customer. Sales sort before
    deliveries on the same day, so each sale matches the latest delivery from an earlier day.
    """
    columns = ["customer_id", "arrival_no", "address", "card_number"]
    customer_deliveries = deliveries(staged).filter(col("customer_id").isNotNull())
    customer_history = latest_per_key(
        customer_deliveries.select(*columns, col("batch_date").alias("day")),
        ["customer_id", "day"],
        "arrival_no",
    )
    sales = customer_sales(staged).select(
        *columns, col("sale_date").alias("day"), "transaction_id"
    )
    matched = with_running_aggregates(
        sales.unionByName(customer_history, allowMissingColumns=True).withColumn(
            "is_record", isnull("transaction_id")
        ),
        ["customer_id"],
        ["day", "is_record", "arrival_no"],
        {
            "known": max_before(
                when(col("is_record"), struct("day", "address", "card_number"))
            )
        },
        _hot_customer_condition(staged),
    )

    def has_changed(name: str) -> Column:
        return when(col("known").isNotNull(), ~col(name).eqNullSafe(col("known")[name]))

    return matched.filter(~col("is_record")).select(
        "transaction_id",
        "customer_id",
        col("day").alias("sale_date"),
        col("known.day").alias("known_on"),
        col("known.address").alias("known_address"),
        has_changed("address").alias("address_changed"),
        has_changed("card_number").alias("card_changed"),
    )


def _hot_customer_condition(staged: DataFrame) -> Column | None:
    return hot_key_condition(
        staged.select(col("customer.id").alias("customer_id")).dropna(), ["customer_id"]
    )
