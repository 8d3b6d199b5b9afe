"""Key and referential integrity checks for the star schema, since append-only loads don't enforce constraints.

Each check returns counts of checked and failing rows. Rows are aggregated by key before any comparison
or join, so a hot key is reduced to a single row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull

from tillhouse.functions.dates import real_day


def holds(df: DataFrame, condition: Column) -> DataFrame:
    """Check that every row satisfies `condition`; null counts as a failure."""
    return _summarize_check(df.withColumn("count", lit(1)), ~condition.eqNullSafe(True))


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Check that the non-null values of `key` are unique."""
    return _summarize_check(_key_counts(df, key), col("count") > 1)


def check_foreign_key(df: DataFrame, key: str, parent: DataFrame) -> DataFrame:
    """Check that each non-null key matches exactly one parent row, so a join neither drops nor duplicates rows."""
    parent_counts = _key_counts(parent, key).withColumnRenamed("count", "parents")
    return _summarize_check(
        _key_counts(df, key).join(parent_counts, key, "left"),
        zeroifnull("parents") != 1,
    )


def check_star_schema(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return `checked_rows` and `failing_rows` for each `model` and `rule`. Inputs should be materialized."""
    checks = {
        "transactions_fact": {
            "line_key_present": holds(fact, isnotnull("transaction_item_id")),
            "line_key_unique": check_unique(fact, "transaction_item_id"),
            "date_real": holds(fact, real_day(col("transaction_date")).isNotNull()),
            "one_customer": check_foreign_key(fact, "customer_id", customers),
            "one_product": check_foreign_key(fact, "product_id", products),
        },
        "customers_dim": {
            "id_present": holds(customers, isnotnull("customer_id")),
            "id_unique": check_unique(customers, "customer_id"),
            "phone_well_formed": holds(
                customers, col("phone").rlike(r"^[0-9]{3}-[0-9]{3}-[0-9]{4}\z")
            ),
        },
        "product_dim": {"price_positive": holds(products, col("price_inr") > 0)},
    }
    labeled_results = (
        result.select(lit(model).alias("model"), lit(rule).alias("rule"), "*")
        for model, rules in checks.items()
        for rule, result in rules.items()
    )
    return reduce(DataFrame.union, labeled_results)


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    return df.filter(col(key).isNotNull()).groupBy(key).count()


def _summarize_check(counts: DataFrame, failure_condition: Column) -> DataFrame:
    return counts.agg(
        zeroifnull(F.sum("count")).alias("checked_rows"),
        zeroifnull(F.sum(when(failure_condition, col("count")))).alias("failing_rows"),
    )
