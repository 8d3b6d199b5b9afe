"""The customer dimension and its phone helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse import session
from tillhouse.functions import contact_sql
from tillhouse.functions.flags import has_multiple_values
from tillhouse.models.layout import ONE_LOAD, RunLayout
from tillhouse.operators.latest import latest_per_key
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.storage.scratch import materialize

DIM_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "extension",
    "address",
    "card_number",
)

# The phone helpers are keyed by transaction id, so a transaction with a null id has no phone in the dimension.
PHONE_BY_ID = "CASE WHEN id IS NOT NULL THEN customer.phone END"
# Use many salts per task so that load stays balanced when several hash to the same partition.
_SALTS_PER_TASK = 32


def cleaned_customer_sql(phone_expr: str = "customer.phone") -> list[str]:
    """Return the SQL expressions that turn a `customer` struct into the dimension's columns."""
    return [
        "customer.id AS customer_id",
        f"{contact_sql.first_name('customer.name')} AS first_name",
        f"{contact_sql.last_name('customer.name')} AS last_name",
        "customer.email AS email",
        f"{contact_sql.format_phone(phone_expr)} AS phone",
        f"{contact_sql.phone_extension(phone_expr)} AS extension",
        "customer.address AS address",
        "customer.card_number AS card_number",
    ]


def customers_dim(staged: DataFrame, layout: RunLayout = ONE_LOAD) -> DataFrame:
    """Return the distinct customers of each run, with split names, formatted phones and extensions."""
    return staged.selectExpr(*layout.run, *cleaned_customer_sql(PHONE_BY_ID)).distinct()


def latest_customers(staged: DataFrame, *fields: str) -> DataFrame:
    """Return the latest raw `customer` struct for each non-null `customer_id`, or only the given `fields`."""
    customer_cols = [f"customer.{field}" for field in fields] or ["customer"]
    customers = staged.select(
        col("customer.id").alias("customer_id"), "arrival_no", *customer_cols
    )
    return latest_per_key(
        customers.filter(col("customer_id").isNotNull()), ["customer_id"], "arrival_no"
    ).drop("arrival_no")


def phone_variants(staged: DataFrame) -> DataFrame:
    """Return each row's raw phone, both formatted variants, the applicable variant and the extension."""
    phone_expr = "customer.phone"
    return staged.selectExpr(
        "id AS transaction_id",
        f"{phone_expr} AS raw_phone",
        f"{contact_sql.phone_with_extension(phone_expr)} AS with_extension",
        f"{contact_sql.phone_without_extension(phone_expr)} AS without_extension",
        f"{contact_sql.format_phone(phone_expr)} AS phone",
        f"{contact_sql.phone_extension(phone_expr)} AS extension",
    )


def transaction_phones(staged: DataFrame) -> DataFrame:
    """Return the distinct phones per transaction id that result from joining the formatted variants on id.

    Each row selects a variant based on its own phone, then joins to that variant of every row with the same id.
    """
    variants = phone_variants(staged.filter(col("id").isNotNull()))
    has_extension_marker = coalesce(col("raw_phone").contains("x"), lit(False))
    flag_aggs = (
        bool_or(has_extension_marker).alias("marked"),
        bool_or(~has_extension_marker).alias("plain"),
    )
    flags = variants.groupBy("transaction_id").agg(*flag_aggs)
    variant_array = array(
        struct(col("marked").alias("applies"), col("with_extension").alias("phone")),
        struct(col("plain").alias("applies"), col("without_extension").alias("phone")),
    )
    candidates = salted_join(variants, flags, ["transaction_id"], "inner").select(
        "transaction_id", inline(variant_array)
    )
    return candidates.filter("applies").drop("applies").distinct()


def customers_dim_joined(staged: DataFrame) -> DataFrame:
    """Build the customer dimension with phones and extensions joined on transaction id.

    The result equals `customers_dim` unless rows with the same id have different phones, in which case each
    of their customers is paired with every phone and extension of that id. Only those ids are joined,
    and every join input is deduplicated first, so duplicates cause no fan-out.
    """
    # A row's own phone and extension are among its id's pairings, so the direct projection needs no filter.
    return (
        staged.selectExpr(*cleaned_customer_sql(PHONE_BY_ID))
        .union(mixed_phone_pairings(staged))
        .distinct()
    )


def mixed_phone_pairings(staged: DataFrame) -> DataFrame:
    """Return every customer, phone and extension combination for each transaction id with conflicting phones.

    An id with n rows can fan out to n^3, so its customers are salted according to that output size, and its
    phones and extensions are replicated to every salt.
    """
    spark = staged.sparkSession
    num_partitions = session.get_shuffle_partitions(staged.sparkSession)
    num_tasks = least(
        F.pow(count("*"), 3) / session.get_hot_key_threshold(spark), lit(num_partitions)
    )
    ids = staged.filter(col("id").isNotNull()).groupBy("id")
    ids = ids.agg(
        has_multiple_values(col("customer.phone")).alias("mixed"),
        ceil(num_tasks * _SALTS_PER_TASK).alias("salts"),
    )
    conflicts = lookup_join(
        staged.select("id", "customer"),
        materialize(ids.filter("mixed")),
        ["id"],
        "inner",
    )
    conflicts = materialize(
        conflicts.select(struct("id", "salts").alias("id"), "customer").distinct()
    )

    cleaned = conflicts.selectExpr("id AS transaction_id", *cleaned_customer_sql())
    num_salts = col("transaction_id.salts")
    salted_customers = cleaned.drop("phone", "extension").withColumn(
        "salt", pmod(xxhash64("*"), num_salts)
    )
    # The input is small but fans out in the joins, so fix the partition count to prevent coalescing.
    paired = salted_customers.repartition(
        num_partitions, "transaction_id", "salt"
    ).distinct()
    for lookup in (
        cleaned.select("transaction_id", "extension").distinct(),
        transaction_phones(conflicts),
    ):
        replicated = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
        paired = paired.join(replicated.hint("merge"), ["transaction_id", "salt"])
    return paired.select(*DIM_COLUMNS)
