"""Customer data quality checks: conflicting records, values corrupted by cleaning, and identity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    pmod,
    posexplode,
    regexp_substr,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions import contact_sql
from tillhouse.functions.addresses import house_number, postal_code
from tillhouse.functions.cards import normalize_card_number
from tillhouse.functions.flags import active_flag_names, has_multiple_values
from tillhouse.models.customers import (
    DIM_COLUMNS,
    cleaned_customer_sql,
    latest_customers,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.similarity import find_similar_texts
from tillhouse.operators.skew import lookup_join, salted_join
from tillhouse.schemas import CUSTOMER_ATTRIBUTES
from tillhouse.session import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

_CUSTOMERS_PER_TILE = 128


def dimension_conflicts(dimension: DataFrame) -> DataFrame:
    """Return duplicate customer ids, which would fan out a fact table join, and their conflicting columns."""
    versions = (
        dimension.filter(col("customer_id").isNotNull()).groupBy(*DIM_COLUMNS).count()
    )
    customer_stats = versions.groupBy("customer_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        active_flag_names(
            **{name: has_multiple_values(col(name)) for name in DIM_COLUMNS[1:]}
        ).alias("differing"),
    )
    return customer_stats.filter(col("row_count") > 1)


def contact_quality(staged: DataFrame) -> DataFrame:
    """Return a row for each `issue` the dimension's cleaning rules would cause in a customer's latest name or phone."""
    first_name = expr(contact_sql.first_name("name"))
    last_name = expr(contact_sql.last_name("name"))
    digits = expr(contact_sql.digits_before_extension("phone"))
    extension = expr(contact_sql.extract_extension("phone"))
    name_issues = active_flag_names(
        name_missing=col("name").isNull(),
        name_gap=(first_name == "") | (last_name == ""),
        name_cut=col("name").rlike("^[^ ]*+ [^ ]*+ ++[^ ]"),
    )
    phone_issues = active_flag_names(
        phone_missing=col("phone").isNull(),
        phone_short=length(digits) < 10,
        phone_long=length(digits) > when(digits.startswith("1"), 11).otherwise(10),
        extension_lost=length(extension) == 1,
        extension_text=(length(extension) > 1) & extension.rlike("[^0-9]"),
    )

    def with_value(issues: Column, field: str) -> Column:
        return transform(
            issues,
            lambda issue: struct(issue.alias("issue"), col(field).alias("value")),
        )

    all_issues = concat(
        with_value(name_issues, "name"), with_value(phone_issues, "phone")
    )
    return latest_customers(staged, "name", "phone").select(
        "customer_id", inline(all_issues)
    )


def similar_customers(staged: DataFrame) -> DataFrame:
    """Return customer pairs with the same house number and postal code whose names are within edit distance 2.

    Distances are computed between distinct names to avoid repeated comparisons. Customers sharing a name are
    then hashed into tiles of bounded size, and tile pairs are repartitioned across tasks.
    """
    address = col("address")
    customers = latest_customers(staged, "name", "address").select(
        concat(postal_code(address), house_number(address)).alias("block"),
        lower(nullif("name", lit(""))).alias("text"),
        struct("customer_id", "name").alias("person"),
    )
    customers = materialize(customers).dropna()
    name_counts = materialize(customers.groupBy("block", "text").count())
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS distance"
    )
    pairs = find_similar_texts(name_counts).unionByName(exact_matches)

    tile = pmod(xxhash64("person"), ceil(col("count") / _CUSTOMERS_PER_TILE)).alias(
        "tile"
    )
    customers_with_counts = salted_join(
        customers, name_counts, ["block", "text"], "inner"
    )
    tiles = materialize(
        customers_with_counts.groupBy("block", "text", tile).agg(collect_list("person"))
    )
    for side in ("a", "b"):
        aliased_tiles = tiles.toDF(
            "block", f"text_{side}", f"tile_{side}", f"people_{side}"
        )
        pairs = salted_join(aliased_tiles, pairs, ["block", f"text_{side}"], "inner")
    pairs = pairs.filter("distance > 0 OR tile_a <= tile_b").repartition(
        get_shuffle_partitions(staged.sparkSession)
    )
    is_same_tile = (col("distance") == 0) & (col("tile_a") == col("tile_b"))
    matches = F.slice(
        "people_b", when(is_same_tile, col("place") + 2).otherwise(1), size("people_b")
    )
    pairs = pairs.select(
        "distance",
        "tile_a",
        "tile_b",
        "people_b",
        posexplode("people_a").alias("place", "a"),
    )
    customer_a = least("a", "b")
    customer_b = greatest("a", "b")
    return pairs.withColumn("b", explode(matches)).select(
        customer_a["customer_id"].alias("customer_a"),
        customer_b["customer_id"].alias("customer_b"),
        customer_a["name"].alias("name_a"),
        customer_b["name"].alias("name_b"),
        "distance",
    )


def identity_clusters(staged: DataFrame) -> DataFrame:
    """Cluster customer ids into connected components linked by shared full card or phone numbers.

    Customers sharing a number are linked to their minimum id rather than pairwise, so the edge count
    stays linear even for widely shared numbers.
    """
    card = normalize_card_number(col("customer.card_number"))
    phone = expr(contact_sql.digits_before_extension("customer.phone"))
    # Card numbers have at least 12 digits and phone numbers exactly 10, so they can share a column without collisions.
    identifiers = array(
        regexp_substr(card, lit(r"^[0-9]{12,}\z")),
        regexp_substr(phone, lit(r"[0-9]{10}\z")),
    )
    exploded = staged.select(
        col("customer.id").alias("customer_id"), explode(identifiers).alias("number")
    )
    customer_identifiers = materialize(
        exploded.filter(col("customer_id").isNotNull()).distinct()
    )

    valid_identifiers = customer_identifiers.dropna().toDF("a", "number")
    shared_identifiers = (
        valid_identifiers.groupBy("number")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    components = connected_components(
        lookup_join(valid_identifiers, shared_identifiers, ["number"], "inner")
    )
    customers = customer_identifiers.select("customer_id").distinct()
    return customers.join(components, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def merged_customers(staged: DataFrame) -> DataFrame:
    """Return one cleaned record per identity cluster, keyed by its minimum id, with the id count in `customer_ids`.

    Each attribute takes the latest non-empty value in the cluster, so a later blank never overwrites a value.
    """

    def get_latest_non_empty(name: str) -> Column:
        attribute = col(f"customer.{name}")
        return F.max(
            when(attribute != "", struct("arrival_no", attribute.alias("value")))
        ).alias(name)

    latest_per_id = staged.groupBy(col("customer.id").alias("customer_id")).agg(
        *map(get_latest_non_empty, CUSTOMER_ATTRIBUTES)
    )
    merged = (
        latest_per_id.join(identity_clusters(staged), "customer_id")
        .groupBy(col("cluster_id").alias("id"))
        .agg(
            count("*").alias("customer_ids"),
            *(F.max(name)["value"].alias(name) for name in CUSTOMER_ATTRIBUTES),
        )
    )
    customers = merged.withColumn("customer", struct("id", *CUSTOMER_ATTRIBUTES))
    return customers.selectExpr(*cleaned_customer_sql(), "customer_ids")
