"""Schema drift detection for landed JSON. Lines that aren't JSON objects are skipped."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    inline,
    lit,
    lower,
    map_entries,
    map_filter,
    posexplode,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from tillhouse.functions.json_values import (
    allow_duplicate_keys,
    json_type,
    parse_json_objects,
    lowercase_keys,
    get_field,
    quote_numbers,
)
from tillhouse.schemas import CUSTOMER, DOCUMENT, ITEM
from tillhouse.sources.documents import is_canonical_document, decode_line
from tillhouse.storage.scratch import materialize

EXPECTED_TYPES = {
    f"{prefix}{field.name}": field.dataType
    for prefix, schema in (("", DOCUMENT), ("customer.", CUSTOMER), ("items.", ITEM))
    for field in schema
}

_JSON_TYPE_NAMES = {StringType: "string", StructType: "object", ArrayType: "array"}
_OBJECT_SCHEMA = "map<string,variant>"


def schema_drift_report(lines: DataFrame) -> DataFrame:
    """Report the document count and first and last file per path and JSON type, down to customer and item fields."""
    text = col("text")
    # A canonical document with no nulls or empty arrays has exactly the expected fields, so parsing can be skipped.
    matches_schema = (
        is_canonical_document(text) & ~text.contains("null") & ~text.contains("[]")
    )
    expected_fields = (
        _field_struct(lit(path), lit(_JSON_TYPE_NAMES.get(type(data_type), "number")))
        for path, data_type in EXPECTED_TYPES.items()
    )
    document_fields = when(matches_schema, array(array(*expected_fields))).otherwise(
        transform(parse_json_objects(text), _extract_fields)
    )
    allow_duplicate_keys(lines.sparkSession)
    fields = lines.withColumn("text", decode_line(col("line"))).select(
        "file_name", inline(flatten(document_fields))
    )
    return (
        fields.groupBy("path", "kind", "file_name")
        .count()
        .groupBy("path", "kind")
        .agg(
            F.sum("count").alias("documents"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .withColumn("expected", col("path").isin(*EXPECTED_TYPES))
    )


def customer_extra_fields(lines: DataFrame) -> DataFrame:
    """Flatten customer fields that aren't in the schema into one row per leaf, with its dotted `path`, at any depth.

    VARIANT normalizes numbers (1.50 becomes 1.5), so each value is paired with a copy (`twin`) parsed with
    all numbers quoted: the value gives the `kind`, and the copy preserves the original text. Only documents
    with extra fields are parsed twice, and each nesting level takes one pass with no shuffle.
    """
    location_columns = ("file_name", "line_no", "place")
    text = col("text")
    quoted_documents = parse_json_objects(quote_numbers(text))
    extra_fields = when(
        ~is_canonical_document(text),
        transform(parse_json_objects(text), _unknown_customer_fields),
    )
    has_extra_fields = exists("values", lambda values: size(values) > 0)
    allow_duplicate_keys(lines.sparkSession)
    parsed = lines.withColumn("text", decode_line(col("line"))).withColumn(
        "values", extra_fields
    )
    parsed = parsed.withColumn(
        "twins",
        when(has_extra_fields, transform(quoted_documents, _unknown_customer_fields)),
    )
    exploded = parsed.select(
        "*", posexplode(arrays_zip("values", "twins")).alias("index", "object")
    )
    objects = exploded.selectExpr(
        "file_name", "line_no", "index + 1 AS place", "'' AS prefix", "object.*"
    )
    leaves_by_level = []
    while True:
        nodes = materialize(
            objects.select("*", explode("values").alias("key", "value")).select(
                *location_columns,
                concat("prefix", "key").alias("path"),
                json_type(col("value")).alias("kind"),
                "value",
                col("twins")[col("key")].alias("twin"),
            )
        )
        raw_value = when(col("kind") != "array", col("twin").cast("string"))
        leaves_by_level.append(
            nodes.filter("kind <> 'object'").select(
                *location_columns, "path", "kind", raw_value.alias("value")
            )
        )
        objects = nodes.filter("kind = 'object'").select(
            *location_columns,
            concat("path", lit(".")).alias("prefix"),
            col("value").try_cast(_OBJECT_SCHEMA).alias("values"),
            col("twin").try_cast(_OBJECT_SCHEMA).alias("twins"),
        )
        if objects.isEmpty():
            return reduce(DataFrame.union, leaves_by_level)


def _field_struct(path: Column, type_name: Column) -> Column:
    return struct(path.alias("path"), type_name.alias("kind"))


def _extract_fields(document: Column) -> Column:
    """Return the document's distinct (path, JSON type) pairs."""

    def list_fields(json_object: Column, prefix: str) -> Column:
        def to_field_struct(entry: Column) -> Column:
            path = concat(lit(prefix), entry["key"]) if prefix else lower(entry["key"])
            return _field_struct(path, json_type(entry["value"]))

        return coalesce(transform(map_entries(json_object), to_field_struct), array())

    customer, items = (
        get_field(document, lowercase_keys(document), name)
        for name in ("customer", "items")
    )
    item_fields = transform(
        try_variant_get(items, "$", f"array<{_OBJECT_SCHEMA}>"),
        lambda item: list_fields(item, "items."),
    )
    customer_fields = list_fields(
        try_variant_get(customer, "$", _OBJECT_SCHEMA), "customer."
    )
    return array_distinct(
        concat(
            list_fields(document, ""),
            customer_fields,
            coalesce(flatten(item_fields), array()),
        )
    )


def _unknown_customer_fields(document: Column) -> Column:
    customer = try_variant_get(
        get_field(document, lowercase_keys(document), "customer"), "$", _OBJECT_SCHEMA
    )
    return map_filter(customer, lambda key, _: ~key.isin(CUSTOMER.names))
