"""Parse JSON lines into typed transaction documents, recording a parse outcome for each line."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    from_json,
    get,
    is_valid_utf8,
    is_variant_null,
    lit,
    ltrim,
    make_valid_utf8,
    map_keys,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import StructField

from tillhouse.functions.baskets import basket_amount
from tillhouse.functions.json_values import (
    STRICT_JSON_OPTIONS,
    allow_duplicate_keys,
    bind,
    cast_variant,
    extract_lossless_fields,
    is_valid_json,
    json_type,
    parse_json_objects,
    lowercase_keys,
    get_field,
    canonical_json_pattern,
    quote_numbers,
)
from tillhouse.schemas import DOCUMENT, MONEY

PARSE_ERROR_TYPES = ("syntax", "shape", "type")

# Columns that a semi-structured load stores as VARIANT, mapped to their required JSON type.
_RAW_JSON_COLUMNS = {"items": "array", "customer": "object"}


def decode_line(line: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(line.cast("string"))


def is_canonical_document(text: Column) -> Column:
    """Check whether the text is a single document in the feed's exact format, which is the common case."""
    return text.rlike(rf"^{canonical_json_pattern(DOCUMENT)}\r?\z")


def is_malformed() -> Column:
    return col("outcome").isin(*PARSE_ERROR_TYPES)


def parse_lines(lines_df: DataFrame, *, keep_whole: bool = False) -> DataFrame:
    """Parse each binary `line` independently, adding `outcome`, `documents` and `repaired` columns.

    The outcome is the first that applies:

    - blank: only spaces, tabs or carriage returns
    - syntax: not exactly one standard JSON value
    - shape: neither an object nor an array of objects, or has a duplicate top-level key
    - type: a value can't be cast to its column's type
    - loaded

    Top-level keys are case-insensitive and nested keys are case-sensitive. `documents` is empty unless the line is
    loaded, `repaired` flags invalid UTF-8, and `line` is retained only if it is malformed.

    With `keep_whole`, items and customer are VARIANT values whose contents are neither validated nor dropped. If
    VARIANT can't represent one of the line's numbers exactly, `exact_json` also holds both as JSON strings.
    """
    text = col("_text")
    is_canonical = col("_is_plain")
    parsed = col("_parsed")
    outcome = (
        when(is_canonical, "loaded")
        .when(ltrim(text, lit(" \t\r")) == "", "blank")
        .when(parsed.isNull(), when(is_valid_json(text), "shape").otherwise("syntax"))
        .when(array_contains(parsed["repeats_key"], True), "shape")
        .when(array_contains(parsed["fits"], False), "type")
        .otherwise("loaded")
    )
    validated_docs = when(col("outcome") == "loaded", parsed["document"]).otherwise(
        array()
    )
    as_written = parse_json_objects(quote_numbers(text))
    if keep_whole:
        use_fast_path = lit(False)
        documents = _with_exact_json(validated_docs, text)
        parse_results = zip_with(as_written, parse_json_objects(text), _parse_document)
    else:
        # Use FAILFAST so that a canonical document rejected by the parser fails the load instead of staging nulls.
        fast_path_docs = array(
            from_json(text, DOCUMENT, STRICT_JSON_OPTIONS | {"mode": "FAILFAST"})
        )
        use_fast_path = is_canonical_document(text)
        documents = when(is_canonical, fast_path_docs).otherwise(validated_docs)
        parse_results = transform(
            as_written, lambda json_object: _parse_document(json_object, None)
        )
    allow_duplicate_keys(lines_df.sparkSession)
    return (
        lines_df.withColumn("_text", decode_line(col("line")))
        .withColumn("_is_plain", use_fast_path)
        .withColumn("_parsed", when(~is_canonical, parse_results))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "documents": documents,
                "repaired": ~is_valid_utf8(col("line").cast("string")),
                "line": when(is_malformed(), col("line")),
            }
        )
        .drop("_text", "_is_plain", "_parsed")
    )


def explode_documents(parsed_df: DataFrame) -> DataFrame:
    """Return one row per loaded document, with `file_name`, `line_no` and `place`, its 1-based position in the line."""
    offset = (
        zeroifnull("documents_before")
        if "documents_before" in parsed_df.columns
        else lit(0)
    ).alias("before")
    exploded_df = parsed_df.select(
        "file_name",
        "line_no",
        offset,
        posexplode("documents").alias("index", "document"),
    )
    position = (col("before") + col("index") + 1).cast("int")
    return exploded_df.select(
        "file_name", "line_no", position.alias("place"), "document.*"
    )


def summarize_documents(staged_df: DataFrame) -> DataFrame:
    """Replace each staged document's nested columns with the customer id and name, item count and total amount."""
    return staged_df.select(
        *staged_df.drop("items", "customer").columns,
        col("customer.id").alias("customer_id"),
        "customer.name",
        array_size("items").alias("item_count"),
        basket_amount(col("items")).cast(MONEY).alias("amount"),
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with the failure reason and their original bytes."""
    return parsed_df.filter(is_malformed()).select(
        "file_name", "line_no", col("outcome").alias("reason"), "line"
    )


def select_raw_documents(staged_df: DataFrame) -> DataFrame:
    """Serialize VARIANT columns to JSON, adding the customer keys, item count and undeclared `loyalty.tier` field."""
    tier = try_variant_get("customer", "$.loyalty.tier", "variant")
    return staged_df.select(
        *staged_df.drop(*_RAW_JSON_COLUMNS, "exact_json").columns,
        *(
            coalesce(f"exact_json.{name}", to_json(name)).alias(f"{name}_json")
            for name in ("customer", "items")
        ),
        sort_array(map_keys(col("customer").cast("map<string,variant>"))).alias(
            "customer_keys"
        ),
        array_size(col("items").cast("array<variant>")).alias("item_count"),
        when(json_type(tier) == "string", tier.cast("string")).alias("loyalty_tier"),
    )


def _with_exact_json(documents: Column, text: Column) -> Column:
    return bind(
        extract_lossless_fields(text, _RAW_JSON_COLUMNS),
        lambda exact_json: transform(
            documents, lambda doc, i: doc.withField("exact_json", get(exact_json, i))
        ),
    )


def _parse_document(as_written: Column, as_delivered: Column | None) -> Column:
    """Cast `as_written`, a JSON object with quoted numbers, to the document schema.

    If the original object is passed as `as_delivered`, the VARIANT columns are taken from it without casting.
    """

    def parse_field(keys: Column, field: StructField) -> Column:
        if as_delivered is None or field.name not in _RAW_JSON_COLUMNS:
            return cast_variant(get_field(as_written, keys, field.name), field.dataType)
        value = get_field(as_delivered, keys, field.name)
        is_null = value.isNull() | is_variant_null(value)
        is_valid_type = is_null | (json_type(value) == _RAW_JSON_COLUMNS[field.name])
        return struct(when(~is_null, value).alias("value"), is_valid_type.alias("fits"))

    def build_result(keys: Column) -> Column:
        return bind(
            struct(*(parse_field(keys, field).alias(field.name) for field in DOCUMENT)),
            lambda parsed_fields: struct(
                (array_size(array_distinct(keys)) < array_size(keys)).alias(
                    "repeats_key"
                ),
                reduce(
                    operator.and_,
                    (parsed_fields[name]["fits"] for name in DOCUMENT.names),
                ).alias("fits"),
                struct(
                    *(
                        parsed_fields[name]["value"].alias(name)
                        for name in DOCUMENT.names
                    )
                ).alias("document"),
            ),
        )

    return bind(lowercase_keys(as_written), build_result)
