"""Strict parsing of JSON into VARIANT values, and casting of those values to a target schema.

Spark's JSON readers are too permissive for a load that must reject malformed input: they accept single
quotes, ignore content after the first value, and coerce objects to strings. These expressions don't.
"""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    concat,
    create_map,
    forall,
    format_string,
    from_json,
    get,
    is_variant_null,
    lit,
    lower,
    ltrim,
    map_contains_key,
    map_keys,
    map_values,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.numbers import is_integer

# The parser's default string and number length limits would reject valid input.
_UNLIMITED = str(2**31 - 1)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": _UNLIMITED,
    "maxNumLen": _UNLIMITED,
}

# Appended after the input in a wrapper array: the parser reaches it only if there is no trailing content.
_END_SENTINEL = "end of text 6f1c2e"
# Prefix that distinguishes a quoted number from an ordinary string.
_NUMBER_SENTINEL = "number 6f1c2e "

# A JSON string (RFC 8259). Possessive quantifiers keep the regex engine from recursing on long input.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Captures the text before the next well-formed number in a value position, then the number itself.
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})(?=[ \t\r\n]*+[,\]}}])'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in nested objects, as JSON does, keeping the last value.

    Tasks read this config at execution time, so it is left enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def quote_numbers(text: Column, prefix: str = "") -> Column:
    """Quote JSON numbers so that VARIANT preserves them verbatim. Malformed JSON remains malformed."""
    return regexp_replace(text, _NEXT_NUMBER, f'$1"{prefix}$2"')


def extract_lossless_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Extract the named fields of each object from `parse_json_objects` as JSON strings, preserving numbers verbatim.

    Return null unless VARIANT would round a number to a double, i.e. one with an exponent or more than 38 digits.
    """

    def serialize_fields(obj: Column) -> Column:
        quoted = {
            name: to_json(get_field(obj, lowercase_keys(obj), name))
            for name in field_names
        }
        unquoted = {
            name: regexp_replace(value, f'"{_NUMBER_SENTINEL}([^"]*)"', "$1")
            for name, value in quoted.items()
        }
        return struct(
            *(
                when(value != "null", value).alias(name)
                for name, value in unquoted.items()
            )
        )

    def extract_if_lossy(quoted_json: Column) -> Column:
        is_lossy = quoted_json.rlike(f'"{_NUMBER_SENTINEL}([^"]*[eE]|[^"]{{39}})')
        return when(
            is_lossy, transform(parse_json_objects(quoted_json), serialize_fields)
        )

    return bind(quote_numbers(text, _NUMBER_SENTINEL), extract_if_lossy)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it multiple times."""
    return transform(array(value), lambda x: func(x))[0]


def starts_with_bracket(text: Column, bracket: str) -> Column:
    return ltrim(text, lit(" \t\r\n")).startswith(bracket)


def canonical_json_pattern(data_type: DataType) -> str:
    """Build a regex for canonical JSON: all fields in schema order, each with its declared type or null.

    Spark's built-in reader is safe for matching input, and is more than twice as fast as the strict path.
    """
    if isinstance(data_type, StructType):
        fields = ", ?".join(
            f'"{field.name}": ?(?:{canonical_json_pattern(field.dataType)}|null)'
            for field in data_type
        )
        return rf"\{{{fields}\}}"
    if isinstance(data_type, ArrayType):
        element = f"(?:{canonical_json_pattern(data_type.elementType)}|null)"
        return rf"\[(?:{element}(?:, ?{element})*+)?\]"
    if isinstance(data_type, DecimalType):
        # Allow one digit fewer than the type's limit, so that rounding up can't overflow.
        return (
            _integer_pattern(data_type.precision - data_type.scale - 1)
            + r"(?:\.[0-9]{1,20})?"
        )
    return _integer_pattern(18) if isinstance(data_type, LongType) else _STRING


def is_valid_json(text: Column) -> Column:
    """Check that the text is exactly one complete, standards-compliant JSON value."""
    parsed = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return F.slice(parsed, 2, 2).eqNullSafe(array(lit(_END_SENTINEL)))


def parse_json_objects(text: Column) -> Column:
    """Parse a JSON object or an array of objects into an array of maps from key to VARIANT.

    Return null for any other input. Duplicate top-level keys are retained in each map. Nested
    duplicate keys also yield null unless `allow_duplicate_keys` has been called.
    """
    is_array = starts_with_bracket(text, "[")
    array_json = when(is_array, text).otherwise(concat(lit("["), text, lit("]")))
    wrapped_json = concat(lit("["), array_json, lit(f',[{{"{_END_SENTINEL}":0}}]]'))

    def unwrap(parsed: Column) -> Column:
        objects = get(parsed, 0)
        is_complete = (array_size(parsed) == 2) & map_contains_key(
            get(get(parsed, 1), 0), _END_SENTINEL
        )
        is_single_value = is_array | (array_size(objects) == 1)
        return when(
            is_complete
            & is_single_value
            & forall(objects, lambda obj: obj.isNotNull()),
            objects,
        )

    return bind(
        from_json(
            wrapped_json, "array<array<map<string,variant>>>", STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def lowercase_keys(obj: Column) -> Column:
    return transform(map_keys(obj), lambda key: lower(key))


def get_field(obj: Column, keys: Column, name: str) -> Column:
    """Look up the field `name`, ignoring the case of the object's keys. `keys` must be `lowercase_keys(obj)`."""
    return get(map_values(obj), array_position(keys, name).cast("int") - 1)


def json_type(value: Column) -> Column:
    """Return the JSON type of a VARIANT: 'string', 'number', 'boolean', 'null', 'array' or 'object'."""
    type_names = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "ARRA": "array",
        "OBJE": "object",
    }
    type_map = create_map(*(lit(text) for pair in type_names.items() for text in pair))
    return coalesce(
        try_element_at(type_map, schema_of_variant(value).substr(1, 4)), lit("number")
    )


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a VARIANT to `data_type`, returning a struct of the result (`value`) and whether it fully conforms (`fits`).

    Null is valid for any type, strings and numbers for string, and whole numbers for bigint. Decimals are
    rounded half-up from their original digits. Numbers may be quoted, and unknown keys are ignored.
    """
    return bind(
        try_variant_get(value, "$", _with_string_leaves(data_type).simpleString()),
        lambda text: struct(
            _cast_text(text, data_type).alias("value"),
            _conforms_to_type(value, text, data_type).alias("fits"),
        ),
    )


def _integer_pattern(max_digits: int) -> str:
    return f"-?(?:0|[1-9][0-9]{{0,{max_digits - 1}}})"


def _with_string_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return StringType()


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_text(text[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(text.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            text, lambda element: _cast_text(element, data_type.elementType)
        )
    if isinstance(data_type, LongType):
        integer_value = when(is_integer(text), text).try_cast("decimal(19,0)")
        return coalesce(text.try_cast(data_type), integer_value.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        # Cast via double for exponents of four or more digits; decimal rounding would expand the full power of ten.
        return when(
            text.rlike("[eE][+-]?[0-9]{4}"), text.try_cast("double").try_cast(data_type)
        ).otherwise(text.try_cast(data_type))
    return text.try_cast(data_type)


def _conforms_to_type(value: Column, text: Column, data_type: DataType) -> Column:
    """Validate the string form against `data_type`, falling back to the slower VARIANT only when it is ambiguous."""
    if isinstance(data_type, StringType):
        is_ambiguous = (
            text.startswith("{") | text.startswith("[") | text.isin("true", "false")
        )
        return text.isNull() | ~is_ambiguous | (schema_of_variant(value) == "STRING")
    if isinstance(data_type, NumericType):
        return text.isNull() | _cast_text(text, data_type).isNotNull()

    def child_conforms(path: Column, child: Column, child_type: DataType) -> Column:
        return _conforms_to_type(
            try_variant_get(value, path, "variant"), child, child_type
        )

    if isinstance(data_type, StructType):
        field_checks = (
            child_conforms(lit(f"$.{field.name}"), text[field.name], field.dataType)
            for field in data_type
        )
        children_conform = reduce(operator.and_, field_checks)
    else:
        element_checks = transform(
            text,
            lambda x, i: child_conforms(
                format_string("$[%d]", i), x, data_type.elementType
            ),
        )
        children_conform = ~array_contains(element_checks, False)
    return when(text.isNotNull(), children_conform).otherwise(
        value.isNull() | is_variant_null(value)
    )
