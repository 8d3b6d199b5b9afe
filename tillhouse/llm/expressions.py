"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    transform,
    try_divide,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so all operators read text consistently."""
    return make_valid_utf8(coalesce(text, lit("")))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlining it in a lambda would re-evaluate it per element."""
    return transform(array(value), lambda x: body(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
