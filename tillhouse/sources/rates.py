"""Parse the exchange rate service's daily JSON responses, which quote each currency in units per euro."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    map_filter,
    try_element_at,
    try_variant_get,
    when,
)

from tillhouse.functions.dates import date_key
from tillhouse.functions.json_values import (
    allow_duplicate_keys,
    parse_json_objects,
    starts_with_bracket,
    quote_numbers,
)
from tillhouse.functions.numbers import rounded_quotient
from tillhouse.schemas import RATE
from tillhouse.storage.scratch import materialize

_NUMBER = r"^ *[+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_euro_quotes(documents_df: DataFrame) -> DataFrame:
    """Return a `quotes` map of currency to raw rate string for each `rate_date`, keeping only positive rates.

    For an unusable response, `problem` is 'status' (non-200 status) or 'body' (invalid body).
    """
    body = when(
        (col("status") == 200) & starts_with_bracket(col("body"), "{"), col("body")
    )
    allow_duplicate_keys(documents_df.sparkSession)
    parsed_df = documents_df.select(
        "rate_date",
        "status",
        get(parse_json_objects(quote_numbers(body)), 0).alias("answer"),
    )
    raw_quotes = try_variant_get(
        try_element_at("answer", lit("eur")), "$", "map<string,string>"
    )
    return parsed_df.select(
        "rate_date",
        map_filter(raw_quotes, lambda _, text: _is_positive(text)).alias("quotes"),
        when(col("status") != 200, "status")
        .when(col("answer").isNull(), "body")
        .alias("problem"),
    )


def compute_cross_rates(documents_df: DataFrame) -> DataFrame:
    """Compute the daily INR-to-CAD cross rate via EUR. If a day has no rate, `problem` gives the reason."""
    eur_cad, eur_inr = (
        try_element_at("quotes", lit(currency)) for currency in ("cad", "inr")
    )
    rate = col("rate")
    rates_df = parse_euro_quotes(documents_df).withColumn(
        "rate", rounded_quotient(eur_cad, eur_inr, RATE.scale).try_cast(RATE)
    )
    return rates_df.select(
        "rate_date",
        date_key(col("rate_date")).alias("date_key"),
        eur_cad.try_cast("double").alias("eur_cad"),
        eur_inr.try_cast("double").alias("eur_inr"),
        rate.alias("inr_to_cad"),
        coalesce("problem", when(rate.isNull(), "rate")).alias("problem"),
    )


def materialize_daily_rates(documents_df: DataFrame) -> DataFrame:
    """Return `rate_date` and `rate` for days with a rate, materialized so that joins don't re-parse the JSON."""
    return materialize(
        compute_cross_rates(documents_df).select(
            "rate_date", col("inr_to_cad").alias("rate")
        )
    ).dropna()


def _is_positive(text: Column) -> Column:
    value = text.try_cast("double")
    return text.rlike(_NUMBER) & (value > 0) & (value < float("inf"))
