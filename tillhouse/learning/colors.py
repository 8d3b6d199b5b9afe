"""Product colour imputation from the tokens in product names and descriptions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    when,
)

from tillhouse.functions.products import NO_COLOR, color_key
from tillhouse.models.products import latest_listings
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

# Votes are weighted by token precision to this power, so one highly predictive token outweighs many weak ones.
_VOTE_EXPONENT = 6
# Vote weights are scaled to integers so their total is independent of summation order.
_VOTE_SCALE = 10**9


def impute_colors(catalog: DataFrame) -> DataFrame:
    """Return the current products with `known_color`, `predicted_color`, the final `color` and `is_filled`.

    Each token votes for its most frequent colour among all other products. Excluding the product's own
    colour from the counts can at most promote the second-ranked colour, so the top two colours per token
    give exact leave-one-out predictions. Comparing them with the known colours measures accuracy without leakage.
    """
    known_color = nullif(color_key(col("primary_color")), lit(NO_COLOR.lower()))
    products = materialize(
        latest_listings(catalog)
        .filter("product_id <> ''")
        .withColumn("known_color", known_color)
    )
    # Every product gets an empty token, whose zero-weight vote makes the most frequent colour the fallback.
    token_array = concat(
        array(lit("")), _tagged_words("product_name"), _tagged_words("description")
    )
    tokens = products.select(
        "product_id", "known_color", explode(token_array).alias("word")
    )

    def leave_one_out(column: str) -> Column:
        color = col(column)["color"]
        other_count = col(column)["count"] - color.eqNullSafe(col("known_color")).cast(
            "int"
        )
        return when(
            other_count > 0,
            struct((-other_count).alias("minus_count"), color.alias("color")),
        )

    top_color = least(leave_one_out("first"), leave_one_out("second"))
    other_uses = col("uses") - isnotnull("known_color").cast("int")
    precision = -top_color["minus_count"] / (other_uses + 1)
    weight = when(col("word") == "", 0).otherwise(
        ceil(precision**_VOTE_EXPONENT * _VOTE_SCALE)
    )
    votes = lookup_join(tokens, _word_color_counts(tokens), ["word"], "inner").filter(
        top_color.isNotNull()
    )
    predictions = (
        votes.groupBy("product_id", top_color["color"].alias("color"))
        .agg(F.sum(weight).alias("votes"))
        .groupBy("product_id")
        .agg(min_by("color", struct(-col("votes"), "color")).alias("voted"))
    )
    return products.join(predictions, "product_id", "left").select(
        *products.columns,
        coalesce("voted", "known_color").alias("predicted_color"),
        coalesce("known_color", "voted").alias("color"),
        (isnull("known_color") & isnotnull("voted")).alias("is_filled"),
    )


def _tagged_words(column: str) -> Column:
    """Return distinct tokens prefixed with their source column, since names are more predictive than descriptions."""
    tokens = regexp_extract_all(
        lower(coalesce(column, lit(""))), lit(r"[\p{L}\p{M}]+"), 0
    )
    return transform(
        array_distinct(tokens), lambda token: concat(lit(f"{column}:"), token)
    )


def _word_color_counts(tokens: DataFrame) -> DataFrame:
    """Return each token's `uses` by products with a known colour, and its `first` and `second` colours with counts."""
    counts = tokens.dropna().groupBy("word", col("known_color").alias("color")).count()
    rank_window = Window.partitionBy("word").orderBy(desc("count"), "color")
    ranked = counts.select(
        "word",
        F.sum("count").over(Window.partitionBy("word")).alias("uses"),
        struct("count", "color").alias("first"),
        lead(struct("count", "color")).over(rank_window).alias("second"),
        row_number().over(rank_window).alias("place"),
    )
    return materialize(ranked.filter("place = 1").drop("place"))
