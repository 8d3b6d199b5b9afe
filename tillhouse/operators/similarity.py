"""Exact similarity self-join for strings within an edit distance of two."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    substr,
    xxhash64,
)

from tillhouse import session
from tillhouse.operators.skew import lookup_join
from tillhouse.storage.scratch import materialize

MAX_EDITS = 2

# For blocks up to this size, pairwise comparison is cheaper than generating signatures.
_DIRECT_COMPARISON_LIMIT = 32
_SEGMENTS = 10


def find_similar_texts(texts_df: DataFrame) -> DataFrame:
    """Return pairs `text_a` < `text_b` in the same `block` with a Levenshtein `distance` of at most two.

    `texts_df` must have `block` and `text` columns. Large blocks are joined on signatures to generate candidate
    pairs: when the shorter text is split into segments, two edits can change at most two of them (the pigeonhole
    filter of Li, Deng, Wang and Feng, 2011). This skips pairs with no shared signature without missing any match.
    """
    texts_df = texts_df.select("block", "text").distinct()
    large_blocks_df = materialize(
        texts_df.groupBy("block")
        .count()
        .filter(col("count") > _DIRECT_COMPARISON_LIMIT)
        .select("block")
    )
    if large_blocks_df.isEmpty():
        return _compare_directly(texts_df)
    block_texts_df = lookup_join(texts_df, large_blocks_df, ["block"], "left_semi")
    block_texts_df = block_texts_df.repartition(
        session.get_shuffle_partitions(texts_df.sparkSession), "text"
    )
    shorter_df = _signatures(block_texts_df, "text_a", as_longer=False)
    longer_df = _signatures(block_texts_df, "text_b", as_longer=True)
    matches_df = _filter_by_edit_distance(
        shorter_df.join(longer_df, ["block", "signature"]).filter("text_a <> text_b")
    ).selectExpr(
        "block",
        "least(text_a, text_b) AS text_a",
        "greatest(text_a, text_b) AS text_b",
        "distance",
    )
    return _compare_directly(
        lookup_join(texts_df, large_blocks_df, ["block"], "left_anti")
    ).unionByName(matches_df.distinct())


def _compare_directly(texts_df: DataFrame) -> DataFrame:
    left_df, right_df = (
        texts_df.withColumnRenamed("text", name) for name in ("text_a", "text_b")
    )
    return _filter_by_edit_distance(
        left_df.join(right_df, "block").filter("text_a < text_b")
    )


def _filter_by_edit_distance(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.withColumn(
        "distance", levenshtein("text_a", "text_b", MAX_EDITS)
    ).filter("distance >= 0")


def _signatures(texts_df: DataFrame, text_alias: str, *, as_longer: bool) -> DataFrame:
    """Generate a signature for each pair of segments `i` and `j` by hashing the text outside them.

    The longer text of a pair has `extra` additional characters, and its substring between the two segments is
    offset by `shift`. With `as_longer`, a signature is generated for every possible `extra` and `shift`.
    """
    df = texts_df.withColumn("i", explode(sequence(lit(0), lit(_SEGMENTS - 2))))
    df = df.withColumn("j", explode(sequence(col("i") + 1, lit(_SEGMENTS - 1))))
    if as_longer:
        df = df.withColumn("extra", explode(sequence(lit(0), lit(MAX_EDITS))))
        df = df.withColumn("shift", explode(sequence(col("extra") - 1, lit(1))))
    else:
        df = df.withColumns({"extra": lit(0), "shift": lit(0)})
    i = col("i")
    j = col("j")
    length = F.length("text") - col("extra")

    def segment_start(segment: Column) -> Column:
        return (segment * length / _SEGMENTS).cast("int")

    prefix = left("text", segment_start(i))
    middle = substr(
        "text",
        segment_start(i + 1) + col("shift") + 1,
        segment_start(j) - segment_start(i + 1),
    )
    suffix = right("text", length - segment_start(j + 1))
    signature = xxhash64(length, i, j, prefix, middle, suffix)
    # Force a sort-merge join: the planner ignores row growth from explode and would otherwise broadcast the result.
    return df.select(
        "block", signature.alias("signature"), col("text").alias(text_alias)
    ).hint("merge")
