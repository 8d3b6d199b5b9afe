"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.corpus import (
    assign_fold,
    read_documents,
    read_embeddings,
    read_labels,
)
from tillhouse.llm.jaccard import similarity_classes
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.neighbourhoods import SimilarityConfig
from tillhouse.llm.neighbours import nearest_neighbours
from tillhouse.llm.packing import SEQUENCE_TOKENS, place_pieces, shard_count
from tillhouse.llm.pii import BASE_KINDS, find_pii_spans
from tillhouse.llm.quality_classifier import score_quality
from tillhouse.llm.quality_rules import apply_quality_rules
from tillhouse.llm.tokens import tokenize_and_chunk
from tillhouse.llm.toxicity import ToxicityModel, train_toxicity

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def packing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    docs = read_documents(spark, sf_dir)
    chunks = (
        tokenize_and_chunk(docs, SEQUENCE_TOKENS)
        .withColumn("ids_crc32", crc32("token_ids"))
        .drop("token_ids")
    )
    return place_pieces(chunks, SEQUENCE_TOKENS, shard_count(docs))


def host_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it and its host pass the quality rules."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    reason_cols = (
        _comma_separated("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    )
    return apply_quality_rules(read_documents(spark, sf_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", *reason_cols
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at 90% Jaccard similarity of three-word shingles."""
    return similarity_classes(
        read_documents(spark, sf_dir), SimilarityConfig(width=3, min_percent=90)
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        _comma_separated("base_labels"),
        _comma_separated("labels"),
        "score",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return plan_mix(read_documents(spark, sf_dir))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest for the `BASE_KINDS`."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    spans_df = read_documents(spark, sf_dir).select(
        "doc_id", find_pii_spans("text").alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, holding out one of five label folds for evaluation."""
    is_holdout = assign_fold(5) == 0
    labels = read_labels(spark, sf_dir, "quality").filter(~is_holdout)
    return _select_predictions(
        score_quality(read_documents(spark, sf_dir), labels),
        is_holdout,
        QUALITY_THRESHOLD,
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    return nearest_neighbours(
        read_embeddings(spark, sf_dir), col("vec_id") % 50 == 0, k=5
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, using the `toxicity_model` trained on the same directory."""
    scores_df = read_documents(spark, sf_dir).select(
        "doc_id", toxicity_model(spark, sf_dir).score("text").alias("score")
    )
    return _select_predictions(scores_df, _is_toxicity_holdout(), TOXICITY_THRESHOLD)


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the directory's labels, holding out one of three folds for evaluation."""
    labels = read_labels(spark, sf_dir, "toxic").filter(~_is_toxicity_holdout())
    return train_toxicity(read_documents(spark, sf_dir), labels)


def _is_toxicity_holdout() -> Column:
    return assign_fold(3) == 1


def _select_predictions(
    scores_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", coalesce(is_holdout, lit(False)).alias("held_out"), "score", predicted
    )


def _comma_separated(col_name: str) -> Column:
    return concat_ws(",", col_name).alias(col_name)
