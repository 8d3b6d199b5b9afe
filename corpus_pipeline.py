"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is written as Parquet
to the shared checkpoint directory and read back to avoid recomputation. All stages except the last preserve their
input columns, regardless of column names, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from tillhouse.llm.corpus import read_documents
from tillhouse.llm.jaccard import deduplicate_by_similarity
from tillhouse.llm.mixing import mix
from tillhouse.llm.neighbourhoods import SimilarityConfig
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.pii import redact
from tillhouse.llm.queries import TOXICITY_THRESHOLD, toxicity_model
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in `sf_dir`. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per cluster. Empty texts are kept."""
    return deduplicate_by_similarity(docs, SimilarityConfig(width=5, min_percent=80))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` where the text changed. No rows are dropped."""
    redacted_df = docs.select(struct("*").alias("row"), redact("text").alias("text"))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("text") != col("row.text"), length).otherwise(col("row.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return redacted_df.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion. Repeated documents keep their `doc_id`."""
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into checksummed chunks and pack them into sequences. Null text is treated as empty."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
