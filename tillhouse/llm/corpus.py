"""Readers for the corpus tables, and helpers for classifier training labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32

from tillhouse.sources.inputs import input_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(input_path(data_dir, "embeddings"))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col`, aliased to `label`, from the labels table."""
    return spark.read.parquet(input_path(data_dir, "labels")).select(
        "doc_id", col(label_col).alias("label")
    )


def consistent_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate to one 0/1 `label` per `doc_id`, dropping nulls, invalid values and ids with conflicting labels."""
    parsed = labels.filter(col("doc_id").isNotNull()).select(
        "doc_id", col("label").try_cast("int").alias("label")
    )
    label_means = (
        parsed.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("share"))
    )
    return label_means.filter("share IN (0, 1)").select(
        "doc_id", col("share").cast("int").alias("label")
    )


def assign_fold(num_folds: int) -> Column:
    """Return a zero-based fold index. It is a hash of `doc_id` alone, so splits are stable across runs."""
    return crc32(col("doc_id").cast("string")) % num_folds
