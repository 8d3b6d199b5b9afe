"""Compact the fact table's small files into larger ones, partitioned by sale month."""

import math
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    monotonically_increasing_id,
    pmod,
    trunc,
)

from tillhouse.functions.dates import real_day
from tillhouse.functions.money import total
from tillhouse.storage.tables import Table


def with_sale_month(lines_df: DataFrame) -> DataFrame:
    """Add `sale_month`, the compacted fact table's partition column. It is null for invalid dates."""
    return lines_df.withColumn(
        "sale_month", trunc(real_day(col("transaction_date")), "month")
    )


def compact_fact(fact_table: Table, target_file_bytes: int = 256 * 1024**2) -> None:
    """Rewrite the fact table partitioned by `sale_month`, with files close to the target size.

    Each month's file count is proportional to its row count, and each file is written by its own task.
    Readers see the previous version until the row count of the new files has been validated.
    """
    lines_df = with_sale_month(fact_table.read())
    # There is only one row per month, so this is safe to collect here and broadcast below.
    counts_by_month = dict(lines_df.groupBy("sale_month").count().collect())
    line_count = sum(counts_by_month.values())
    target_file_count = fact_table.size() / target_file_bytes
    files_per_month = [
        math.ceil(target_file_count * count / line_count)
        for count in counts_by_month.values()
    ]
    file_layout = pa.table(
        {
            "_month": pa.array(list(counts_by_month), pa.date32()),
            "_files": pa.array(files_per_month, pa.int32()),
            "_end": pa.array(accumulate(files_per_month), pa.int32()),
        }
    )
    # The generated id is deterministic when reading stored files, so retries assign each row to the same output file.
    joined_df = lines_df.withColumn("_serial", monotonically_increasing_id()).join(
        broadcast(fact_table.spark.createDataFrame(file_layout)),
        col("sale_month").eqNullSafe(col("_month")),
    )
    partition_id = col("_end") - 1 - pmod(F.hash("_serial"), "_files")
    repartitioned_df = joined_df.repartitionById(
        max(sum(files_per_month), 1), partition_id
    ).select(*lines_df.columns)
    fact_table.replace(
        repartitioned_df, partition_by="sale_month", expect_rows=line_count
    )


def summarize_monthly_partitions(fact_df: DataFrame) -> DataFrame:
    """Return revenue and line, transaction and batch counts for each month of the compacted fact table."""
    transactions_df = fact_df.groupBy("sale_month", "batch_date", "transaction_id").agg(
        F.count("*").alias("lines"), F.sum("item_price").alias("amount")
    )
    return transactions_df.groupBy("sale_month").agg(
        F.sum("lines").alias("line_count"),
        count_distinct("transaction_id").alias("transactions"),
        count_distinct("batch_date").alias("batches"),
        total("amount").alias("revenue"),
    )
