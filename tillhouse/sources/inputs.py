"""Readers for the input tables in a data directory, each a Parquet file or directory named `<name>.parquet`.

A warehouse directory also works as a data directory, providing the journal and catalog that its jobs maintain.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.storage.files import SharedPath
from tillhouse.storage.tables import Table, empty_dataframe

# Default split date for jobs that run two loads or evaluate a model on later sales.
CUTOVER = date(2025, 1, 1)

JOURNAL = "journal"
CATALOG = "catalog"
_WAREHOUSE_PATHS = {
    "staged_transactions": f"staging/{JOURNAL}",
    "product_catalog": CATALOG,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = input_path(data_dir, table_name)
    schema = INPUT_SCHEMAS[table_name]
    if table_name in _WAREHOUSE_PATHS and not SharedPath(spark, path).exists():
        warehouse_table = Table(spark, f"{data_dir}/{_WAREHOUSE_PATHS[table_name]}")
        if warehouse_table.exists():
            return warehouse_table.read().select(*schema.names)
    return spark.read.schema(schema).parquet(path)


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the journal, the full history of staged transaction documents."""
    return read_input(spark, data_dir, "staged_transactions")


def split_staged_at_cutover(
    spark: SparkSession, data_dir: str, cutover: date
) -> tuple[DataFrame, DataFrame]:
    """Split staged transactions into batches before `cutover` and batches on or after it."""
    staged_df = read_staged(spark, data_dir)
    return staged_df.filter(col("batch_date") < cutover), staged_df.filter(
        col("batch_date") >= cutover
    )


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "open_baskets")


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "product_catalog")


def read_current_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Union the input and warehouse catalogs, one of which may be absent. Warehouse rows take precedence downstream."""
    warehouse_table = Table(spark, f"{warehouse_dir}/{CATALOG}")
    if not warehouse_table.exists():
        return read_catalog(spark, data_dir)
    warehouse_df = warehouse_table.read().select(
        *INPUT_SCHEMAS["product_catalog"].names
    )
    has_input_catalog = SharedPath(
        spark, input_path(data_dir, "product_catalog")
    ).exists()
    return (
        warehouse_df.union(read_catalog(spark, data_dir))
        if has_input_catalog
        else warehouse_df
    )


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "rate_documents")


def read_existing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer dimension from previous runs, or return an empty DataFrame if it doesn't exist yet."""
    if not SharedPath(spark, input_path(data_dir, "known_customers")).exists():
        return empty_dataframe(spark, INPUT_SCHEMAS["known_customers"])
    return read_input(spark, data_dir, "known_customers")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = 64 * 1024**3,
) -> DataFrame:
    """Read the table as a file stream, so that a backlog is processed in micro-batches of bounded size."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # The file stream source rejects a single file's path, but accepts a glob that matches a file or a directory.
    return reader.parquet(input_path(data_dir, f"{{{table_name}}}"))


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
