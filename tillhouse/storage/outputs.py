"""Job output tables, stored under the job's output directory or in scratch space if none is given."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.tables import Table


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch_folder(spark)


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    return Table(spark, f"{output_folder(spark, output_dir)}/{name}")


def save(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite the named table with `df` and return a DataFrame that reads it back."""
    table = output_table(df.sparkSession, output_dir, name)
    table.replace(df)
    return table.read()
