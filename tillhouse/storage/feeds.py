"""Directories of line-delimited JSON that consumers can read directly, without this library.

Spark writes to a sibling staging directory, and the output is moved into place only once complete. Replaced
data is archived next to the staging directory and is never deleted:

    <location>/[<column>=<value>/]part-*
    <location>.work/draft-<random>/
    <location>.work/retired-<random>/

A move is a metadata-only rename on HDFS and other hierarchical file systems; object stores copy the data.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.session import limit_listing_parallelism
from tillhouse.storage.files import ManagedFolder, SharedPath
from tillhouse.storage.tables import empty_dataframe

_OPTIONS = {"ignoreNullFields": "false", "lineSep": "\n", "mode": "FAILFAST"}


class Feed:
    """The JSON documents published at a location. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.path = SharedPath(spark, location)
        self._work = SharedPath(spark, f"{self.path}.work")

    def read(self, schema: StructType) -> DataFrame:
        if not self.path.exists():
            return empty_dataframe(self.spark, schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                str(self.path), "json", schema, **_OPTIONS
            ).select(*schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire feed with `df`."""
        staging_dir = self._draft(df, None)
        self._swap(staging_dir / "rows", self.path)
        staging_dir.remove()

    def publish_batches(
        self, df: DataFrame, batch_column: str, *, replace: bool
    ) -> None:
        """Publish one partition per `batch_column` value, overwriting or appending to only those partitions."""
        staging_dir = self._draft(df, batch_column)
        staged_path = staging_dir / "rows"
        if not self.path.exists():
            staged_path.move_to(self.path)
        for partition in staged_path.children(f"{batch_column}="):
            if replace:
                self._swap(staged_path / partition, self.path / partition)
            else:
                for part_file in (staged_path / partition).children("part-"):
                    (staged_path / partition / part_file).move_to(
                        self.path / partition / part_file
                    )
        staging_dir.remove()

    def _draft(self, df: DataFrame, batch_column: str | None) -> ManagedFolder:
        staging_dir = ManagedFolder(self.spark, str(self._work), "draft")
        df.write.options(**_OPTIONS).save(
            str(staging_dir / "rows"), "json", partitionBy=batch_column
        )
        return staging_dir

    def _swap(self, staged_path: SharedPath, target_path: SharedPath) -> None:
        if not target_path.exists():
            staged_path.move_to(target_path)
            return
        if not all(
            name.startswith(("part-", "commit=", "_", "."))
            for name in target_path.children()
        ):
            raise ValueError(
                f"{target_path} holds something other than a feed; choose another location"
            )
        archive_path = self._work / f"retired-{uuid4().hex}" / target_path.name
        target_path.move_to(archive_path)
        try:
            staged_path.move_to(target_path)
        except Exception:
            archive_path.move_to(target_path)
            raise
