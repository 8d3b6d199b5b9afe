"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local, get_shuffle_partitions
from tillhouse.storage.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return str(_new_folder(spark))


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so that they are computed only once.

    This truncates the lineage and, unlike a checkpoint, allows downstream column pruning and gives the
    planner accurate size statistics. Pass `read_with` to read the result in a different session.
    """
    spark = read_with or rows.sparkSession
    folder = _new_folder(spark)
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    rows.write.mode("append").parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data materialized inside the block on exit.

    To keep a result, write it to a table or pass it to the yielded function, which materializes it
    in the enclosing scope.
    """
    outer_context = copy_context()
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield `rows` as a bucketed scratch table, dropped on exit, that can be grouped by `key` without a shuffle."""
    spark = rows.sparkSession
    table_name = f"tillhouse_{uuid4().hex}"
    folder = _new_folder(spark)
    try:
        # Match the bucket count to the shuffle partitions so that rows grouped by the key produce one file per bucket.
        rows.write.bucketBy(get_shuffle_partitions(spark), key).saveAsTable(
            table_name, "parquet", path=str(folder)
        )
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        folder.remove()


def _new_folder(spark: SparkSession) -> TemporaryFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TemporaryFolder(spark, checkpoint_dir, "tillhouse")
