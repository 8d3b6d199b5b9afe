"""Shared runtime for streaming jobs: storage layout, sinks and skew-tolerant deduplication."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.session import default_settings, is_local
from tillhouse.storage.changelog import ChangeLog
from tillhouse.storage.feeds import Feed
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Load, Table

_STATE_STORE = "spark.sql.streaming.stateStore"
# These jobs use no watermark, so state never expires. Store it on disk in RocksDB rather than on the heap.
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}
_SALT_BUCKETS = 1024


class StreamJob:
    """Manage a job's streaming queries, with their tables and checkpoints stored under `location`.

    Restarting a job at the same location resumes from its checkpoints. If `interval` is set (e.g. '1 minute'),
    the queries run until stopped; otherwise they process the available data and terminate.
    """

    def __init__(self, spark: SparkSession, location: str, interval: str | None = None):
        self.spark = spark
        self.location = location
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self.queries: list[StreamingQuery] = []

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.location}/{name}")

    def feed(self, name: str) -> Feed:
        return Feed(self.spark, f"{self.location}/{name}")

    def changelog(self, name: str, keys: Sequence[str]) -> ChangeLog:
        return ChangeLog(self.table(name), keys)

    def append_files(self, name: str, df: DataFrame) -> None:
        """Start a query that appends a stream to Spark's built-in exactly-once Parquet sink."""
        self._start(
            name,
            df.writeStream.format("parquet").option("path", f"{self.location}/{name}"),
        )

    def read_files(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}")

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Start a query that upserts the updates from a streaming aggregation into a changelog."""
        self.for_each_increment(
            name,
            df,
            lambda updates_df, load: self.changelog(name, keys).upsert(
                updates_df, load
            ),
        )

    def for_each_increment(
        self,
        name: str,
        df: DataFrame,
        handler: Callable[[DataFrame, Load], None],
        prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    ) -> None:
        """Start a query that calls `handler` with each micro-batch's new or updated rows and a `Load` identifying it.

        Rows are first transformed by `prepare` and materialized. This updates state exactly once, even if
        `handler` reads the rows multiple times or skips a replayed micro-batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(
                    materialize(prepare(batch_df), read_with=self.spark),
                    Load(name, batch_id),
                )

        self._start(
            name, df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while self.queries:
                self.queries = [
                    query for query in self.queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        while self.queries:
            self.queries.pop().stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.location}/checkpoints/{name}"
        ).trigger(**self._trigger)
        defaults = dict(_STATE_DEFAULTS)
        if is_local(self.spark):
            # Each shuffle partition opens its own state store, and Spark's default of 200 overloads a single machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        # A query copies the session config at startup, so the defaults only need to apply until then.
        with default_settings(self.spark, defaults):
            self.queries.append(writer.start())


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. A salted first pass reduces skew from hot keys."""
    salted_df = df.withColumn(
        "_salt", spark_partition_id() % _SALT_BUCKETS
    ).dropDuplicates([*keys, "_salt"])
    return salted_df.drop("_salt").dropDuplicates(list(keys))
