"""A keyed merge-on-read table whose upsert cost scales with the size of the change, not of the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank

from tillhouse.storage.tables import Load, Table

_SEQUENCE = "_sequence"


class ChangeLog:
    """A log of appended upserts. Reads return each key's rows from its latest upsert.

    After `compact_after` upserts the table is compacted to its current rows, which bounds both the number
    of files and the number of stale rows per key.
    """

    def __init__(self, table: Table, keys: Sequence[str], compact_after: int = 64):
        self._table = table
        self._keys = keys
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, load: Load) -> None:
        """Upsert `df`, replacing all rows with matching keys. Loads must share a name and have increasing sequences."""
        self._table.append(
            df.withColumn(_SEQUENCE, lit(load.sequence).cast("bigint")), load=load
        )
        if len(self._table.version.folders) > self._compact_after:
            self._table.replace(self._newest_rows())

    def read(self) -> DataFrame:
        return self._newest_rows().drop(_SEQUENCE)

    def _newest_rows(self) -> DataFrame:
        df = self._table.read()
        if len(self._table.version.folders) == 1:
            return df
        recency_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc(_SEQUENCE))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")
