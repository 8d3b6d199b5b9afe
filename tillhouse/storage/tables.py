"""Versioned tables with atomic commits: data is written first and published afterwards.

Spark's overwrite mode deletes the old files before the new ones exist, and a retried append
duplicates its rows. Each change is therefore a regular Spark write to a new directory, followed by a
small version file, a manifest of the directories that now make up the table:

    <location>/commit=000002-<random>/[<column>=<value>/]part-*
    <location>/_versions/000002.json

Readers use the latest version file, so they never see a failed write. Nothing is ever deleted;
`obsolete_folders` lists the directories that a retention policy can remove.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.session import limit_listing_parallelism
from tillhouse.storage.files import ManagedFolder, SharedPath

PartitionValue = date | int | bool | None

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Load:
    """An idempotency key for detecting retried writes. Identifies a run, or a stream and its micro-batch.

    `reached` is the optional high-water mark: the journal position up to which the table is complete after this write.
    """

    name: str
    sequence: int = 0
    reached: int | None = None

    @classmethod
    def of_run(cls, run_id: str | None, sequence: int = 0) -> "Load":
        """Create the load for a run. Without a `run_id` it gets a unique name and is never treated as a retry."""
        return cls(run_id or uuid4().hex, sequence)


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. `loads` maps each load name to its latest sequence number and commit."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, tuple[int, str]] = field(default_factory=dict)
    reached: int | None = None


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(0)
        .select(
            *(lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


class Table:
    """A versioned Parquet table at a storage location.

    An instance sees the version that was latest when it was opened, plus its own writes.
    Only one writer is supported at a time: a write fails if another instance has committed in the meantime.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = SharedPath(spark, location)
        self.location = str(self._root)
        self.version = self._newest_version()

    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.location}")
        return StructType.fromJson(self.version.schema)

    def read(self, partitions: Iterable[PartitionValue] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later writes don't affect the result."""
        folders = (
            self.version.folders if partitions is None else self._folders_of(partitions)
        )
        return self._scan(folders, self.schema, self.version.partition_by)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def has_applied(self, load: Load) -> bool:
        """Return whether this load, or a later one with the same name, has ever been committed."""
        return (
            load.name in self.version.loads
            and self.version.loads[load.name][0] >= load.sequence
        )

    def holds(self, load: Load) -> bool:
        """Return whether the table still contains files written by this load."""
        return bool(self._folders_from(load))

    def read_load(self, load: Load) -> DataFrame:
        """Read the rows written by this load without scanning the rest of the table."""
        return self._scan(
            self._folders_from(load), self.schema, self.version.partition_by
        )

    def append(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        load: Load | None = None,
        may_add: Sequence[str] = (),
    ) -> None:
        """Append `df` by column name, creating the table if needed. A no-op if the load was already applied.

        `may_add` lists the columns that schema evolution may add; they are null in existing rows.
        """
        if not (load and self.has_applied(load)):
            self._commit(
                *self._conformed(df, partition_by, may_add), self.version.folders, load
            )

    def rewrite(
        self,
        partitions: Iterable[PartitionValue],
        df: DataFrame,
        *,
        partition_by: str | None = None,
        load: Load | None = None,
        expect_rows: int | None = None,
    ) -> None:
        """Atomically drop the given partitions and append `df`. `partition_by` applies only to a new table."""
        if not (load and self.has_applied(load)):
            dropped_folders = set(self._folders_of(partitions))
            retained_folders = [
                folder
                for folder in self.version.folders
                if folder not in dropped_folders
            ]
            self._commit(
                *self._conformed(df, partition_by), retained_folders, load, expect_rows
            )

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: str | None = None,
        load: Load | None = None,
        expect_rows: int | None = None,
    ) -> None:
        """Overwrite the table with `df`. With `expect_rows`, validate the written row count before committing."""
        self._commit(df, partition_by, [], load, expect_rows)

    def size(self) -> int:
        """Return the total size in bytes of the current version's files."""
        return sum((self._root / folder).size() for folder in self.version.folders)

    def commits(self) -> set[str]:
        """Return the commit directories referenced by the current version."""
        return {folder.split("/")[0] for folder in self.version.folders}

    def obsolete_folders(self) -> list[str]:
        """List the directories of replaced or failed writes, which the current version doesn't reference."""
        commits = self.commits()
        active_folders = set(self.version.folders)
        obsolete = [
            name for name in self._root.children("commit=") if name not in commits
        ]
        if partition_by := self.version.partition_by:
            folders = (
                f"{commit}/{name}"
                for commit in commits
                for name in (self._root / commit).children(partition_by)
            )
            obsolete += [folder for folder in folders if folder not in active_folders]
        return [f"{self.location}/{folder}" for folder in sorted(obsolete)]

    def _conformed(
        self, df: DataFrame, partition_by: str | None, may_add: Sequence[str] = ()
    ) -> tuple[DataFrame, str | None]:
        """If the table exists, conform `df` to its schema and return it with the table's partition column."""
        if not self.exists():
            return df, partition_by
        new_columns = [
            column for column in df.schema if column.name not in self.schema.names
        ]
        if unexpected_columns := [
            column.name for column in new_columns if column.name not in may_add
        ]:
            raise ValueError(
                f"the table at {self.location} has no columns {unexpected_columns}"
            )
        partition_by = self.version.partition_by
        if partition_by and partition_by not in df.columns:
            raise ValueError(
                f"rows for the table at {self.location} need its partition column {partition_by}"
            )
        return df.to(StructType(new_columns + self.schema.fields)), partition_by

    def _commit(
        self,
        df: DataFrame,
        partition_by: str | None,
        retained_folders: list[str],
        load: Load | None,
        expect_rows: int | None = None,
    ) -> None:
        number = self.version.number + 1
        commit_dir = self._new_commit(number)
        schema = df.schema.toNullable()
        new_folders = self._write(df, commit_dir, partition_by)
        if (
            expect_rows is not None
            and (row_count := self._scan(new_folders, schema, partition_by).count())
            != expect_rows
        ):
            raise RuntimeError(
                f"wrote {row_count} rows instead of {expect_rows}; {self.location} is unchanged"
            )
        loads = self.version.loads | (
            {load.name: (load.sequence, commit_dir.name)} if load else {}
        )
        high_water_mark = (
            load.reached if load and load.reached is not None else self.version.reached
        )
        version = Version(
            number,
            schema.jsonValue(),
            partition_by,
            retained_folders + new_folders,
            loads,
            high_water_mark,
        )
        self._version_file(number).create_text(json.dumps(asdict(version)))
        self.version = version

    def _new_commit(self, number: int) -> ManagedFolder:
        return ManagedFolder(self.spark, self.location, f"commit={number:06d}")

    def _write(
        self, df: DataFrame, commit_dir: ManagedFolder, partition_by: str | None
    ) -> list[str]:
        df.write.parquet(str(commit_dir), "append", partition_by)
        name = commit_dir.name
        return (
            [f"{name}/{child}" for child in commit_dir.children(f"{partition_by}=")]
            if partition_by
            else [name]
        )

    def _scan(
        self, folders: list[str], schema: StructType, partition_by: str | None
    ) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        options = {"basePath": self.location} if partition_by else {}
        paths = [f"{self.location}/{folder}" for folder in folders]
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(paths, "parquet", schema, **options).select(
                *schema.names
            )

    def _folders_of(self, partitions: Iterable[PartitionValue]) -> list[str]:
        partition_values = {
            NULL_PARTITION if value is None else str(value).lower()
            for value in partitions
        }
        if partition_values and self.exists() and self.version.partition_by is None:
            raise ValueError(f"the table at {self.location} is not partitioned")
        return [
            folder
            for folder in self.version.folders
            if folder.rpartition("=")[2] in partition_values
        ]

    def _folders_from(self, load: Load) -> list[str]:
        sequence, commit = self.version.loads.get(load.name, (None, None))
        if sequence != load.sequence:
            return []
        return [folder for folder in self.version.folders if folder.startswith(commit)]

    def _version_file(self, number: int) -> SharedPath:
        return self._root / f"_versions/{number:06d}.json"

    def _newest_version(self) -> Version:
        """Find the latest version. Numbers are consecutive, so exponential search needs few probes on long histories."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest = (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )
        return (
            Version(**json.loads(self._version_file(latest).read_text()))
            if latest
            else Version()
        )
