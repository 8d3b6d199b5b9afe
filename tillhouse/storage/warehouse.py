"""Manage the warehouse's tables and views in the Spark catalog."""

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.catalog import Table as CatalogEntry

from tillhouse.storage.files import SharedPath
from tillhouse.storage.scratch import scratch_folder
from tillhouse.storage.tables import NULL_PARTITION, Load, Table

# Catalog partition column for appended tables, with one partition per append.
_COMMIT = "_commit"
# Prefix of the comment on every catalog entry that a warehouse creates.
_COMMENT_PREFIX = "Part of the warehouse at "
# Table property holding the count and hash of the directories registered in the catalog.
_LISTED_FOLDERS_PROPERTY = "tillhouse.listedFolders"


def resolve_schema(custom_schema: str | None, default_schema: str) -> str:
    """Return the custom schema, trimmed and with no prefix added, or the default if it is unset or blank."""
    return (custom_schema or "").strip() or default_schema


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under `root` and registered in the Spark catalog as `schema.table`.

    The files are the source of truth and the catalog only points to them, so a session with an empty catalog
    can still find the tables, and a crash between a write and its registration loses no data. If two
    warehouses use the same schemas, a name resolves to the one that wrote it last.
    """

    spark: SparkSession
    root: str
    default_schema: str = "analytics"
    custom_schema: str | None = None
    staging_schema: str = "staging"

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, custom_schema: str | None = None
    ) -> "Warehouse":
        """Open the warehouse at `root`, or create a scratch warehouse with unique schema names if no root is given."""
        if root:
            return cls(spark, root, custom_schema=custom_schema)
        suffix = uuid4().hex[:12]
        return cls(
            spark,
            scratch_folder(spark),
            f"analytics_{suffix}",
            custom_schema,
            f"staging_{suffix}",
        )

    def source_name(self, table: str) -> str:
        return f"{self.staging_schema}.{table}"

    def model_name(self, model: str) -> str:
        return f"{resolve_schema(self.custom_schema, self.default_schema)}.{model}"

    def location(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def stored(self, name: str) -> Table:
        """Return the underlying `Table` for a qualified name, bypassing the catalog."""
        return Table(self.spark, self.location(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view by its qualified name."""
        entry = self._entry(name)
        if entry and entry.description == self._label:
            return self.spark.table(quote_identifier(name)).drop(_COMMIT)
        return self.stored(name).read()

    def declare(self, name: str, location: str, schema: StructType) -> None:
        """Register Parquet files as an external table, or atomically update its location. No files are modified."""
        location_clause = (
            f"LOCATION {_quote_literal(str(SharedPath(self.spark, location)))}"
        )
        if self._is_registered(name, schema):
            self.spark.sql(
                f"ALTER TABLE {quote_identifier(name)} SET {location_clause}"
            )
        else:
            self._create_table(name, schema, location_clause)

    def replace(self, name: str, df: DataFrame, load: Load | None = None) -> None:
        """Create or replace a table. Readers see the old data until the write completes."""
        table = self.stored(name)
        table.replace(df, load=load)
        self.register_replaced(name, table)

    def append(
        self,
        name: str,
        df: DataFrame,
        load: Load | None = None,
        may_add: Sequence[str] = (),
    ) -> None:
        """Append `df` by column name, creating the table if needed. Idempotent for a given load."""
        table = self.stored(name)
        table.append(df, load=load, may_add=may_add)
        self.register_appended(name, table)

    def create_view(self, name: str, query: str) -> None:
        self._free_name(name, keep_view=True)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(name)} COMMENT {_quote_literal(self._label)} AS {query}"
        )

    def register_replaced(self, name: str, table: Table) -> None:
        (folder,) = table.version.folders
        self.declare(name, f"{table.location}/{folder}", table.schema)

    def register_appended(self, name: str, table: Table) -> None:
        """Register the table's new directories as partitions, recreating the catalog entry after a compaction."""
        partition_keys = [key for key in (table.version.partition_by, _COMMIT) if key]
        columns = sorted(
            [*table.schema, StructField(_COMMIT, StringType())],
            key=lambda field: field.name in partition_keys,
        )
        schema = StructType(columns)
        folders = table.version.folders
        registered_count = (
            self._listed_folders(name, folders)
            if self._is_registered(name, schema)
            else None
        )
        if registered_count is None:
            self._create_table(
                name,
                schema,
                f"PARTITIONED BY ({', '.join(partition_keys)}) LOCATION {_quote_literal(table.location)}",
            )
        if partition_clauses := " ".join(
            _partition_ddl(table, folder) for folder in folders[registered_count:]
        ):
            alter_table = f"ALTER TABLE {quote_identifier(name)}"
            self.spark.sql(f"{alter_table} ADD IF NOT EXISTS {partition_clauses}")
            self.spark.sql(
                f"{alter_table} SET TBLPROPERTIES ('{_LISTED_FOLDERS_PROPERTY}' = '{_fingerprint(folders)}')"
            )

    @property
    def _label(self) -> str:
        """The catalog comment that distinguishes this warehouse's entries from another's with the same name."""
        return _COMMENT_PREFIX + self.root

    def _entry(self, name: str) -> CatalogEntry | None:
        catalog = self.spark.catalog
        quoted_name = quote_identifier(name)
        return (
            catalog.getTable(quoted_name) if catalog.tableExists(quoted_name) else None
        )

    def _is_registered(self, name: str, schema: StructType) -> bool:
        """Return whether `name` is an external table that belongs to this warehouse and has the given schema."""
        entry = self._entry(name)
        is_owned = (
            entry is not None
            and entry.tableType == "EXTERNAL"
            and entry.description == self._label
        )
        return (
            is_owned
            and self.spark.table(quote_identifier(name)).schema.simpleString()
            == schema.simpleString()
        )

    def _listed_folders(self, name: str, folders: list[str]) -> int | None:
        """Return the number of registered directories, or None unless they are known to be a prefix of `folders`."""
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {quote_identifier(name)}").collect()
        )
        count = int(properties.get(_LISTED_FOLDERS_PROPERTY, "0").split()[0])
        return (
            count
            if properties.get(_LISTED_FOLDERS_PROPERTY) == _fingerprint(folders[:count])
            else None
        )

    def _create_table(self, name: str, schema: StructType, clauses: str) -> None:
        self._free_name(name)
        definition = f"{quote_identifier(name)} ({schema.toDDL()}) USING parquet"
        self.spark.sql(
            f"CREATE TABLE {definition} COMMENT {_quote_literal(self._label)} {clauses}"
        )

    def _free_name(self, name: str, keep_view: bool = False) -> None:
        """Prepare `name` for a new entry. Drops only warehouse views and external tables, and never deletes files."""
        entry = self._entry(name)
        if entry is None:
            schema_name = name.rpartition(".")[0]
            location = _quote_literal(
                str(SharedPath(self.spark, f"{self.root}/{schema_name}"))
            )
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema_name)} LOCATION {location}"
            )
        elif entry.tableType == "MANAGED" or not (entry.description or "").startswith(
            _COMMENT_PREFIX
        ):
            raise ValueError(
                f"{name} is managed by something other than a warehouse; choose another schema"
            )
        elif entry.tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {quote_identifier(name)}")
        elif not keep_view:
            self.spark.sql(f"DROP VIEW {quote_identifier(name)}")


def quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _partition_ddl(table: Table, folder: str) -> str:
    """Build the PARTITION clause for a table directory, either `commit=<id>` or `commit=<id>/<column>=<value>`."""
    values = dict(segment.split("=") for segment in folder.split("/"))
    values[_COMMIT] = values.pop("commit")
    spec = ", ".join(
        f"{key} = {'NULL' if value == NULL_PARTITION else _quote_literal(value)}"
        for key, value in values.items()
    )
    return f"PARTITION ({spec}) LOCATION {_quote_literal(f'{table.location}/{folder}')}"


def _fingerprint(folders: list[str]) -> str:
    return f"{len(folders)} {sha256(' '.join(folders).encode()).hexdigest()}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
