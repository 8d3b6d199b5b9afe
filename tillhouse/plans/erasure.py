"""Erase customer PII on request while preserving all rows and totals.

The fact table only stores the customer id, so it is never modified. In the other tables, only partitions
that still contain a requested customer's PII are rewritten, which also makes erasure idempotent.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.money import total
from tillhouse.models.customers import DIM_COLUMNS
from tillhouse.operators.skew import lookup_join
from tillhouse.schemas import CUSTOMER_ATTRIBUTES
from tillhouse.storage.files import ManagedFolder
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Table

PII_COLUMNS = ("name", *DIM_COLUMNS[1:])

_log = logging.getLogger(__name__)


class ErasableTable(Table):
    """A table that can purge superseded and failed writes made by the current application."""

    _made: ClassVar[dict[str, ManagedFolder]] = {}

    def purge(self) -> list[str]:
        """Delete obsolete folders written by this application and return those written by other applications."""
        unmanaged_folders = []
        for folder in self.obsolete_folders():
            commit_path, _, partition = folder.rpartition("/")
            if folder in self._made:
                self._made.pop(folder).remove()
            elif commit_path in self._made:
                self._made[commit_path].remove_child(partition)
            else:
                unmanaged_folders.append(folder)
        return unmanaged_folders

    def _new_commit(self, number: int) -> ManagedFolder:
        folder = super()._new_commit(number)
        self._made[str(folder)] = folder
        return folder


def requested_ids(requests_df: DataFrame) -> DataFrame:
    return (
        requests_df.select("customer_id", lit(True).alias("erased")).dropna().distinct()
    )


def erase_customer_pii(
    requests_df: DataFrame, tables: Sequence[Table], fact_table: Table
) -> None:
    """Set the requested customers' PII to null. Each rewrite is committed only if its row count is unchanged."""
    totals_before = _fact_totals(fact_table)
    with scratch_scope():
        ids_df = materialize(requested_ids(requests_df))
        for table in tables:
            _erase_from_table(table, ids_df)
    if _fact_totals(Table(fact_table.spark, fact_table.location)) != totals_before:
        raise RuntimeError(
            f"the fact at {fact_table.location} changed during the erasure"
        )


def purge_old_versions(
    spark: SparkSession, tables: Sequence[ErasableTable]
) -> DataFrame:
    """Delete the tables' superseded and failed writes, and return each `folder` that could not be purged.

    This library never deletes data written by an earlier application. Erasure is only complete once the
    storage owner has deleted the returned folders.
    """
    remaining_folders = [folder for table in tables for folder in table.purge()]
    if remaining_folders:
        _log.warning(
            "erased details remain until %d older folders are removed, such as %s",
            len(remaining_folders),
            remaining_folders[0],
        )
    return spark.createDataFrame(
        pa.table({"folder": pa.array(remaining_folders, pa.string())})
    )


def erasure_audit(
    requests_df: DataFrame, tables: Mapping[str, Table], fact_table: Table
) -> DataFrame:
    """Return the PII in every row of `tables` and the fact table's revenue per customer, labeled by `table_name`."""
    revenue_df = (
        fact_table.read()
        .groupBy("customer_id")
        .agg(total("item_price").alias("revenue"))
    )
    dfs_by_table = {
        name: _flatten_customer(table.read()) for name, table in tables.items()
    } | {"fact": revenue_df}
    labeled_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in dfs_by_table.items()
    )
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    audit_df = lookup_join(
        combined_df, requested_ids(requests_df), ["customer_id"]
    ).fillna(False, ["erased"])
    return audit_df.select(
        "table_name",
        "customer_id",
        "erased",
        "arrival_no",
        "valid_from",
        *PII_COLUMNS,
        "revenue",
    )


def _erase_from_table(table: Table, ids_df: DataFrame) -> None:
    partition_by = table.version.partition_by
    columns = table.schema.names
    df = _flatten_customer(table.read())
    has_pii = coalesce(
        *(name for name in PII_COLUMNS if name in df.columns)
    ).isNotNull()
    matched_df = lookup_join(df.filter(has_pii), ids_df, ["customer_id"], "left_semi")
    # Safe to collect: these tables are partitioned by month or by a flag, if at all.
    partitions = [
        row[0] for row in matched_df.select(partition_by or lit(0)).distinct().collect()
    ]
    if not partitions:
        return
    existing_df = table.read(partitions if partition_by else None)
    redacted_df = (
        lookup_join(_flatten_customer(existing_df), ids_df, ["customer_id"])
        .withColumns(_redacted_columns(columns))
        .select(*columns)
    )
    if partition_by:
        table.rewrite(partitions, redacted_df, expect_rows=existing_df.count())
    else:
        table.replace(redacted_df, expect_rows=existing_df.count())


def _flatten_customer(df: DataFrame) -> DataFrame:
    """Add the fields of the staging `customer` struct, if present, as top-level columns to match the other tables."""
    if "customer" not in df.columns:
        return df
    return df.selectExpr(
        "*",
        "customer.id AS customer_id",
        *(f"customer.{name}" for name in CUSTOMER_ATTRIBUTES),
    )


def _redacted_columns(columns: Sequence[str]) -> dict[str, Column]:
    redactions = {
        name: when(isnull("erased"), col(name)).alias(name) for name in PII_COLUMNS
    }
    customer = struct(
        col("customer_id").alias("id"), *map(redactions.get, CUSTOMER_ATTRIBUTES)
    )
    redactions["customer"] = when(isnotnull("customer"), customer)
    return {name: redactions[name] for name in columns if name in redactions}


def _fact_totals(fact_table: Table) -> tuple:
    return tuple(fact_table.read().agg(count("*"), total("item_price")).first())
