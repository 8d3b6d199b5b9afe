"""The journal: a history of all staged documents, partitioned by batch date and read by the sales reports."""

from dataclasses import replace
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    regexp_extract_all,
    transform,
)

from tillhouse.functions.dates import real_day
from tillhouse.models.layout import BY_FILE
from tillhouse.operators.skew import lookup_join
from tillhouse.plans.staging import RAW_DATA
from tillhouse.schemas import INPUT_SCHEMAS
from tillhouse.session import get_broadcast_threshold
from tillhouse.sources.inputs import JOURNAL
from tillhouse.storage.tables import Load, Table
from tillhouse.storage.warehouse import Warehouse


def journal_name(warehouse: Warehouse, target: str = "prod") -> str:
    """Return the journal table name. Dev runs use a separate journal so they never affect production reports."""
    return warehouse.source_name(JOURNAL if target == "prod" else f"{target}_{JOURNAL}")


def bootstrap_journal(journal: Table, staged: DataFrame) -> None:
    """Initialize the journal from previously staged rows if it does not exist."""
    if not journal.exists():
        load = Load("adopted", reached=staged.agg(F.max("arrival_no")).first()[0])
        journal.append(
            staged.hint("rebalance", "batch_date"), partition_by="batch_date", load=load
        )


def extend_journal(
    warehouse: Warehouse, name: str, load: Load, batch_date: date | None
) -> None:
    """Append staged rows once per load, continuing the `arrival_no` sequence in file, line and position order.

    A document's `batch_date` comes from the first yyyy-MM-dd directory in its path, falling back to the given date.
    """
    journal = warehouse.stored(name)
    if not journal.has_applied(load):
        file_date = coalesce(_parse_folder_date(col("file_name")), lit(batch_date))
        staged = warehouse.table(warehouse.source_name(RAW_DATA))
        rows, watermark = _assign_arrival_numbers(
            staged, journal.version.reached or 0, batch_date=file_date
        )
        journal.append(
            rows,
            partition_by="batch_date",
            load=replace(load, reached=watermark),
            may_add=BY_FILE.columns,
        )
    warehouse.register_appended(name, journal)


def renumber_by_file(warehouse: Warehouse, name: str, files: DataFrame) -> None:
    """Reassign `arrival_no` for the given files in `file_name` order, after a file has arrived out of order."""
    journal = warehouse.stored(name)
    matched, unmatched = (
        lookup_join(journal.read(), files, ["file_name"], how)
        for how in ("left_semi", "left_anti")
    )
    rows, watermark = _assign_arrival_numbers(matched, journal.version.reached)
    journal.replace(
        rows.unionByName(unmatched),
        partition_by="batch_date",
        load=Load("renumbered", reached=watermark),
    )
    warehouse.register_appended(name, journal)


def _assign_arrival_numbers(
    staged: DataFrame, watermark: int, **file_columns: Column
) -> tuple[DataFrame, int]:
    """Assign arrival numbers above `watermark` and return the numbered rows with the new watermark.

    Each file reserves a range covering its lines and array positions, which avoids sorting or shuffling documents.
    The driver collects one row per file, comparable to the file listing Spark keeps for any input.
    """
    file_stats = staged.groupBy("file_name").agg(
        F.max("line_no").alias("lines"), F.max("place").alias("places")
    )
    files = file_stats.withColumns(file_columns).toArrow().sort_by("file_name")
    range_sizes = (
        row["lines"] * row["places"]
        for row in files.select(["lines", "places"]).to_pylist()
    )
    *offsets, new_watermark = accumulate(range_sizes, initial=watermark)
    ranges = staged.sparkSession.createDataFrame(
        files.append_column("start", pa.array(offsets, pa.int64()))
    )
    arrival_no = col("start") + (col("line_no") - 1) * col("places") + col("place")
    can_broadcast = files.nbytes < get_broadcast_threshold(staged.sparkSession)
    rows = lookup_join(
        staged, ranges, ["file_name"], is_small=can_broadcast
    ).withColumn("arrival_no", arrival_no)
    return (
        rows.select(*INPUT_SCHEMAS["staged_transactions"].names, *BY_FILE.columns),
        new_watermark,
    )


def _parse_folder_date(file_name: Column) -> Column:
    folders = regexp_extract_all(
        file_name, lit("(?<![^/])[0-9]{4}-[0-9]{2}-[0-9]{2}(?=/)"), 0
    )
    return get(
        array_compact(
            transform(folders, lambda folder: real_day(F.replace(folder, lit("-"))))
        ),
        0,
    )
