"""Bulk loads of landed files into the staging schema."""

import logging
from collections.abc import Sequence
from typing import Literal, get_args

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    least,
    lit,
    raise_error,
    when,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.session import get_whole_file_threshold
from tillhouse.sources.arrays import parse_in_chunks
from tillhouse.sources.documents import (
    PARSE_ERROR_TYPES,
    get_malformed_lines,
    is_malformed,
    parse_lines,
    explode_documents,
)
from tillhouse.sources.landing import Scan, read_ordered_lines, number_lines, scan_files
from tillhouse.sources.product_csv import read_product_files
from tillhouse.storage.feeds import Feed
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Load
from tillhouse.storage.warehouse import Warehouse

RAW_DATA = "raw_data"
RAW_DOCUMENTS = "raw_documents"
FILE_STATUS = "file_status"
QUARANTINE = "quarantine"
PRODUCTS = "products"

ErrorPolicy = Literal["abort_file", "abort_load", "quarantine"]

_log = logging.getLogger(__name__)


class MalformedFileError(RuntimeError):
    """Raised when a file contains a malformed line under the 'abort_load' error policy."""


def load_staging(
    warehouse: Warehouse,
    landing: str,
    files: Sequence[str] | None = None,
    *,
    whole_files: bool = False,
    keep_whole: bool = False,
    on_error: ErrorPolicy = "abort_file",
    load: Load | None = None,
) -> DataFrame:
    """Overwrite and return the staging table, loading all files under `landing` or only the listed `files`.

    Files contain one JSON object or array of objects per line, or one per file with `whole_files`. They are parsed
    once, and only large arrays require a sort. See `stage_lines` for `on_error`. With `keep_whole`, the target table is
    `raw_documents`, which stores items and customer as VARIANT values with all keys preserved.
    """
    table = RAW_DOCUMENTS if keep_whole else RAW_DATA
    scan = scan_files(warehouse.spark, landing, files, whole_files=whole_files)
    with scratch_scope():
        # Skip chunked parsing in quarantine mode so malformed arrays are quarantined intact.
        if whole_files and on_error != "quarantine":
            parsed = _parse_arrays(scan, keep_whole)
        else:
            parsed = materialize(parse_lines(scan.lines(), keep_whole=keep_whole))
        stage_lines(
            warehouse,
            number_lines(parsed, landing),
            scan,
            table=table,
            on_error=on_error,
            load=load,
        )
    return warehouse.table(warehouse.source_name(table))


def stage_feed(warehouse: Warehouse, feed: Feed, load: Load) -> None:
    """Overwrite staging from an internal feed in one pass. A parse error fails the load with staging unchanged."""
    parsed = parse_lines(read_ordered_lines(warehouse.spark, feed.path))
    parse_error = raise_error(
        concat("outcome", lit(f" fault in the feed at {feed.path}"))
    )
    validated = parsed.withColumn(
        "documents", when(is_malformed(), parse_error).otherwise(col("documents"))
    )
    warehouse.replace(
        warehouse.source_name(RAW_DATA), explode_documents(validated), load
    )


def load_products(
    warehouse: Warehouse, landing: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the all-string product table with records from CSV files and return it."""
    with scratch_scope():
        warehouse.replace(
            warehouse.source_name(PRODUCTS),
            read_product_files(warehouse.spark, landing, files),
        )
    return warehouse.table(warehouse.source_name(PRODUCTS))


def stage_lines(
    warehouse: Warehouse,
    parsed: DataFrame,
    scan: Scan | None = None,
    *,
    table: str = RAW_DATA,
    on_error: ErrorPolicy = "abort_file",
    load: Load | None = None,
) -> None:
    """Overwrite staging from the materialized output of `parse_lines` and record each file's status in `file_status`.

    On a malformed line, 'abort_file' excludes the entire file, 'abort_load' fails with staging unchanged,
    and 'quarantine' excludes only that line and appends it to the quarantine table. If `scan` is provided, empty
    files are also reported, and files that Spark treats as hidden because of their names are marked 'skipped'.
    """
    if on_error not in get_args(ErrorPolicy):
        raise ValueError(f"unknown on_error: {on_error!r}")
    status_name = warehouse.source_name(FILE_STATUS)
    outcomes = (
        parsed.unionByName(_listed_files(scan), allowMissingColumns=True)
        if scan
        else parsed
    )
    warehouse.replace(
        status_name,
        _file_status(outcomes, "partial" if on_error == "quarantine" else "aborted"),
        load,
    )
    aborted = warehouse.table(status_name).filter(col("status") == "aborted")

    if on_error == "quarantine":
        warehouse.append(
            warehouse.source_name(QUARANTINE), get_malformed_lines(parsed), load
        )
    elif failure := aborted.orderBy("file_name").first():
        message = f"{failure.first_error} fault in {failure.file_name}, line {failure.first_error_line}"
        if on_error == "abort_load":
            raise MalformedFileError(message)
        _log.warning("%s; %s lists all files that were left out", message, status_name)
        parsed = lookup_join(
            parsed, aborted.select("file_name"), ["file_name"], "left_anti"
        )
    warehouse.replace(warehouse.source_name(table), explode_documents(parsed), load)


def _parse_arrays(scan: Scan, keep_whole: bool) -> DataFrame:
    """Parse each small file in a single task and large files in chunks."""
    spark = scan.text.sparkSession
    is_large = col("_metadata.file_size") > get_whole_file_threshold(spark)
    parsed_small = materialize(
        parse_lines(scan.lines(~is_large), keep_whole=keep_whole)
    )
    large_file_lines = scan_files(spark, scan.landing, scan.files).lines(is_large)
    if large_file_lines.isEmpty():
        return parsed_small
    return parsed_small.unionByName(
        parse_in_chunks(large_file_lines, keep_whole=keep_whole),
        allowMissingColumns=True,
    )


def _listed_files(scan: Scan) -> DataFrame:
    listed = scan.file_names()
    if not (skipped := scan.skipped_names()):
        return listed
    _log.warning(
        "%d files or folders are skipped because of their names, such as %s",
        len(skipped),
        skipped[0],
    )
    hidden = listed.sparkSession.createDataFrame(pa.table({"file_name": skipped}))
    return listed.unionByName(
        hidden.withColumn("outcome", lit("skipped")), allowMissingColumns=True
    )


def _file_status(parsed: DataFrame, error_status: str) -> DataFrame:
    error_lines = [
        F.min(when(col("outcome") == error, col("line_no")))
        for error in PARSE_ERROR_TYPES
    ]
    first_line = least(*error_lines)
    first_error = coalesce(
        *(
            when(line == first_line, error)
            for error, line in zip(PARSE_ERROR_TYPES, error_lines)
        )
    )
    is_skipped = bool_or(col("outcome") == "skipped")
    return parsed.groupBy("file_name").agg(
        when(is_skipped, "skipped")
        .when(first_line.isNull(), "loaded")
        .otherwise(error_status)
        .alias("status"),
        first_line.alias("first_error_line"),
        first_error.alias("first_error"),
    )
