"""Read landing files as numbered lines of raw bytes.

A file is identified by its path relative to the landing directory. A directory of `part-*` files, as Spark
writes for large outputs, is treated as a single logical file with its parts in order.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    url_decode,
)

from tillhouse.operators.skew import lookup_join
from tillhouse.session import limit_listing_parallelism
from tillhouse.storage.files import SharedPath, literal_pattern
from tillhouse.storage.scratch import materialize

_PART_FILE_PATTERN = r"/part-([0-9]+)-[0-9a-f-]{36}[^/]*\z"
# The stride exceeds the byte size of any part file; the mask extracts the per-task counter from a serial number.
_PART_STRIDE = 1 << 36
_TASK_SERIAL_MASK = (1 << 33) - 1
# File names that Spark's readers ignore, and the subset that are marker files created by its writers.
_HIDDEN_FILE_PATTERN = re.compile(r"(_[^=]*|\..*|.*\._COPYING_)", re.DOTALL)
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")


@dataclass(frozen=True)
class Scan:
    """The input files of a single load."""

    landing: str
    files: Sequence[str] | None
    text: DataFrame

    def lines(self, file_filter: Column | None = None) -> DataFrame:
        """Return the raw `line` bytes for `number_lines`, optionally filtering files by a `_metadata` predicate."""
        return with_serial(
            _select_lines_with_metadata(
                self.text if file_filter is None else self.text.filter(file_filter)
            )
        )

    def file_names(self) -> DataFrame:
        """Return the `file_name` of every input file in Spark's listing, including empty files."""
        spark = self.text.sparkSession
        paths_df = spark.createDataFrame(
            pa.table({"path": pa.array(self.text.inputFiles(), pa.string())})
        )
        root = SharedPath(spark, self.landing).without_scheme()
        return paths_df.select(
            _file_name(col("path"), root).alias("file_name")
        ).distinct()

    def skipped_names(self) -> list[str]:
        """List the hidden files and directories that Spark skips when loading the whole landing directory."""
        if self.files is not None:
            return []
        candidates = SharedPath(self.text.sparkSession, self.landing).find(
            "{[_.]*,*._COPYING_}"
        )
        return [
            path
            for path in candidates
            if _is_hidden(path) and not _MARKER_FILE_PATTERN.fullmatch(_basename(path))
        ]


def scan_files(
    spark: SparkSession,
    landing_dir: str,
    files: Sequence[str] | None = None,
    *,
    whole_files: bool = False,
) -> Scan:
    """Scan all files under `landing_dir`, or only those in `files`. Fails if a listed file can't be read.

    Large files are read in parallel splits. With `whole_files`, each file is read as a single line by one task.
    """
    if files is not None and not files:
        raise ValueError("the file list is empty")
    paths = (
        [landing_dir]
        if files is None
        else [f"{landing_dir}/{name}" for name in dict.fromkeys(files)]
    )
    with limit_listing_parallelism(spark):
        patterns = list(map(literal_pattern, paths))
        text_df = spark.read.text(
            patterns, wholetext=whole_files, lineSep="\n", recursiveFileLookup=True
        )
    if hidden_files := [
        path for path in paths if _is_hidden(path) and SharedPath(spark, path).is_file()
    ]:
        raise ValueError(
            f"Spark can't read files whose names start with '_' or '.'; rename {', '.join(hidden_files)}"
        )
    return Scan(landing_dir, files, text_df)


def stream_files(
    spark: SparkSession, landing_dir: str, max_bytes_per_trigger: int = 64 * 1024**3
) -> DataFrame:
    """Stream the lines of newly arriving files. Pass each micro-batch through `with_serial`."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return _select_lines_with_metadata(
        reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    )


def with_serial(lines: DataFrame) -> DataFrame:
    """Add a `serial` number that is consecutive within each split. Apply directly after reading."""
    return lines.withColumn("serial", monotonically_increasing_id())


def number_lines(lines: DataFrame, landing_dir: str) -> DataFrame:
    """Replace `path`, `offset` and `serial` with `file_name` and a 1-based `line_no`, without sorting the lines.

    Only the per-split line counts are sorted. This takes two passes over `lines`, which must
    therefore be materialized.
    """
    min_serial = F.min("serial")
    max_serial = F.max("serial")
    splits_df = lines.groupBy("path", "offset").agg(
        (max_serial - min_serial + 1).alias("lines"), min_serial.alias("first")
    )
    part_number = regexp_extract("path", _PART_FILE_PATTERN, 1).try_cast("bigint")
    file_window = Window.partitionBy("file_name").orderBy(part_number, "path", "offset")
    preceding_lines = F.sum("lines").over(file_window) - col("lines")
    root = SharedPath(lines.sparkSession, landing_dir).without_scheme()
    shifts_df = splits_df.withColumn("file_name", _file_name(col("path"), root)).select(
        "path",
        "offset",
        "file_name",
        (preceding_lines + 1 - col("first")).alias("shift"),
    )
    joined_df = lookup_join(lines, materialize(shifts_df), ["path", "offset"])
    return joined_df.withColumn("line_no", col("serial") + col("shift")).drop(
        "path", "offset", "serial", "shift"
    )


def read_ordered_lines(spark: SparkSession, folder: SharedPath) -> DataFrame:
    """Read a directory of part files with an ordered but non-consecutive `line_no`, avoiding a counting pass.

    A task reads fewer lines than a split has bytes, so numbering from a split's byte offset never overlaps the next.
    """
    part_number = regexp_extract("path", _PART_FILE_PATTERN, 1).cast("bigint")
    task_serial = col("serial").bitwiseAND(_TASK_SERIAL_MASK)
    line_no = part_number * _PART_STRIDE + col("offset") + task_serial + 1
    lines = scan_files(spark, str(folder)).lines()
    return lines.select(
        lit(folder.name).alias("file_name"), line_no.alias("line_no"), "line"
    )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("offset"),
        col("value").cast("binary").alias("line"),
    )


def _file_name(uri: Column, root: str) -> Column:
    encoded_path = regexp_replace(uri, r"^[^:/]+:(//[^/]*)?", "")
    # A plus sign is literal in a URI path, but url_decode would decode it as a space.
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    relative_path = nullif(substr(path, lit(len(root.rstrip("/")) + 2)), lit(""))
    return coalesce(
        regexp_replace(relative_path, _PART_FILE_PATTERN, ""), lit(_basename(root))
    )


def _basename(path: str) -> str:
    return path.rstrip("/").rpartition("/")[2]


def _is_hidden(path: str) -> bool:
    return bool(_HIDDEN_FILE_PATTERN.fullmatch(_basename(path)))
