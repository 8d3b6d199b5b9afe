"""Parallel parsing of a file that contains one large multiline JSON array.

JSON strings can't contain raw newlines, so brackets can be counted per line, and the running nesting depth shows
which lines start an element of the top-level array. The file is split before those lines, and each chunk is padded
into a standalone array. The file is valid if and only if all its chunks are.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat_ws,
    greatest,
    lit,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.running import (
    group_sum,
    sum_before,
    with_sliced_running_aggregates,
)
from tillhouse.sources.documents import decode_line, parse_lines
from tillhouse.storage.scratch import materialize

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Braces count double, so a depth of 1 can only mean directly inside the top-level array.
_DEPTH_DELTAS = {r"\[": 1, r"\]": -1, r"\{": 2, r"\}": -2}
_LINE_ORDER = ["offset", "serial"]


def parse_in_chunks(lines_df: DataFrame, *, keep_whole: bool = False) -> DataFrame:
    """Parse the lines of a `Scan` as `parse_lines` would parse whole files, but return one row per chunk.

    A file's chunks form one logical line, and `documents_before` is each chunk's document offset. The file is
    malformed if any chunk is. Elements that don't start a line stay in the same chunk as the preceding element.
    """
    parsed_df = parse_lines(_build_chunks(materialize(lines_df)), keep_whole=keep_whole)
    doc_count = array_size("documents")
    unpadded_docs = F.slice(
        "documents", 1, greatest(doc_count - col("has_filler").cast("int"), lit(0))
    )
    chunks_df = materialize(
        parsed_df.withColumn("documents", unpadded_docs).drop("has_filler")
    )
    offsets_df = with_sliced_running_aggregates(
        chunks_df, ["path"], ["section"], {"documents_before": sum_before(doc_count)}
    )
    return offsets_df.drop("section").withColumns(
        {name: lit(0).cast("long") for name in _LINE_ORDER}
    )


def _build_chunks(lines_df: DataFrame) -> DataFrame:
    """Build each chunk's JSON array as `line`, padding all but a file's last chunk with an empty placeholder object."""
    text = decode_line(col("line"))
    deltas_df = lines_df.withColumn("step", _depth_delta(text))
    depths_df = with_sliced_running_aggregates(
        deltas_df, ["path"], _LINE_ORDER, {"depth": sum_before(col("step"))}
    )
    is_boundary = (col("depth").eqNullSafe(1) & text.rlike(r"^[ \t\r]*+\{")).cast("int")
    aggregates = {
        "cuts_before": sum_before(is_boundary),
        "cuts": group_sum(is_boundary),
    }
    boundary_counts_df = with_sliced_running_aggregates(
        depths_df, ["path"], _LINE_ORDER, aggregates
    )
    by_chunk = boundary_counts_df.groupBy(
        "path", "cuts", (zeroifnull("cuts_before") + is_boundary).alias("section")
    )
    sorted_lines = sort_array(
        collect_list(struct(*_LINE_ORDER, col("line").cast("string").alias("text")))
    )
    has_filler = col("section") < col("cuts")
    chunk_json = concat_ws(
        "\n", when(col("section") > 0, "["), "lines.text", when(has_filler, "{}]")
    )
    return by_chunk.agg(sorted_lines.alias("lines")).select(
        "path",
        "section",
        has_filler.alias("has_filler"),
        chunk_json.cast("binary").alias("line"),
    )


def _depth_delta(text: Column) -> Column:
    without_strings = regexp_replace(text, _STRING, "")
    return sum(
        delta * regexp_count(without_strings, lit(bracket))
        for bracket, delta in _DEPTH_DELTAS.items()
    )
