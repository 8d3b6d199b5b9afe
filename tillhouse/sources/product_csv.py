"""Read product CSV files whose columns and column order vary from file to file.

Spark's CSV reader applies one header to all files and doesn't expose line numbers, so the files are read as
text and each record is parsed against its own file's header.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    from_csv,
    get,
    lit,
    regexp_replace,
    size,
    split,
)

from tillhouse.functions.json_values import bind
from tillhouse.functions.products import normalize_color
from tillhouse.operators.latest import earliest_per_key
from tillhouse.operators.skew import lookup_join
from tillhouse.sources.documents import decode_line
from tillhouse.sources.landing import number_lines, scan_files
from tillhouse.storage.scratch import materialize

# Maps each product column to its CSV header.
HEADERS = {
    "product_id": "ProductID",
    "product_name": "ProductName",
    "brand": "Brand",
    "category": "Category",
    "price_inr": "Price (INR)",
    "description": "Description",
    "primary_color": "PrimaryColor",
}


def read_product_files(
    spark: SparkSession, landing_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read product records from all CSV files under `landing_dir`, or only those in `files`."""
    scan = scan_files(spark, landing_dir, files)
    if skipped_paths := scan.skipped_names():
        logging.getLogger(__name__).warning(
            "skipped because of their names: %s", ", ".join(skipped_paths)
        )
    lines = number_lines(materialize(scan.lines()), landing_dir)
    return parse_product_records(lines.withColumn("line", decode_line(col("line"))))


def parse_product_records(lines: DataFrame) -> DataFrame:
    """Parse (`file_name`, `line_no`, `line`) rows into string columns, using each file's first line as its header.

    Empty lines and extra fields are ignored. Missing fields default to '', and a missing color to 'NA'.
    """
    lines = lines.select(
        "file_name", "line_no", regexp_replace("line", r"\r\z", "").alias("line")
    )
    headers_df = materialize(earliest_per_key(lines, ["file_name"], "line_no"))
    max_fields = headers_df.agg(F.max(size(split("line", ",")))).first()[0] or 1
    fields = _parse_fields(col("line"), max_fields)
    positions_df = headers_df.withColumn("names", fields).select(
        "file_name",
        col("line_no").alias("header_no"),
        *(
            (array_position("names", header).cast("int") - 1).alias(name)
            for name, header in HEADERS.items()
        ),
    )
    records_df = lookup_join(
        lines.filter(col("line") != ""), positions_df, ["file_name"], "inner"
    )
    return (
        records_df.filter(col("line_no") > col("header_no"))
        .withColumn("fields", fields)
        .select(
            "file_name",
            "line_no",
            *(coalesce(get("fields", name), lit("")).alias(name) for name in HEADERS),
        )
        .withColumn("primary_color", normalize_color(col("primary_color")))
    )


def _parse_fields(line: Column, num_fields: int) -> Column:
    field_names = [f"c{index}" for index in range(num_fields)]
    record = from_csv(
        line, ", ".join(f"{name} string" for name in field_names), {"escape": '"'}
    )
    return bind(record, lambda parsed: array(*(parsed[name] for name in field_names)))
