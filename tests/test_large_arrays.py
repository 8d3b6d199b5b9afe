"""Tests that JSON array files too large for one task produce the same rows and load statuses as small files."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, spark_partition_id

from tests.support import assert_rows_equal, write_landing_files, settings
from tillhouse.plans import file_jobs
from tillhouse.session import WHOLE_FILE_BYTES
from tillhouse.sources.arrays import parse_in_chunks
from tillhouse.sources.landing import scan_files
from tillhouse.storage.warehouse import Warehouse

IDS = [f'{n} ]}}" [{{ \\' for n in range(200)]
INDENTED_LINES = json.dumps(
    [{"id": doc_id, "items": [{"price": 1}, {"price": 2}]} for doc_id in IDS], indent=1
).split("\n")
A, B = '{"id": "a"}', '{"id": "b"}'
# All files are synthetic, and the malformed ones are intentionally corrupted.
VALID_CASES = {
    "indented": (INDENTED_LINES, IDS),
    "mixed": (
        [f"[{A},\r", "", f"\t{B}, {A}", f", {B},", "{}]", ""],
        ["a", "b", "a", "b", None],
    ),
    "latin": (["[", f"{A},", b'{"id": "\xe9"}', "]"], ["a", "�"]),
    "object": (['{"id": "a", "customer":', '{"id": 1}}'], ["a"]),
    "empty": (["[", "]"], []),
}
MALFORMED_CASES = {
    "cut_off": (["[", f"{A},", f"{B},"], "syntax"),
    "last_comma": (["[", f"{A},", f"{B},", "]"], "syntax"),
    "no_comma": (["[", A, B, "]"], "syntax"),
    "two_arrays": (["[", A, "][", B, "]"], "syntax"),
    "unfit_and_cut_off": (["[", '{"store_id": "x"},', B], "syntax"),
    "number": (["[", f"{A},", "7,", B, "]"], "shape"),
    "unfit": (["[", f"{A},", '{"store_id": "x"}', "]"], "type"),
}


@pytest.mark.parametrize("limit", [0, 32, 10**6])
def test_rows_and_file_statuses_are_independent_of_chunking_threshold(
    spark, tmp_path, crowded, limit
):
    landing = write_landing_files(
        tmp_path / "landing",
        {name: lines for name, (lines, _) in (VALID_CASES | MALFORMED_CASES).items()},
    )
    with settings(
        spark,
        {WHOLE_FILE_BYTES: str(limit), "spark.sql.files.maxPartitionBytes": "5000"},
    ):
        staged_df = file_jobs.load_array_files(spark, landing, f"{tmp_path}/out")
    expected = [
        (name, position, doc_id)
        for name, (_, doc_ids) in VALID_CASES.items()
        for position, doc_id in enumerate(doc_ids, 1)
    ]
    assert_rows_equal(staged_df.select("file_name", "place", "id"), expected)
    loaded = [(name, "loaded", None, None) for name in VALID_CASES]
    aborted = [
        (name, "aborted", 1, error_type)
        for name, (_, error_type) in MALFORMED_CASES.items()
    ]
    assert_rows_equal(
        Warehouse(spark, f"{tmp_path}/out").table("staging.file_status"),
        loaded + aborted,
    )


def test_large_array_is_distributed_across_rows_and_partitions(
    spark, tmp_path, crowded
):
    chunks_df = parse_in_chunks(
        scan_files(
            spark, write_landing_files(tmp_path, {"one.json": INDENTED_LINES})
        ).lines()
    )
    sizes_df = chunks_df.select(
        spark_partition_id().alias("task"), array_size("documents").alias("size")
    )
    partition_stats = (
        sizes_df.groupBy("task")
        .agg(F.sum("size").alias("total"), F.max("size").alias("largest"))
        .collect()
    )
    assert sum(stats.total for stats in partition_stats) == len(IDS)
    assert all(
        stats.largest <= 1 and stats.total <= 0.8 * len(IDS)
        for stats in partition_stats
    )
