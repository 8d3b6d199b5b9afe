"""Tests for atomic table writes, catalog registration and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal
from tillhouse.storage.changelog import ChangeLog
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.tables import Load, Table
from tillhouse.storage.warehouse import Warehouse, resolve_schema


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, f"{tmp_path}/a table")


def make_key_value_df(spark, values_sql):
    return spark.sql(f"SELECT * FROM VALUES {values_sql} AS (key, value)")


def test_append_matches_columns_by_name_and_is_idempotent_per_load(spark, table):
    table.append(make_key_value_df(spark, "(1, 'a')"), load=Load("monday"))
    table.append(
        make_key_value_df(spark, "(2, 'b')").select("value", "key"),
        load=Load("tuesday"),
    )
    reopened = Table(spark, table.location)
    reopened.append(make_key_value_df(spark, "(1, 'a')"), load=Load("monday"))
    assert_rows_equal(reopened.read(), [(1, "a"), (2, "b")])
    assert_rows_equal(reopened.read_load(Load("tuesday")), [(2, "b")])
    with pytest.raises(ValueError, match="surprise"):
        reopened.append(
            make_key_value_df(spark, "(3, 'c')").withColumn("surprise", lit(1))
        )


def test_write_failure_or_row_count_mismatch_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(
            spark.range(4).selectExpr(
                "id AS key", "if(id < 3, 'b', raise_error('made to fail')) AS value"
            )
        )
    with pytest.raises(RuntimeError, match="instead of 5"):
        table.replace(make_key_value_df(spark, "(2, 'b')"), expect_rows=5)
    assert_rows_equal(Table(spark, table.location).read(), [(1, "a")])


def test_rewrite_overwrites_only_specified_partitions(spark, table):
    table.append(
        make_key_value_df(spark, "(1, 'a'), (2, 'b'), (NULL, 'c')"), partition_by="key"
    )
    before_df = table.read()
    table.rewrite([2, None], make_key_value_df(spark, "(2, 'new')"))
    assert_rows_equal(table.read(), [(1, "a"), (2, "new")])
    assert_rows_equal(table.read([1, 7]), [(1, "a")])
    assert before_df.count() == 3
    with pytest.raises(ValueError, match="partition column key"):
        table.append(make_key_value_df(spark, "(3, 'd')").drop("key"))


def test_replaced_folders_are_listed_but_not_deleted(spark, table):
    table.replace(make_key_value_df(spark, "(1, 'a')"))
    table.replace(make_key_value_df(spark, "(2, 'b')"))
    (obsolete_dir,) = table.obsolete_folders()
    assert_rows_equal(spark.read.parquet(obsolete_dir), [(1, "a")])


def test_second_concurrent_writer_fails(spark, table):
    Table(spark, table.location).append(make_key_value_df(spark, "(1, 'a')"))
    with pytest.raises(FileExistsError):
        table.append(make_key_value_df(spark, "(2, 'b')"))


def test_changelog_returns_latest_rows_per_key_before_and_after_compaction(
    spark, table
):
    changelog = ChangeLog(table, ["key"], compact_after=2)
    changelog.upsert(
        make_key_value_df(spark, "(1, 'a'), (1, 'b'), (2, 'c')"), Load("stream", 0)
    )
    changelog.upsert(make_key_value_df(spark, "(1, 'd')"), Load("stream", 1))
    assert_rows_equal(changelog.read(), [(1, "d"), (2, "c")])
    changelog.upsert(make_key_value_df(spark, "(2, 'e'), (2, 'f')"), Load("stream", 2))
    changelog.upsert(make_key_value_df(spark, "(1, 'replayed')"), Load("stream", 2))
    assert len(table.version.folders) == 1
    assert_rows_equal(changelog.read(), [(1, "d"), (2, "e"), (2, "f")])


@pytest.mark.parametrize(
    "custom, schema", [(None, "analytics"), (" marts ", "marts"), (" ", "analytics")]
)
def test_custom_schema_is_trimmed_and_overrides_default(custom, schema):
    assert resolve_schema(custom, "analytics") == schema


def test_dropping_catalog_entry_preserves_table_data(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.append("kept.numbers", make_key_value_df(spark, "(1, 'a')"))
    spark.sql("DROP TABLE kept.numbers")
    assert_rows_equal(warehouse.table("kept.numbers"), [(1, "a")])
    warehouse.append("kept.numbers", make_key_value_df(spark, "(2, 'b')"))
    assert_rows_equal(spark.sql("SELECT key FROM kept.numbers"), [(1,), (2,)])


def test_warehouses_in_same_session_keep_data_isolated(spark, tmp_path):
    north, south = (
        Warehouse(spark, f"{tmp_path}/{name}") for name in ("north", "south")
    )
    north.append("shared.numbers", make_key_value_df(spark, "(1, 'north')"))
    south.append("shared.numbers", make_key_value_df(spark, "(2, 'south')"))
    assert_rows_equal(north.table("shared.numbers"), [(1, "north")])
    assert_rows_equal(south.table("shared.numbers"), [(2, "south")])
    assert_rows_equal(spark.sql("SELECT value FROM shared.numbers"), [("south",)])


@pytest.mark.parametrize("kind, storage", [("table", "USING parquet"), ("view", "")])
def test_warehouse_never_drops_table_or_view_it_does_not_own(
    spark, tmp_path, kind, storage
):
    name = f"default.someone_elses_{kind}"
    spark.sql(f"CREATE {kind} {name} {storage} AS SELECT 'theirs' AS owner")
    with pytest.raises(ValueError, match="managed"):
        Warehouse(spark, str(tmp_path)).replace(name, spark.range(1))
    assert_rows_equal(spark.table(name), [("theirs",)])


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_file.is_relative_to(urlparse(checkpoint_dir).path)
    assert unscoped_file.exists() and not scoped_file.exists()
