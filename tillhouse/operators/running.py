"""Row numbers and running totals within groups of any size.

A window function sorts each group in a single task. This module range-partitions large groups into slices
instead: it computes a partial aggregate per slice, accumulates those few partials, and offsets each slice's
local results by the totals of the preceding slices.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.storage.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over either the preceding rows of a group or the whole group."""

    kind: Literal["sum", "max"]
    value: Column
    whole_group: bool = False

    def aggregate(self, value: Column) -> Column:
        return F.sum(value) if self.kind == "sum" else F.max(value)

    def over(
        self, value: Column, keys: Sequence[str], order_cols: Sequence[str | Column]
    ) -> Column:
        frame_end = Window.unboundedFollowing if self.whole_group else -1
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return self.aggregate(value).over(window)

    def combine(self, offset: Column, local: Column) -> Column:
        if self.whole_group:
            return coalesce(offset, local)
        return (
            coalesce(offset + local, offset, local)
            if self.kind == "sum"
            else greatest(offset, local)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the group's preceding rows; null for the first row."""
    return RunningAggregate("sum", value)


def count_before() -> RunningAggregate:
    """Count the group's preceding rows; null for the first row."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum non-null `value` over the group's preceding rows; null if there is none."""
    return RunningAggregate("max", value)


def group_sum(value: Column) -> RunningAggregate:
    """Sum `value` over the whole group; null if all values are null."""
    return RunningAggregate("sum", value, whole_group=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    aggregates: dict[str, RunningAggregate],
    is_hot_key: Column | None,
    *,
    has_copies: bool = False,
) -> DataFrame:
    """Add the named aggregates, using a regular window for most keys and slices for hot keys.

    `is_hot_key` comes from `hot_key_condition`, ideally run on the stored table that `df` derives from. `order_cols`
    must be unique within a group, unless `has_copies` indicates that tied rows are exact duplicates.
    """
    window_exprs = {
        name: agg.over(agg.value, keys, order_cols) for name, agg in aggregates.items()
    }
    if is_hot_key is None:
        return df.withColumns(window_exprs)
    hot_rows = df.filter(is_hot_key)
    if has_copies:
        # Materialize a tiebreaker id so that duplicates can be split across slices, consistently across retries.
        hot_rows, order_cols = materialize(
            hot_rows.withColumn("_copy", monotonically_increasing_id())
        ), [*order_cols, "_copy"]
    sliced = with_sliced_running_aggregates(
        hot_rows, keys, order_cols, aggregates
    ).drop("_copy")
    return df.filter(~is_hot_key).withColumns(window_exprs).unionByName(sliced)


def with_sliced_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add the named aggregates, splitting all rows into even slices regardless of group. Empty `keys` means one group."""
    # Materialize so that the partial aggregates and the rows use the same slice boundaries.
    sliced = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    join_key = struct(*keys, "_slice")
    partials = sliced.groupBy(*keys, "_slice").agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    offsets = partials.select(
        join_key.alias("_group"),
        count("*").over(Window.partitionBy(*keys)).alias("_slices"),
        *(
            agg.over(col(name), keys, ["_slice"]).alias(f"_{name}")
            for name, agg in aggregates.items()
        ),
    )
    local_exprs = {
        name: agg.over(agg.value, [*keys, "_slice"], order_cols)
        for name, agg in aggregates.items()
    }
    schema = sliced.withColumns(local_exprs).schema
    # Slices are contiguous ranges, so at most two groups per slice cross a boundary and need an offset.
    return sliced.join(
        broadcast(offsets.filter("_slices > 1")), join_key == col("_group"), "left"
    ).select(
        *df.columns,
        *(
            agg.combine(col(f"_{name}"), local_exprs[name])
            .cast(schema[name].dataType)
            .alias(name)
            for name, agg in aggregates.items()
        ),
    )
