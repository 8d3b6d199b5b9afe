"""Skew-aware joins that salt hot keys and check a table's size before broadcasting it."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillhouse import session

# Expected number of sampled rows for a key exactly at the hot key threshold.
_PROBE_HITS = 100
# A key only counts as hot if it fills at least 1 / _PARTITION_PARTS of an average shuffle partition.
_PARTITION_PARTS = 8
_ROW_OVERHEAD_BYTES = 32


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on the key columns that matches hot keys, or None if there are none.

    A hot key reaches both the configured row threshold and a minimum fraction of an average shuffle partition.
    The partition count therefore bounds the number of hot keys, so the list never needs truncating.

    Row counts are estimated from a small sample of the key columns. The estimates only determine a key's
    execution path in an operator: both paths process every row and produce the same result.
    """
    hot_key_sizes = _estimate_hot_key_sizes(df, keys)
    return xxhash64(*keys).isin(list(hot_key_sizes)) if hot_key_sizes else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is below the broadcast threshold."""
    row_bytes = sum(
        map(_variable_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES + 8 * len(df.schema))
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) < session.get_broadcast_threshold(
        df.sparkSession
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join two large DataFrames (inner, left, semi or anti), salting any hot keys in `left_df`.

    Each hot key gets a number of salt buckets based on its row count. Rows are assigned a salt by hashing their
    content and source partition, and only the hot key rows of `right_df` are replicated across the buckets.
    Hot keys are detected in `left_df`; pass `probe` if a stored table with the same keys is cheaper to sample.

    Spark sizes join tasks by their input. If the output is much wider, use `tasks` to set the task count.
    """
    hashes_by_salt_count = defaultdict(list)
    for key_hash, key_size in _estimate_hot_key_sizes(
        left_df if probe is None else probe, keys
    ).items():
        hashes_by_salt_count[1 << key_size.bit_length()].append(key_hash)
    if not hashes_by_salt_count:
        return _shuffle_join(left_df, right_df, keys, how, tasks)
    salt_count = coalesce(
        *(
            when(xxhash64(*keys).isin(hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ),
        lit(1),
    )
    salt = when(
        salt_count > 1,
        pmod(F.hash(_row_hash(left_df), spark_partition_id()), salt_count),
    ).otherwise(0)
    # Align the join key types, because hot keys are matched by hash and the hash depends on the data type.
    key_casts = set(left_df.select(*keys).dtypes) - set(right_df.dtypes)
    right_df = right_df.withColumns(
        {key: col(key).try_cast(dtype) for key, dtype in key_casts}
    )
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return _shuffle_join(
        left_df.withColumn("_salt", salt), replicated_df, [*keys, "_salt"], how, tasks
    ).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    is_small: bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Broadcast join a lookup table if it is small enough; otherwise use a salted join, passing on `tasks`.

    Pass `is_small` to skip the size check if this table, or one of the same size, has already been measured.
    """
    if is_small is None:
        is_small = fits_broadcast(lookup_df)
    if is_small:
        return df.join(broadcast(lookup_df), list(keys), how)
    # Without the merge hint Spark may still broadcast the table, as it estimates from file size, not in-memory size.
    return salted_join(df, lookup_df.hint("merge"), keys, how, tasks=tasks)


def _shuffle_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    if tasks is None:
        return left_df.join(right_df, list(keys), how)
    # Spark never coalesces an explicit partition count, but increases one that is below the session setting.
    num_partitions = max(tasks, session.get_shuffle_partitions(left_df.sparkSession))
    return (
        left_df.repartition(num_partitions, *keys)
        .join(right_df, list(keys), how)
        .coalesce(tasks)
    )


def _estimate_hot_key_sizes(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its estimated size, in units of 1 / `_PARTITION_PARTS` of a shuffle partition."""
    threshold = session.get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _PROBE_HITS / threshold)
    sample_df = df.select(*keys).sample(fraction, seed=0)
    key_sizes_df = sample_df.groupBy(xxhash64(*keys).alias("digest")).agg(
        (F.count("*") / fraction).alias("size")
    )
    # Group keys below the threshold under a null digest, so one query returns both the hot keys and the total.
    grouped_sizes = key_sizes_df.groupBy(
        when(col("size") >= threshold, col("digest")).alias("digest")
    )
    num_units = _PARTITION_PARTS * session.get_shuffle_partitions(df.sparkSession)
    top_keys = (
        grouped_sizes.agg(F.sum("size").alias("size"))
        .orderBy(desc("size"))
        .take(num_units + 1)
    )
    unit_size = sum(row.size for row in top_keys) / num_units
    return {
        row.digest: int(row.size / unit_size)
        for row in top_keys
        if row.digest is not None and row.size >= unit_size
    }


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark can't hash maps or variants, so rows containing them are cast to string first."""
    is_hashable = not any(
        type_name in df.schema.simpleString() for type_name in ("map<", "variant")
    )
    return xxhash64("*" if is_hashable else struct("*").cast("string"))


def _variable_bytes(column: StructField) -> Column:
    value = col(column.name)
    if isinstance(column.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(column.dataType, (StringType, BinaryType)):
        return lit(0)
    return coalesce(octet_length(value), lit(0))
