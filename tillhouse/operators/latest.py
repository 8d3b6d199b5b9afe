"""Deduplication to the latest or earliest row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the maximum `order_col` for each key; tied rows within a key must be exact duplicates.

    This is an aggregation, so a hot key is reduced to one row per task before the shuffle. Each column is
    aggregated separately, which lets the optimizer prune unused columns from the scan and use hash
    aggregation when only numeric and date columns remain.
    """
    return _deduplicate_by_key(df, keys, order_col, max_by)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the minimum `order_col` for each key; see `latest_per_key`."""
    return _deduplicate_by_key(df, keys, order_col, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_fn: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = (
        agg_fn(name, order_col).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
