"""SparkSession defaults and library settings, all managed through Spark configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tillhouse.hotKeyRows"
BROADCAST_BYTES = "spark.tillhouse.broadcastBytes"
WHOLE_FILE_BYTES = "spark.tillhouse.wholeFileBytes"
CARD_SECRET = "spark.tillhouse.cardSecret"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Session config is shared across threads, so one must not mistake another's temporary defaults for user settings.
_settings_lock = RLock()


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "20000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_whole_file_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a JSON array file to parse in a single task."""
    return int(spark.conf.get(WHOLE_FILE_BYTES, str(16 * 1024 * 1024)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_card_secret(spark: SparkSession, override: str | None) -> str:
    """Return the secret for persisted card tokens, from `override` or else the session config."""
    if secret := override or spark.conf.get(CARD_SECRET, None):
        return secret
    raise ValueError(
        f"card tokens are kept only with a secret: pass one or set {CARD_SECRET}"
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding any that are already set on the session."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one task per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Returns their results in order. If one fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
