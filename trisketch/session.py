"""SparkSession defaults and the library's tuning settings. None of these settings affects query results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_ROWS_KEY = "spark.trisketch.broadcastRows"
SHARD_ROWS_KEY = "spark.trisketch.shardRows"
BLOCK_ROWS_KEY = "spark.trisketch.blockRows"
TASK_ROWS_KEY = "spark.trisketch.taskRows"
MAX_SEGMENTS_KEY = "spark.trisketch.maxPieces"

DEFAULT_SETTINGS = {
    "spark.app.name": "trisketch",
    "spark.ui.enabled": "false",
    # Prevent checkpoints from accumulating in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# For steps whose result is materialized. Spark otherwise keeps their shuffle files until driver garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master, memory and partition count are left to the deployment."""
    return SparkSession.builder.config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` in a ``with`` block, without overriding values already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table with a few narrow columns."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "1000000"))


def get_shard_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per join key before the key is sharded across tasks."""
    return int(spark.conf.get(SHARD_ROWS_KEY, "50000"))


def get_block_row_limit(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that a task holds in NumPy arrays at once."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "2000000"))


def get_max_segments(spark: SparkSession) -> int:
    """Return the number of appended segments that triggers compaction of a merge-on-read table partition."""
    return int(spark.conf.get(MAX_SEGMENTS_KEY, "32"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses every core and bounds the share of ``rows`` each task sorts or aggregates.

    Spark sizes partitions by compressed bytes, which is a poor guide when the row count expands after the shuffle.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(rows / int(spark.conf.get(TASK_ROWS_KEY, "1000000"))),
    )
