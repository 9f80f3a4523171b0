"""Spark configuration. The library works with any session; :func:`build_session` creates a tuned one for the CLI."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming job reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A small shuffle of time spans can explode into many windows, so avoid coalescing away its parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Sketches are at most 16 KiB each, so a task can hold this many before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_SETTINGS_LOCK = threading.Lock()
_ACTIVE_OVERRIDE_COUNTS: Counter[tuple[int, str]] = Counter()


def build_session(
    app_name: str = "storepulse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure master, memory and parallelism through ``settings`` or spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_STARTUP_CONFIG | (settings or {}))
        .getOrCreate()
    )
    _apply_missing_defaults(spark, _DEFAULT_CONFIG)
    return spark


@contextmanager
def default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply defaults for unset config keys. Each key is reference-counted and unset when its last context exits."""
    with _SETTINGS_LOCK:
        managed_keys = [
            key for key in defaults if _ACTIVE_OVERRIDE_COUNTS[id(spark), key]
        ] + _apply_missing_defaults(spark, defaults)
        _ACTIVE_OVERRIDE_COUNTS.update((id(spark), key) for key in managed_keys)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in managed_keys:
                _ACTIVE_OVERRIDE_COUNTS[id(spark), key] -= 1
                if not _ACTIVE_OVERRIDE_COUNTS[id(spark), key]:
                    spark.conf.unset(key)


def _apply_missing_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
