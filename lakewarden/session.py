"""SparkSession creation and configuration."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Full explain output and Python call-site capture are slow for plans with 135 columns.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile larger methods, so Spark falls back to smaller codegen units.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let tasks with few output partitions use concurrent writers instead of sorting their rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Optimize skewed joins even if that adds a shuffle to the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Maps (session, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the job defaults. ``spark-submit`` sets master and resources."""
    builder = SparkSession.builder.appName("lakewarden")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session configs within a ``with`` block. Blocks may overlap across threads."""
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_override_session_conf(spark, key, value))
        yield


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap parallel file listing at one task per core instead of one per directory."""
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return _override_session_conf(
        spark, key, str(spark.sparkContext.defaultParallelism)
    )


@contextmanager
def _override_session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    with _overrides_lock:
        values = _overrides.get((spark, key)) or [spark.conf.get(key, None)]
        spark.conf.set(key, value)
        _overrides[spark, key] = [*values, value]
    try:
        yield
    finally:
        with _overrides_lock:
            original_value, *active_overrides = _overrides.pop((spark, key))
            active_overrides.remove(value)
            if active_overrides:
                _overrides[spark, key] = [original_value, *active_overrides]
                spark.conf.set(key, active_overrides[-1])
            elif original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)
