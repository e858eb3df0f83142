"""Spark session setup and configuration. The CLI builds its own session; the library accepts any."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkConf
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Yearly loads and streaming micro-batches repeat the same plans, so reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = Lock()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying ``overrides`` on top of ``DEFAULTS``."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unsorted_writes(spark: SparkSession, open_files: int = 64) -> Iterator[None]:
    """Let each task keep one open file per output partition instead of sorting by partition.

    Once a task reaches ``open_files``, Spark falls back to sorting the remaining rows. The setting
    stays in effect until the last concurrent write finishes. A value already set on the session is
    left unchanged.
    """
    with _active_writes_lock:
        is_ref_counted = (
            spark in _active_writes
            or spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None
        )
        if is_ref_counted:
            spark.conf.set(MAX_FILE_WRITERS_CONF, open_files)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if is_ref_counted:
            with _active_writes_lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(MAX_FILE_WRITERS_CONF)
