"""Estimate data sizes and task counts without running a Spark job."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession

from annals.runtime.session import SHUFFLE_PARTITIONS_CONF

# Spark reports an unknown size as some fraction of Long.MaxValue.
_IMPLAUSIBLE_BYTES = 2**55
# Target compressed bytes per task. Narrow rows take roughly 20x as much space in memory.
TASK_BYTES = 16 * 2**20
# Conservative (high) estimate of the expansion factor from Parquet to shuffle or broadcast size.
_UNPACKED = 8

SCAN_BYTES = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_OPEN_BYTES = "spark.sql.files.openCostInBytes"
_PLANNED_BROADCAST = "spark.sql.autoBroadcastJoinThreshold"
_MEASURED_BROADCAST = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def estimated_bytes(rows: DataFrame) -> float:
    """Return the size estimate Spark uses to plan broadcast joins, or infinity if unknown.

    For a scan, this is the selected columns' share of the file size, ignoring filters.
    """
    size_bytes = int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return size_bytes if size_bytes < _IMPLAUSIBLE_BYTES else math.inf


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks per stage."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
        spark.sparkContext.defaultParallelism,
    )


def estimate_task_count(rows: DataFrame, weight: int) -> int:
    """Estimate the task count for a stage that produces up to ``weight`` rows per input row."""
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows)
    if math.isinf(size_bytes):
        return get_parallelism(spark)
    return max(
        math.ceil(size_bytes * weight / TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the largest ``estimated_bytes`` Spark will auto-broadcast (negative if disabled)."""
    return _get_numeric_conf(spark, _PLANNED_BROADCAST, 10 * 2**20)


def get_sized_session(spark: SparkSession, input_bytes: float) -> SparkSession:
    """Return a copy of ``spark`` tuned so that task count, not task size, grows with the input.

    Spark sizes tasks and broadcasts by compressed bytes, which can put many millions of narrow rows
    in a single sort or hash table. The lower limits are set on a separate session, so they still
    apply when a lazy result is evaluated and do not affect other jobs. Limits that are already
    lower are preserved. If the input fits in one task or its size is unknown, ``spark`` itself is
    returned.
    """
    if not TASK_BYTES < input_bytes < math.inf:
        return spark
    limits = {
        SCAN_BYTES: TASK_BYTES,
        SHUFFLE_BYTES: TASK_BYTES,
        _OPEN_BYTES: TASK_BYTES // 32,
    }
    overrides = {
        key: min(limit, _get_numeric_conf(spark, key, limit))
        for key, limit in limits.items()
    }
    min_partitions = math.ceil(input_bytes * _UNPACKED / TASK_BYTES)
    overrides[INITIAL_PARTITIONS] = max(
        min_partitions,
        _get_numeric_conf(spark, INITIAL_PARTITIONS, get_parallelism(spark)),
    )
    overrides[_PLANNED_BROADCAST] = get_broadcast_threshold(spark) // _UNPACKED
    overrides[_MEASURED_BROADCAST] = _get_numeric_conf(
        spark, _MEASURED_BROADCAST, get_broadcast_threshold(spark)
    )

    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (inherited_conf | overrides).items():
        session.conf.set(key, value)
    return session


def _get_numeric_conf(spark: SparkSession, name: str, default: int) -> int:
    """Parse a config value that is either an integer or a byte size such as '8m'."""
    value = spark.conf.get(name, None) or str(default)
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
