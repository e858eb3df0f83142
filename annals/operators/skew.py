"""Skewed key detection and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, rand, xxhash64

from annals.runtime.sizes import estimated_bytes, get_parallelism

# A key is skewed if it reaches roughly this many rows and also exceeds the average partition size.
SKEW_THRESHOLD_CONF = "spark.annals.largeKeyRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 1_000_000

# Expected sample count for a key at the threshold: enough to distinguish skew from sampling noise.
_SAMPLES_PER_SKEWED_KEY = 16
# Minimum size of a skewed key, as a multiple of the average partition size.
_SKEW_FACTOR = 1.25
# Low estimate of a row's size on disk. Inputs too small to contain a skewed key are not scanned.
_MIN_ROW_BYTES = 6


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key can always be processed by a single task."""
    return int(spark.conf.get(SKEW_THRESHOLD_CONF, str(DEFAULT_SKEW_THRESHOLD_ROWS)))


def may_have_skewed_keys(rows: DataFrame, weight: int = 1) -> bool:
    """Return whether the input files are large enough to hold a skewed key. Runs no Spark job."""
    min_bytes = _MIN_ROW_BYTES * get_skew_threshold(rows.sparkSession)
    return estimated_bytes(rows) * max(1, weight) >= min_bytes


def build_skewed_key_filter(
    rows: DataFrame, key: Sequence[str], event: str | None = None, weight: int = 1
) -> Column | None:
    """Build a predicate matching rows with skewed keys, or return ``None`` if there are none.

    There are always fewer skewed keys than tasks. If ``event`` is set, only distinct values of that
    column are counted per key. Each row represents ``weight`` rows of work. Key sizes are estimated
    from a small uniform sample, in one scan of only the required columns. The predicate affects
    only how work is distributed, so a misclassified key cannot change the results.
    """
    if not may_have_skewed_keys(rows, weight):
        return None
    spark = rows.sparkSession
    min_rows = get_skew_threshold(spark) / max(1, weight)
    key_hash = xxhash64(*key)
    random_value = (
        rand(seed=0) if event is None else xxhash64(*key, event) / 2.0**64 + 0.5
    )
    hashed = rows.select(key_hash.alias("key_hash"), random_value.alias("draw"))
    sample = hashed.filter(col("draw") <= _SAMPLES_PER_SKEWED_KEY / min_rows)
    key_counts = (
        (sample if event is None else sample.distinct()).rollup("key_hash").count()
    )

    # Collect only the rollup total (under a null key) and at most one key per task to the driver.
    num_tasks = get_parallelism(spark)
    frequent = key_counts.filter(col("count") >= _SAMPLES_PER_SKEWED_KEY).orderBy(
        desc("count")
    )
    counts = dict(frequent.limit(num_tasks + 1).coalesce(1).collect())
    avg_per_task = counts.pop(None, 0) / num_tasks
    skewed_hashes = sorted(
        h for h, count in counts.items() if count >= _SKEW_FACTOR * avg_per_task
    )
    return key_hash.isin(skewed_hashes) if skewed_hashes else None


def skew_aware_left_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join file-backed ``facts`` to a lookup with unique keys, without shuffling skewed keys.

    Adaptive query execution detects skew by compressed size, so it misses keys whose rows are
    duplicates. This join instead broadcasts the few lookup rows that match the skewed keys.
    """
    is_skewed = build_skewed_key_filter(facts, [key])
    if is_skewed is None:
        return facts.join(lookup, key, "left")
    skewed_joined = facts.filter(is_skewed).join(
        broadcast(lookup.filter(is_skewed)), key, "left"
    )
    return facts.filter(~is_skewed).join(lookup, key, "left").unionByName(skewed_joined)
