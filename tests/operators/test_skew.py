"""Test skewed key detection."""

from __future__ import annotations

import pytest

from annals.operators.skew import SKEW_THRESHOLD_CONF, build_skewed_key_filter
from annals.runtime.session import settings


@pytest.fixture
def large(spark):
    """Return a function that finds skewed keys in 100,000 rows (30% 'copied', 30% null, 1% 'busy')."""
    df = spark.range(100_000).selectExpr(
        """CASE WHEN id < 30000 THEN 'copied' WHEN id < 60000 THEN NULL WHEN id < 61000 THEN 'busy'
                ELSE string(id) END AS key""",
        "greatest(id, 30000) AS event",
    )

    def find_skewed_keys(skew_threshold, **options):
        with settings(spark, {SKEW_THRESHOLD_CONF: skew_threshold}):
            is_skewed = build_skewed_key_filter(df, ["key"], **options)
        if is_skewed is None:
            return set()
        return {
            row.key for row in df.filter(is_skewed).select("key").distinct().collect()
        }

    return find_skewed_keys


def test_skewed_key_exceeds_threshold_and_average_rows_per_task(large):
    assert large(500) == {"copied", None}
    assert large(120_000) == set()


def test_duplicate_events_are_counted_once(large):
    assert large(500, event="event") == {None}


def test_weight_scales_effective_row_count(large):
    assert large(120_000, weight=50) == {"copied", None}


def test_small_input_is_not_scanned(spark):
    unreadable_df = spark.range(1000).selectExpr(
        "string(raise_error('scanned')) AS key"
    )
    assert build_skewed_key_filter(unreadable_df, ["key"]) is None
