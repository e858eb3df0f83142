"""Tests for concurrent job execution."""

from __future__ import annotations

from threading import Barrier

import pytest

from annals.runtime.concurrency import run_concurrently
from tests.support import Interrupted


def test_jobs_run_concurrently_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(2, timeout=60)
    observed_owners = []

    def job():
        start_barrier.wait()
        observed_owners.append(sc.getLocalProperty("owner"))

    sc.setLocalProperty("owner", "caller")
    run_concurrently(spark, job, job)
    assert observed_owners == ["caller", "caller"]


def test_failure_is_raised_after_other_jobs_finish(spark):
    counts = []

    def failing_job():
        raise Interrupted

    with pytest.raises(Interrupted):
        run_concurrently(
            spark, failing_job, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
