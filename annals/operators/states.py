"""Lifecycle state tracking: classify entities as new, continued, lapsed or returned.

Once an entity is first seen, it has a ledger row for every period. Each row holds its first-seen
period, its last active period, the list of its active periods and its state:

=====================  ==========  =============
previously active      flag true   flag false
=====================  ==========  =============
not seen before        new         unknown
the previous period    continued   lapsed
an earlier period      returned    stayed lapsed
seen, never active     unknown     unknown
=====================  ==========  =============

A period with no rows, or only null flags, is unknown. If flags conflict, true takes precedence.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    sequence,
    sort_array,
    try_element_at,
    when,
)

from annals.functions.conditions import all_not_null
from annals.functions.lists import concat_arrays


class StateLabels(NamedTuple):
    """The label written to the ledger for each state."""

    new: str
    continued: str
    lapsed: str
    returned: str
    stayed_lapsed: str
    unknown: str


@dataclass(frozen=True)
class LifecycleSpec:
    """Input columns (``key``, ``period``, ``flag``), state labels and ledger output columns."""

    key: tuple[str, ...]
    period: str
    flag: str
    labels: StateLabels
    as_of: str
    first_listed: str
    last_active: str
    state: str
    active_periods: str


def aggregate_period_flags(
    activity: DataFrame, spec: LifecycleSpec, start: int, end: int
) -> DataFrame:
    """Return one flag per key and period: true if any is true, null if all are null, else false."""
    filtered = _filter_activity(activity, spec, start, end)
    return filtered.groupBy(*spec.key, spec.period).agg(
        F.max(spec.flag).alias(spec.flag)
    )


def summarize_activity(
    activity: DataFrame, spec: LifecycleSpec, start: int, end: int
) -> DataFrame:
    """Aggregate activity to one row per key, from which all of its states can be derived.

    Each row holds ``listed_from`` and the arrays ``active_in`` (ascending) and ``inactive_in``, so
    its size is bounded by the number of periods. As a plain aggregation, it also works on streams.
    """
    period = col(spec.period)
    flag = col(spec.flag)
    by_key = _filter_activity(activity, spec, start, end).groupBy(*spec.key)
    return by_key.agg(
        F.min(period).alias("listed_from"),
        sort_array(collect_set(when(flag, period))).alias("active_in"),
        collect_set(when(~flag, period)).alias("inactive_in"),
    )


def get_states_as_of(
    summary: DataFrame, spec: LifecycleSpec, period: Column | int
) -> DataFrame:
    """Derive the ledger rows for ``period`` from the output of ``summarize_activity``."""
    period = lit(period)
    flag = when(array_contains("active_in", period), True).when(
        array_contains("inactive_in", period), False
    )
    entities = summary.filter(col("listed_from") <= period).select(
        *spec.key,
        period.alias(spec.as_of),
        col("listed_from").alias(spec.first_listed),
        F.filter("active_in", lambda active: active < period).alias(
            spec.active_periods
        ),
        flag.alias(spec.flag),
    )
    return _build_ledger_rows(entities, spec)


def backfill_states(
    activity: DataFrame, spec: LifecycleSpec, start: int, end: int
) -> DataFrame:
    """Build the ledger from ``start`` to ``end`` in one shuffle; equivalent to incremental runs."""
    periods = explode(sequence("listed_from", lit(end)))
    summary = summarize_activity(activity, spec, start, end).withColumn(
        "_as_of", periods
    )
    return get_states_as_of(summary, spec, col("_as_of"))


def advance_states(
    previous: DataFrame | None, activity: DataFrame, spec: LifecycleSpec, period: int
) -> DataFrame:
    """Advance the previous period's ledger to ``period``. Pass ``None`` for the initial load."""
    flags = aggregate_period_flags(activity, spec, period, period).drop(spec.period)
    if previous is None:
        null_value = lit(None)
        entities = flags.withColumns(
            {
                spec.first_listed: null_value,
                spec.active_periods: null_value.cast("array<int>"),
            }
        )
    else:
        history = previous.select(*spec.key, spec.first_listed, spec.active_periods)
        entities = history.join(flags, list(spec.key), "full")
    first_listed = coalesce(spec.first_listed, lit(period))
    entities = entities.withColumns(
        {spec.as_of: lit(period), spec.first_listed: first_listed}
    )
    return _build_ledger_rows(entities, spec)


def classify_state(
    labels: StateLabels, flag: Column, is_first: Column, idle_periods: Column
) -> Column:
    """Return the state label for an activity flag.

    ``idle_periods`` counts the full periods since the last active one, and is null if there is none.
    """
    return (
        when(is_first & flag, labels.new)
        .when((idle_periods == 0) & flag, labels.continued)
        .when((idle_periods == 0) & ~flag, labels.lapsed)
        .when((idle_periods > 0) & flag, labels.returned)
        .when((idle_periods > 0) & ~flag, labels.stayed_lapsed)
        .otherwise(labels.unknown)
    )


def _filter_activity(
    activity: DataFrame, spec: LifecycleSpec, start: int, end: int
) -> DataFrame:
    return activity.filter(
        all_not_null(*spec.key) & col(spec.period).between(start, end)
    )


def _build_ledger_rows(entities: DataFrame, spec: LifecycleSpec) -> DataFrame:
    """Build ledger rows from each key's current flag and prior active periods."""
    period = col(spec.as_of)
    flag = col(spec.flag)
    prior_periods = col(spec.active_periods)
    prev_active = try_element_at(prior_periods, lit(-1))
    is_first = col(spec.first_listed) == period
    active_periods = concat_arrays(
        when(prev_active.isNotNull(), prior_periods), when(flag, array(period))
    )
    return entities.select(
        *spec.key,
        spec.as_of,
        spec.first_listed,
        when(flag, period).otherwise(prev_active).alias(spec.last_active),
        classify_state(spec.labels, flag, is_first, period - prev_active - 1).alias(
            spec.state
        ),
        active_periods.alias(spec.active_periods),
    )
