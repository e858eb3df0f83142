"""Type 2 slowly changing dimensions (SCD2), built from periodic snapshots.

A version is a maximal run of an entity's consecutive periods with the same tracked values, using
null-safe equality. Both bounds are inclusive, and a version is open if it ends in the as-of period.
A missing snapshot closes a version. Changes to descriptive (``carry``) columns do not open a new
version; each takes its maximum within the version, so incremental loads and backfills agree.

Snapshots have one row per key and period, so window size is bounded by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from annals.functions.conditions import all_of, indicator


@dataclass(frozen=True)
class Scd2Spec:
    """Column configuration for an SCD2 history table.

    ``period`` names the snapshot period column, which holds the as-of period in a history table.
    """

    key: tuple[str, ...]
    tracked: tuple[str, ...]
    period: str
    start: str
    end: str
    carry: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        """The descriptive and tracked columns."""
        return (*self.carry, *self.tracked)

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns of a version row."""
        return (*self.key, *self.values, self.start, self.end)

    @property
    def in_order(self) -> WindowSpec:
        """A window over each entity's versions, ordered by start period."""
        return Window.partitionBy(*self.key).orderBy(self.start)


def add_change_flags(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add ``previous_<column>`` for each tracked column, and ``change_indicator``.

    The indicator is 1 where a new version starts, except on an entity's first snapshot.
    """
    window = Window.partitionBy(*spec.key).orderBy(spec.period)
    previous_cols = {
        f"previous_{name}": lag(name).over(window) for name in spec.tracked
    }
    change_flag = _flag_run_break(spec, window, spec.period, spec.period)
    return snapshots.withColumns({**previous_cols, "change_indicator": change_flag})


def add_run_ids(snapshots: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Add the change flags and ``run_id``, which numbers an entity's unchanged runs from 0."""
    window = Window.partitionBy(*spec.key).orderBy(spec.period)
    run_id = F.sum("change_indicator").over(window)
    return add_change_flags(snapshots, spec).withColumn("run_id", run_id)


def merge_adjacent(intervals: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Merge adjacent intervals with equal tracked values. The intervals must not overlap."""
    window = spec.in_order
    run_id = F.sum(_flag_run_break(spec, window, spec.start, spec.end)).over(window)
    runs = intervals.withColumn("run_id", run_id).groupBy(
        *spec.key, "run_id", *spec.tracked
    )
    versions = runs.agg(
        *[F.max(name).alias(name) for name in spec.carry],
        F.min(spec.start).alias(spec.start),
        F.max(spec.end).alias(spec.end),
    )
    return versions.select(*spec.columns)


def scd2_backfill(snapshots: DataFrame, spec: Scd2Spec, as_of: int) -> DataFrame:
    """Build the full history from all snapshots through ``as_of``, in a single shuffle."""
    period = col(spec.period)
    intervals = snapshots.filter(period <= as_of).withColumns(
        {spec.start: period, spec.end: period}
    )
    return merge_adjacent(intervals, spec).withColumn(spec.period, lit(as_of))


def scd2_expand(versions: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Explode each version into one row per ``period`` it covers (the inverse of a backfill)."""
    return versions.withColumn(spec.period, explode(sequence(spec.start, spec.end)))


def scd2_rewind(history: DataFrame, spec: Scd2Spec, as_of: Column | int) -> DataFrame:
    """Roll the history back to ``as_of``, dropping later versions and capping end periods."""
    as_of = lit(as_of)
    started = history.filter(col(spec.start) <= as_of)
    return started.withColumns({spec.end: least(spec.end, as_of), spec.period: as_of})


def scd2_as_of_periods(
    intervals: DataFrame, spec: Scd2Spec, as_of: Sequence[int]
) -> DataFrame:
    """Build a point-in-time history for each ``as_of`` period from unmerged intervals.

    Rewinding merged versions could leak descriptive values from a later period.
    """
    replicated = intervals.withColumn("_as_of", explode(lit(list(as_of))))
    per_period_spec = replace(spec, key=(*spec.key, spec.period))
    return merge_adjacent(scd2_rewind(replicated, spec, col("_as_of")), per_period_spec)


def scd2_split(
    history: DataFrame, spec: Scd2Spec, as_of: int
) -> tuple[DataFrame, DataFrame]:
    """Split the history stored for period ``as_of`` into open and closed versions."""
    versions = history.filter(col(spec.period) == as_of).select(*spec.columns)
    return versions.filter(col(spec.end) == as_of), versions.filter(
        col(spec.end) < as_of
    )


def scd2_step(
    history: DataFrame, snapshots: DataFrame, spec: Scd2Spec, period: int
) -> DataFrame:
    """Incrementally merge the snapshot for ``period`` into the previous period's history.

    Closed versions are not shuffled. A single join extends, closes and opens versions.
    """
    open_versions, closed_versions = scd2_split(history, spec, period - 1)
    joined = _join_old_and_new(
        open_versions, snapshots.filter(col(spec.period) == period), spec, "full"
    )
    output_versions = (
        when(isnull("old"), array(_build_new_version(spec)))
        .when(isnull("new"), array("old"))
        .when(_is_unchanged(spec), array(_build_extended_version(spec)))
        .otherwise(array("old", _build_new_version(spec)))
    )
    updated = joined.select(*spec.key, inline(output_versions))
    return updated.unionByName(closed_versions).withColumn(spec.period, lit(period))


def scd2_change_kinds(history: DataFrame, spec: Scd2Spec, as_of: int) -> DataFrame:
    """Add ``change_kind`` to the history for ``as_of``, classifying that period's changes.

    A version is 'historical' (already closed), 'closed' (its entity changed), 'vanished' (its
    entity has no snapshot), 'extended', 'changed' (it replaces a closed version) or 'new'.
    """
    start, end = col(spec.start), col(spec.end)
    has_two_versions = count("*").over(Window.partitionBy(*spec.key)) == 2
    kind = (
        when(end < as_of, when(has_two_versions, "closed").otherwise("vanished"))
        .when(start < as_of, "extended")
        .otherwise(when(has_two_versions, "changed").otherwise("new"))
    )
    historical = history.filter(end < as_of - 1).withColumn(
        "change_kind", lit("historical")
    )
    return (
        history.filter(end >= as_of - 1)
        .withColumn("change_kind", kind)
        .unionByName(historical)
    )


def scd2_extend_unchanged(
    open_versions: DataFrame, snapshot: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Return the unchanged open versions, with their end extended to the snapshot's period."""
    unchanged = _join_old_and_new(open_versions, snapshot, spec, "inner").filter(
        _is_unchanged(spec)
    )
    return unchanged.select(*spec.key, inline(array(_build_extended_version(spec))))


def scd2_close_and_open(
    open_versions: DataFrame, snapshot: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Return two rows per changed entity: its unmodified old version and its new version."""
    changed = _join_old_and_new(open_versions, snapshot, spec, "inner").filter(
        ~_is_unchanged(spec)
    )
    return changed.select(*spec.key, inline(array("old", _build_new_version(spec))))


def scd2_new_keys(
    open_versions: DataFrame, snapshot: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Create a single-period version for each entity in the snapshot that has no open version."""
    new_rows = snapshot.join(open_versions, list(spec.key), "left_anti")
    period = col(spec.period)
    return new_rows.withColumns({spec.start: period, spec.end: period}).select(
        *spec.columns
    )


def scd2_change_feed(
    open_versions: DataFrame, snapshot: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Return one row per new or changed entity, with its new and previous (``old_*``) values."""
    joined = _join_old_and_new(open_versions, snapshot, spec, "right")
    return joined.filter(isnull("old") | ~_is_unchanged(spec)).select(
        *spec.key,
        *_fields("new", spec.values),
        col("new")[spec.period].alias(spec.end),
        *[
            col("old")[name].alias(f"old_{name}")
            for name in (spec.start, *spec.tracked)
        ],
    )


def _flag_run_break(
    spec: Scd2Spec, window: WindowSpec, start_col: str, end_col: str
) -> Column:
    """Return 1 after a gap or a change in tracked values, else 0. An entity's first row is 0."""
    prev_end = lag(end_col).over(window).cast("bigint")
    is_unchanged = all_of(
        col(name).eqNullSafe(lag(name).over(window)) for name in spec.tracked
    )
    return indicator(
        prev_end.isNotNull() & ~(is_unchanged & (col(start_col) == prev_end + 1))
    )


def _join_old_and_new(
    open_versions: DataFrame, snapshot: DataFrame, spec: Scd2Spec, how: str
) -> DataFrame:
    """Join each key's open version (struct ``old``) to its snapshot row (struct ``new``)."""
    old = open_versions.select(
        *spec.key, struct(*spec.values, spec.start, spec.end).alias("old")
    )
    new = snapshot.select(*spec.key, struct(*spec.values, spec.period).alias("new"))
    return old.join(new, list(spec.key), how)


def _fields(struct_col: str, names: tuple[str, ...]) -> list[Column]:
    return [col(struct_col)[name].alias(name) for name in names]


def _is_unchanged(spec: Scd2Spec) -> Column:
    return all_of(
        col("old")[name].eqNullSafe(col("new")[name]) for name in spec.tracked
    )


def _build_new_version(spec: Scd2Spec) -> Column:
    period = col("new")[spec.period]
    return struct(
        *_fields("new", spec.values), period.alias(spec.start), period.alias(spec.end)
    )


def _build_extended_version(spec: Scd2Spec) -> Column:
    return struct(
        *[greatest(f"old.{name}", f"new.{name}").alias(name) for name in spec.carry],
        *_fields("old", (*spec.tracked, spec.start)),
        col("new")[spec.period].alias(spec.end),
    )
