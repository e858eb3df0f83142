"""Cumulative tables that hold each entity's full history as of each period.

An entity has a snapshot in every period from its first fact onwards. Each snapshot flags whether
the period has facts. It carries forward the running fact count, an optional fact list, the band of
the latest period with a measure, and the latest non-null value of each descriptive column.

Facts are always aggregated to one row per entity and period first, so window sizes are bounded by
the number of periods, regardless of an entity's fact count. Only the list, which is a single
value, grows with that count. Jobs that do not need it use ``without_items``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from annals.functions.bands import Bands, classify_band
from annals.functions.conditions import all_not_null, null_to_zero
from annals.functions.lists import collect_sorted, concat_arrays
from annals.operators.skew import build_skewed_key_filter
from annals.runtime.sizes import get_parallelism


@dataclass(frozen=True)
class ItemListSpec:
    """Column name, struct fields and within-period sort order of the nested fact list."""

    name: str
    fields: tuple[str, ...]
    order: tuple[str, ...] = ()


@dataclass(frozen=True)
class CumulativeSpec:
    """Definition of a cumulative table.

    ``key``, ``period``, ``measure`` and ``carry`` name columns of the facts; periods are
    consecutive integers. ``as_of``, ``band``, ``active`` and ``count`` name columns of the
    snapshots.
    """

    key: tuple[str, ...]
    period: str
    measure: str
    bands: Bands
    band: str
    as_of: str
    active: str = "is_active"
    count: str = "fact_count"
    carry: tuple[str, ...] = ()
    items: ItemListSpec | None = None

    def without_items(self) -> CumulativeSpec:
        """Return a copy without the fact list, the only part that grows with an entity's facts."""
        return replace(self, items=None)

    @property
    def carried(self) -> tuple[str, ...]:
        """Columns that are forward-filled with their latest non-null value."""
        return (*self.carry, self.band)

    @property
    def values(self) -> tuple[str, ...]:
        """Columns that are carried forward into inactive periods."""
        return (*self.carried, self.count, *([self.items.name] if self.items else []))


def aggregate_by_period(facts: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Aggregate facts by key and period into the measure's ``mean``, its band, a count and a list.

    Descriptive columns take their maximum value. Facts with a null key or period are dropped.
    """
    aggregates = [
        *[F.max(name).alias(name) for name in spec.carry],
        avg(spec.measure).alias("mean"),
        classify_band(F.sum(spec.measure), spec.bands, F.count(spec.measure)).alias(
            spec.band
        ),
        F.count("*").alias(spec.count),
    ]
    if item_spec := spec.items:
        aggregates.append(
            collect_sorted(item_spec.fields, item_spec.order).alias(item_spec.name)
        )
    valid_facts = facts.filter(all_not_null(*spec.key, spec.period))
    return valid_facts.groupBy(*spec.key, spec.period).agg(*aggregates)


def cumulate_seed(facts: DataFrame, spec: CumulativeSpec, period: int) -> DataFrame:
    """Build the initial snapshot for every key with facts in ``period``, ignoring earlier facts."""
    return _select_snapshot_columns(
        _aggregate_period_range(facts, spec, period, period), spec, lit(period)
    )


def cumulate_step(
    previous_snapshot: DataFrame, facts: DataFrame, spec: CumulativeSpec, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` from the previous snapshot and that period's facts only."""
    previous_df = previous_snapshot.select(*spec.key, *spec.values)
    previous_df = previous_df.withColumnsRenamed(
        {name: f"_old_{name}" for name in spec.values}
    )
    merged_cols = {name: coalesce(name, f"_old_{name}") for name in spec.carried}
    merged_cols[spec.count] = null_to_zero(f"_old_{spec.count}") + null_to_zero(
        spec.count
    )
    if item_spec := spec.items:
        merged_cols[item_spec.name] = concat_arrays(
            col(f"_old_{item_spec.name}"), col(item_spec.name)
        )
    joined_df = previous_df.join(
        _aggregate_period_range(facts, spec, period, period), list(spec.key), "full"
    )
    return _select_snapshot_columns(
        joined_df.withColumns(merged_cols), spec, lit(period)
    )


def cumulate_as_of(
    facts: DataFrame, spec: CumulativeSpec, first_period: int, period: int
) -> DataFrame:
    """Build only the snapshot for ``period``, directly from the facts since ``first_period``."""
    return _aggregate_snapshots(
        _aggregate_period_range(facts, spec, first_period, period).withColumn(
            "_as_of", lit(period)
        ),
        spec,
    )


def cumulate_backfill(
    facts: DataFrame,
    spec: CumulativeSpec,
    first_period: int,
    last_period: int,
    spread_busy: bool = True,
) -> DataFrame:
    """Backfill every snapshot in the range, equivalent to a seed followed by incremental steps.

    The lists repeat each fact once per later period, but they are built after the last shuffle, so
    one task builds all snapshots of an entity. ``spread_busy`` first scans for skewed keys that
    are too large for one task and distributes their snapshots across tasks.
    """
    if not (spec.items and spread_busy):
        return _backfill_per_entity(facts, spec, first_period, last_period)
    num_periods = last_period - first_period + 1
    is_skewed = build_skewed_key_filter(facts, spec.key, weight=num_periods)
    # Collecting facts into per-period lists does not shrink them, so partition by entity directly.
    unskewed_facts = facts if is_skewed is None else facts.filter(~is_skewed)
    unskewed_snapshots = _backfill_per_entity(
        unskewed_facts.repartition(*spec.key), spec, first_period, last_period
    )
    if is_skewed is None:
        return unskewed_snapshots

    as_of_periods = explode(sequence(spec.period, lit(last_period)))
    exploded_df = _aggregate_period_range(
        facts.filter(is_skewed), spec, first_period, last_period
    ).withColumn("_as_of", as_of_periods)
    num_partitions = max(num_periods, get_parallelism(facts.sparkSession))
    skewed_snapshots = _aggregate_snapshots(
        exploded_df.repartition(num_partitions, *spec.key, "_as_of"), spec
    )
    return skewed_snapshots.unionByName(unskewed_snapshots)


def cumulate_spans(
    facts: DataFrame,
    spec: CumulativeSpec,
    first_period: int,
    last_period: int,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Backfill the carried columns, collapsing consecutive inactive snapshots into one row.

    Rows are valid from ``start_col`` to ``end_col`` inclusive, so the row count scales with the
    number of active periods rather than the length of the range.
    """

    def build_span(is_active: bool, start: Column, end: Column) -> Column:
        return struct(
            lit(is_active).alias(spec.active),
            start.alias(start_col),
            end.alias(end_col),
        )

    period = col(spec.period)
    spans = array(
        build_span(True, period, period), build_span(False, period + 1, col("_until"))
    )
    active_df = _build_active_snapshots(
        facts, spec.without_items(), first_period, last_period
    )
    return active_df.select(*spec.key, *spec.carried, inline(spans)).filter(
        col(start_col) <= col(end_col)
    )


def _aggregate_period_range(
    facts: DataFrame, spec: CumulativeSpec, first_period: int, last_period: int
) -> DataFrame:
    return aggregate_by_period(
        facts.filter(col(spec.period).between(first_period, last_period)), spec
    )


def _build_active_snapshots(
    facts: DataFrame, spec: CumulativeSpec, first_period: int, last_period: int
) -> DataFrame:
    """Build snapshots for the periods with facts, each listing only its own period's facts.

    ``_until`` is the last period that a snapshot is carried forward to.
    """
    entity_window = Window.partitionBy(*spec.key).orderBy(spec.period)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _aggregate_period_range(facts, spec, first_period, last_period).withColumns(
        {
            **{
                name: last(name, ignorenulls=True).over(running_window)
                for name in spec.carried
            },
            spec.count: F.sum(spec.count).over(running_window),
            "_until": lead(spec.period, default=last_period + 1).over(entity_window)
            - 1,
        }
    )


def _backfill_per_entity(
    facts: DataFrame, spec: CumulativeSpec, first_period: int, last_period: int
) -> DataFrame:
    active_df = _build_active_snapshots(facts, spec, first_period, last_period)
    if item_spec := spec.items:
        # Each snapshot's list is a prefix of its entity's full list.
        snapshot = struct(spec.period, "_until", *spec.carried, spec.count)
        active_df = (
            active_df.groupBy(*spec.key)
            .agg(_concat_period_lists(spec), collect_list(snapshot).alias("_active"))
            .select(*spec.key, item_spec.name, inline("_active"))
            .withColumn(item_spec.name, F.slice(item_spec.name, 1, spec.count))
        )
    dense_df = active_df.withColumn("_as_of", explode(sequence(spec.period, "_until")))
    return _select_snapshot_columns(dense_df, spec, col("_as_of"))


def _aggregate_snapshots(period_df: DataFrame, spec: CumulativeSpec) -> DataFrame:
    """Combine per-period aggregates into one snapshot per key and ``_as_of``."""
    aggregates = [
        F.max(spec.period).alias(spec.period),
        F.sum(spec.count).alias(spec.count),
    ]
    for name in spec.carried:
        non_null_period = when(isnotnull(name), col(spec.period))
        aggregates.append(max_by(name, non_null_period).alias(name))
    if spec.items:
        aggregates.append(_concat_period_lists(spec))
    return _select_snapshot_columns(
        period_df.groupBy(*spec.key, "_as_of").agg(*aggregates), spec, col("_as_of")
    )


def _concat_period_lists(spec: CumulativeSpec) -> Column:
    """Return an aggregate that concatenates the per-period lists in period order."""
    sorted_periods = sort_array(collect_list(struct(spec.period, spec.items.name)))
    return flatten(sorted_periods[spec.items.name]).alias(spec.items.name)


def _select_snapshot_columns(
    df: DataFrame, spec: CumulativeSpec, as_of: Column
) -> DataFrame:
    """Select the snapshot columns. A row is active if its latest facts are in period ``as_of``."""
    is_active = as_of.eqNullSafe(col(spec.period)).alias(spec.active)
    return df.select(*spec.key, *spec.values, is_active, as_of.alias(spec.as_of))
