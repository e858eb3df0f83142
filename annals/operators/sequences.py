"""Running totals, rolling windows, streaks and value runs over a ``Timeline``.

Every operator is exact for keys of any size. Each computes ``local`` window columns within a slice,
defines the ``carry`` values needed from other slices, and combines the two. When no key is skewed
the carry is null, and the computation reduces to a single regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from annals.functions.conditions import indicator, null_to_zero
from annals.functions.windows import trailing_sum
from annals.operators.skew import get_skew_threshold
from annals.operators.timeline import Timeline

_BLOCKS_PER_LARGE_KEY = 8


def running_totals(timeline: Timeline, **measures: Column) -> DataFrame:
    """Add the cumulative sum of each measure per key, treating nulls as 0."""
    local = timeline.rows.withColumns(
        {
            name: F.sum(null_to_zero(value)).over(timeline.so_far)
            for name, value in measures.items()
        }
    )
    carry = {
        f"_{name}_before": F.sum(name).over(timeline.earlier_slices)
        for name in measures
    }
    totals = {name: col(name) + null_to_zero(f"_{name}_before") for name in measures}
    return timeline.with_carry(local, carry).withColumns(totals).drop(*carry)


def add_row_number(timeline: Timeline) -> DataFrame:
    """Add ``position``, the 1-based row number within each key."""
    if not timeline.is_sliced:
        return running_totals(timeline, position=lit(1))
    unskewed, skewed = timeline.split()
    return add_row_number(unskewed).unionByName(skewed)


def add_first_row_measure(
    timeline: Timeline, output_col: str, measure: Column
) -> DataFrame:
    """Add a group-level measure that is set on each key's first row and is 0 on all other rows.

    Summing it counts the measure once per key, even if the first row has exact duplicates.
    """
    first_row_value = when(col("position") == 1, measure).otherwise(0)
    return (
        add_row_number(timeline)
        .withColumn(output_col, first_row_value)
        .drop("position")
    )


def with_lookback(
    timeline: Timeline,
    lookback: int,
    build_cols: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add ``position`` and window columns that read at most ``lookback`` preceding rows.

    ``build_cols`` receives the ordered window to use. Sliced keys are regrouped into equal-sized
    blocks, each prefixed with a copy of the preceding ``lookback`` rows.
    """
    if not timeline.is_sliced:
        return add_row_number(timeline).withColumns(dict(build_cols(timeline.in_slice)))
    unskewed, skewed = timeline.split()
    block_size = max(
        get_skew_threshold(timeline.rows.sparkSession) // _BLOCKS_PER_LARGE_KEY,
        lookback,
        1,
    )
    source_block = expr(f"position div {block_size}")
    last_overlap_block = expr(f"(position + {lookback}) div {block_size}")
    replicated = skewed.withColumn(
        "_block", explode(sequence(source_block, last_overlap_block))
    )
    window = Window.partitionBy(*timeline.key, "_block").orderBy("position")
    computed = replicated.withColumns(dict(build_cols(window))).filter(
        col("_block") == source_block
    )
    return with_lookback(unskewed, lookback, build_cols).unionByName(
        computed.drop("_block")
    )


def add_rolling_sums(
    timeline: Timeline, window_size: int, **measures: Column
) -> DataFrame:
    """Add each measure's sum over the current row and up to ``window_size - 1`` preceding rows.

    Also adds ``position`` and ``stretch_start``, the last order column of the window's first row.
    """
    if window_size < 1:
        raise ValueError(f"a stretch has at least one row, not {window_size}")

    def build_rolling_cols(window: WindowSpec) -> dict[str, Column]:
        sums = {
            name: trailing_sum(value, window.rowsBetween, 1 - window_size, 0)
            for name, value in measures.items()
        }
        event_col = timeline.order[-1]
        first_event = first(event_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_partial = col("position") < window_size
        start = when(is_partial, first_event).otherwise(
            lag(event_col, window_size - 1).over(window)
        )
        return {**sums, "stretch_start": start}

    return with_lookback(timeline, window_size - 1, build_rolling_cols)


def find_max_rolling_sums(
    timeline: Timeline, window_size: int, measure: Column
) -> DataFrame:
    """Return each key's rolling window with the highest ``total``, taking the earliest on ties.

    Includes ``stretch_rows``, ``stretch_start`` and the order columns of the window's last row.
    """
    ranking = struct(
        "total",
        expr("-position AS earliness"),
        least("position", lit(window_size)).alias("stretch_rows"),
        "stretch_start",
        *timeline.order,
    )
    by_key = add_rolling_sums(timeline, window_size, total=measure).groupBy(
        *timeline.key
    )
    return (
        by_key.agg(F.max(ranking).alias("best"))
        .select(*timeline.key, "best.*")
        .drop("earliness")
    )


def add_streak_ids(timeline: Timeline, condition: Column) -> DataFrame:
    """Add ``passed``, ``streak_id`` and ``streak_so_far``.

    The ID is the key's running count of failing rows, so each failing row starts a group that
    includes the passing rows after it. ``streak_so_far`` is the running count of those passing
    rows. Rows where ``condition`` is null are dropped and do not break a streak.
    """
    passed = col("passed")
    # Streak length is the running pass count minus its value at the most recent failure.
    local = (
        timeline.rows.withColumn("passed", condition)
        .filter(passed.isNotNull())
        .withColumns(
            {
                "streak_id": count_if(~passed).over(timeline.so_far),
                "_passes": count_if(passed).over(timeline.so_far),
            }
        )
        .withColumn(
            "_broken_at", F.max(when(~passed, col("_passes"))).over(timeline.so_far)
        )
    )
    earlier_slices = timeline.earlier_slices
    passes_before = null_to_zero(F.sum("_passes").over(earlier_slices))
    passes_at_last_failure = F.max(passes_before + col("_broken_at")).over(
        earlier_slices
    )
    carry = {
        "_failures_before": F.sum("streak_id").over(earlier_slices),
        "_streak_before": passes_before - null_to_zero(passes_at_last_failure),
    }
    # Rows before a slice's first failure continue the previous slice's final streak.
    streak_offset = coalesce("_broken_at", -null_to_zero("_streak_before"))
    labelled = timeline.with_carry(local, carry).withColumns(
        {
            "streak_id": col("streak_id") + null_to_zero("_failures_before"),
            "streak_so_far": col("_passes") - streak_offset,
        }
    )
    return labelled.drop("_passes", "_broken_at", *carry)


def aggregate_streaks(timeline: Timeline, condition: Column) -> DataFrame:
    """Aggregate to one row per key and ``streak_id``.

    ``streak_length`` counts the group's passing rows and may be 0; ``group_rows`` also counts the
    failing row that starts it. Each order column is returned as ``first_<column>`` for the first
    passing row, and as ``opening_<column>`` and ``last_<column>`` for the group's first and last
    rows.
    """
    position = col("streak_so_far")
    groups = add_streak_ids(timeline, condition).groupBy(*timeline.key, "streak_id")
    return groups.agg(
        count_if("passed").alias("streak_length"),
        count("*").alias("group_rows"),
        *[min_by(name, position).alias(f"opening_{name}") for name in timeline.order],
        *[
            F.max(when(position == 1, col(name))).alias(f"first_{name}")
            for name in timeline.order
        ],
        *[max_by(name, position).alias(f"last_{name}") for name in timeline.order],
    )


def get_longest_streak(timeline: Timeline, condition: Column) -> DataFrame:
    """Return each key's longest streak from ``aggregate_streaks``, taking the earliest on ties.

    Also includes ``events`` (the key's row count), ``latest_event`` (the last order column of its
    last row), ``current_streak`` (the streak length at that row) and ``largest_group`` (the maximum
    group size, counting the failing row that precedes a streak).
    """
    boundary_cols = [
        f"{prefix}_{name}" for prefix in ("first", "last") for name in timeline.order
    ]
    ranking = struct(
        "streak_length",
        (-col("streak_id")).alias("earliness"),
        "streak_id",
        *boundary_cols,
    )
    by_key = aggregate_streaks(timeline, condition).groupBy(*timeline.key)
    summary = by_key.agg(
        F.max(ranking).alias("longest"),
        F.sum("group_rows").alias("events"),
        max_by(boundary_cols[-1], "streak_id").alias("latest_event"),
        max_by("streak_length", "streak_id").alias("current_streak"),
        F.max("group_rows").alias("largest_group"),
    )
    return summary.select("*", "longest.*").drop("longest", "earliness")


def get_streak_history(timeline: Timeline, condition: Column) -> DataFrame:
    """Return all non-empty streaks from ``aggregate_streaks``.

    ``is_current`` flags the streak that includes the key's last row, and ``is_record`` flags
    streaks longer than all of the key's earlier streaks.
    """
    # Treat the groups as a new timeline, ordered by each group's first row.
    order_cols = {name: col(f"opening_{name}") for name in timeline.order}
    groups = timeline.over(
        aggregate_streaks(timeline, condition).withColumns(order_cols)
    )
    local = groups.rows.withColumns(
        {
            "_best": F.max("streak_length").over(groups.before),
            "_followed": lead(lit(True)).over(groups.in_slice),
        }
    )
    carry = {
        "_earlier_best": F.max(greatest("_best", "streak_length")).over(
            groups.earlier_slices
        ),
        "_slice_followed": lead(lit(True)).over(groups.slices),
    }
    flagged = groups.with_carry(local, carry).withColumns(
        {
            "is_current": coalesce("_followed", "_slice_followed").isNull(),
            "is_record": col("streak_length")
            > greatest("_best", "_earlier_best", lit(0)),
        }
    )
    return flagged.filter(col("streak_length") > 0).drop(
        "_best", "_followed", *carry, *order_cols
    )


def collapse_value_runs(timeline: Timeline, value_cols: Sequence[str]) -> DataFrame:
    """Collapse each key's consecutive rows with equal values (null-safe) into one row per run.

    Returns ``run_no`` (1-based), ``run_rows``, the value columns, and ``run_start`` and ``run_end``
    (the minimum and maximum of the first order column). ``next`` describes the row after the run
    as a struct of ``at`` (that order column) and ``value``; it is null for the key's last run.
    """
    order_col = timeline.order[0]
    current_row = struct(col(order_col).alias("at"), struct(*value_cols).alias("value"))

    def is_run_end(next_row: Column) -> Column:
        return next_row["value"] != struct(*value_cols)

    # Derive the run number from the count of runs that ended before the current row.
    local = timeline.rows.withColumns(
        {
            "next": lead(current_row).over(timeline.in_slice),
            "_slice_head": first(current_row).over(timeline.so_far),
        }
    ).withColumn("_ended", count_if(is_run_end(col("next"))).over(timeline.before))
    # Whether a slice's last row ends a run depends on the first row of the next slice.
    next_slice_head = lead("_slice_head").over(timeline.slices)
    runs_ended_in_slice = col("_ended") + indicator(is_run_end(next_slice_head))
    carry = {
        "_next_head": next_slice_head,
        "_ended_before": F.sum(runs_ended_in_slice).over(timeline.earlier_slices),
    }
    labelled = timeline.with_carry(local, carry).withColumns(
        {
            "run_no": col("_ended") + null_to_zero("_ended_before") + 1,
            "next": coalesce("next", "_next_head"),
        }
    )
    return labelled.groupBy(*timeline.key, "run_no", *value_cols).agg(
        count("*").alias("run_rows"),
        F.min(order_col).alias("run_start"),
        F.max(order_col).alias("run_end"),
        F.max(when(is_run_end(col("next")), col("next"))).alias("next"),
    )
