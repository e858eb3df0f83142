"""Skew-tolerant ordered window functions.

A standard window sorts all rows for a key in a single task. That does not scale for low-cardinality
keys (a few dozen teams across all games) or hot keys (one player with a third of the rows).
``Timeline`` range-partitions skewed keys into ordered *slices*. Operators evaluate their windows
per slice, then adjust the result with a *carry*: values propagated from preceding or following
slices, computed from each slice's last row. For example, a running sum adds the totals of the
preceding slices.

Non-skewed keys use a standard window and incur no slicing overhead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from annals.functions.conditions import null_to_zero
from annals.functions.ordering import ascending
from annals.operators.joins import join_null_safe
from annals.operators.skew import build_skewed_key_filter, may_have_skewed_keys
from annals.runtime.scratch import materialize
from annals.runtime.sizes import get_parallelism

_SLICE, _PLACE = "_slice", "_place"
# Slices are hash-partitioned across tasks. Using several per task helps balance the load.
_SLICES_PER_TASK = 3


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key by ``order``, ascending with nulls last. Create with ``Timeline.of``."""

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_large: Column | None

    @classmethod
    def of(
        cls,
        events: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        raw: DataFrame | None = None,
    ) -> Timeline:
        """Detect skewed keys in ``events`` and partition them into slices.

        The last ``order`` column must be unique within each key, e.g. an event ID. Skew detection
        scans that column and the key once. If ``events`` is the result of joins, pass its source
        rows as ``raw`` to scan those instead.
        """
        is_skewed = build_skewed_key_filter(
            events if raw is None else raw, key, order[-1]
        )
        return cls(events, tuple(key), tuple(order), is_skewed).over(events)

    @classmethod
    def of_reduced(
        cls, events: DataFrame, raw: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Build a timeline from events aggregated from ``raw``, reading ``raw`` only once.

        The events are materialized, checked for skew and sliced, unless ``raw`` is too small to
        contain a skewed key.
        """
        if not may_have_skewed_keys(raw):
            return cls(events, tuple(key), tuple(order), None)
        return cls.of_stored(materialize(events, "events"), key, order)

    @classmethod
    def of_stored(
        cls, events: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> Timeline:
        """Build a timeline from events that are a plain scan and therefore cheap to reread."""
        return cls(
            events,
            tuple(key),
            tuple(order),
            build_skewed_key_filter(events, key, order[-1]),
        )._sliced()

    def over(self, events: DataFrame) -> Timeline:
        """Return a timeline for ``events`` with the same key, ordering and skewed keys."""
        events_df = materialize(events, "events") if self.is_sliced else events
        return replace(self, rows=events_df)._sliced()

    def _sliced(self) -> Timeline:
        if not self.is_sliced:
            return self
        num_partitions = _SLICES_PER_TASK * get_parallelism(self.rows.sparkSession)
        sort_cols = [*self.key, *ascending(*self.order)]
        partitioned_df = self.rows.filter(self.is_large).repartitionByRange(
            num_partitions, *sort_cols
        )
        indexed_df = partitioned_df.sortWithinPartitions(*sort_cols).withColumns(
            {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
        )
        # Spark picks range boundaries by random sampling. Materialize the result so that all
        # readers and task retries see the same slices.
        sliced_df = materialize(indexed_df, "slices")
        non_skewed_df = self.rows.filter(~self.is_large)
        return replace(
            self, rows=non_skewed_df.unionByName(sliced_df, allowMissingColumns=True)
        )

    def split(self) -> tuple[Timeline, DataFrame]:
        """Split a sliced timeline into a non-skewed timeline and skewed rows with ``position``.

        ``position`` is the 1-based row number within each key. It is derived from slice sizes,
        avoiding a window over the rows themselves.
        """
        non_skewed_df = self.rows.filter(isnull(_SLICE)).drop(_SLICE, _PLACE)
        skewed_df = self.rows.filter(isnotnull(_SLICE))
        slice_stats = skewed_df.groupBy(*self.key, _SLICE).agg(
            count("*").alias("_rows"), F.min(_PLACE).alias("_first")
        )
        offset = (
            null_to_zero(F.sum("_rows").over(self.earlier_slices)) + 1 - col("_first")
        )
        indexed_df = skewed_df.withColumn("position", col(_PLACE))
        indexed_df = self._carried(indexed_df, slice_stats, {"_shift": offset})
        numbered_df = indexed_df.withColumn(
            "position", F.expr("position + _shift")
        ).drop("_shift")
        return replace(self, rows=non_skewed_df, is_large=None), numbered_df

    @property
    def is_sliced(self) -> bool:
        """Whether any skewed keys were partitioned into slices."""
        return self.is_large is not None

    @cached_property
    def in_slice(self) -> WindowSpec:
        """Ordered window over one slice, or over all rows of a non-skewed key."""
        partition_cols = (*self.key, _SLICE) if self.is_sliced else self.key
        return Window.partitionBy(*partition_cols).orderBy(*ascending(*self.order))

    @cached_property
    def so_far(self) -> WindowSpec:
        """Window frame from the start of the slice through the current row."""
        return self.in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def before(self) -> WindowSpec:
        """Window frame from the start of the slice through the previous row."""
        return self.in_slice.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def slices(self) -> WindowSpec:
        """Ordered window over the last rows of a key's slices, used to compute carry values."""
        return Window.partitionBy(*self.key).orderBy(_SLICE)

    @cached_property
    def earlier_slices(self) -> WindowSpec:
        """The ``slices`` window restricted to preceding slices, used to compute carry values."""
        return self.slices.rowsBetween(Window.unboundedPreceding, -1)

    def with_carry(
        self, windowed_df: DataFrame, carry: Mapping[str, Column]
    ) -> DataFrame:
        """Add each slice's carry values to its rows. Values are null for non-skewed keys.

        ``windowed_df`` is ``rows`` with per-slice window columns added. ``carry`` maps column
        names to window expressions over ``slices`` or ``earlier_slices``.
        """
        if not self.is_sliced:
            return windowed_df.withColumns(dict.fromkeys(carry, lit(None)))
        # Materialize so slices are sorted and evaluated only once, then read back their last rows.
        is_last = lead(lit(True)).over(self.in_slice).isNull()
        skewed_df = materialize(
            windowed_df.withColumn("_last", is_last).filter(isnotnull(_SLICE)), "slices"
        )
        with_carry_df = self._carried(skewed_df, skewed_df.filter("_last"), carry).drop(
            "_last"
        )
        non_skewed_df = windowed_df.filter(isnull(_SLICE)).drop(_SLICE, _PLACE)
        return non_skewed_df.unionByName(with_carry_df, allowMissingColumns=True)

    def _carried(
        self,
        skewed_df: DataFrame,
        slice_summaries: DataFrame,
        carry: Mapping[str, Column],
    ) -> DataFrame:
        carry_df = slice_summaries.select(
            *self.key, _SLICE, *[expr.alias(name) for name, expr in carry.items()]
        )
        # There is one carry row per range partition, plus one per skewed key. Both are bounded by
        # the task count, so the broadcast size does not grow with the data.
        joined_df = join_null_safe(
            skewed_df, broadcast(carry_df), (*self.key, _SLICE), "left"
        )
        return joined_df.drop(_SLICE, _PLACE)
