"""Keyed and period-partitioned tables.

Both are stored as directories of published loads (see ``annals.sources.loads``) and merged on read,
with later loads superseding earlier rows. Write cost is therefore proportional to the rows written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from annals.errors import IntegrityError
from annals.operators.joins import filter_by_keys, join_null_safe, union_all
from annals.runtime.scratch import materialize
from annals.sources.files import list_child_names, list_existing_children
from annals.sources.loads import (
    APPEND,
    BUCKET_COLUMN,
    CREATE,
    REPLACE,
    UPSERT,
    Load,
    LoadFolder,
    TableSpec,
)

TOMBSTONE_COLUMN = "is_withdrawn"


class Table(LoadFolder):
    """A table that supports full overwrite, append, and upsert by key.

    A write with a ``tag`` is applied at most once, so replaying a batch is idempotent.
    """

    def has(self, tag: str) -> bool:
        """Return whether a load with this tag has been published."""
        return any(load.scope == tag for load in self.loads())

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later writes.

        ``among`` is an optional key filter with a subset of the upsert key columns. If given, only
        the matching buckets are read, and non-matching rows are filtered out at the scan.
        """
        paths = {load: [self._folder_of(load)] for load in self._live_loads()}
        if paths and among is not None:
            # Materialize the keys so they are computed once and Spark can size them for broadcast.
            among = materialize(among.distinct(), "keys")
            if self.spec.bucket_by in among.columns:
                buckets = among.select(self._bucket()).distinct().collect()
                bucket_dirs = {
                    f"{BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in buckets
                }
                paths = {
                    load: list_existing_children(self.spark, *paths[load], bucket_dirs)
                    for load in paths
                }

        def scan_loads(*loads: Load) -> DataFrame:
            df = self._scan([path for load in loads for path in paths[load]])
            if among is None:
                return df
            return filter_by_keys(
                df, among, among.columns, "left_semi", self.spec.bucket_by
            )

        if all(load.mode == APPEND for load in list(paths)[1:]):
            return scan_loads(*paths)
        rows_by_load = {load: scan_loads(load) for load in paths}
        return _merge_loads(rows_by_load, rows_by_load, self.spec)

    def read_load(self, tag: str) -> DataFrame:
        """Return the rows written by the load with this tag."""
        return self._scan(
            [self._folder_of(load) for load in self.loads() if load.scope == tag]
        )

    def stage(self, rows: DataFrame) -> Load:
        """Write and audit the table's new contents. Readers see them after ``publish``."""
        return self._stage(rows, REPLACE, "")

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``."""
        self._store(rows, REPLACE, tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows without checking for existing keys."""
        self._store(rows, APPEND, tag)

    def append_unseen(self, rows: DataFrame, keys_df: DataFrame, tag: str = "") -> None:
        """Append the rows that match no existing row on the columns of ``keys_df``.

        ``keys_df`` is the raw source batch of ``rows``, projected to the join key columns.
        """
        self.append(
            rows.join(self.read(among=keys_df), keys_df.columns, "left_anti"), tag
        )

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert rows, replacing any existing rows with the same upsert key."""
        if not (self.spec.upsert_key or self.spec.primary_key):
            raise ValueError(f"{self.spec.name} has no key to upsert by")
        self._store(rows, UPSERT, tag)

    def merge(
        self,
        keys_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        tag: str = "",
    ) -> None:
        """Upsert a batch whose result depends on the existing rows.

        ``keys_df`` is the batch projected to upsert key columns. ``merge_fn`` takes the existing
        rows with those keys and returns them merged with the batch. No other rows are written.
        """
        self.upsert(merge_fn(self.read(among=keys_df)), tag)

    def compact(self) -> list[str]:
        """Rewrite the current rows as one load and return the directories new readers do not need.

        Each load adds read overhead, so run this periodically between batches.
        """
        superseded = self._live_loads()
        if len(superseded) < 2:
            return []
        self.replace(self.read())
        return [self._folder_of(load) for load in superseded]

    def _store(self, rows: DataFrame, mode: str, tag: str) -> None:
        if not (tag and self.has(tag)):
            self.publish(self._stage(rows, mode, tag))

    def _live_loads(self) -> list[Load]:
        loads = [load for load in self.loads() if load.mode != CREATE]
        last_replace = max(
            (load.number for load in loads if load.mode == REPLACE), default=0
        )
        return [load for load in loads if load.number >= last_replace]


class PeriodTable(LoadFolder):
    """A table partitioned by an integer period. Periods can be read or overwritten independently.

    ``first`` and ``last`` are inclusive bounds. Omitting ``last`` selects only period ``first``.
    """

    def periods(self) -> list[int]:
        """Return the committed periods in order, including empty ones."""
        replace_loads = [load for load in self.loads() if load.mode == REPLACE]
        return sorted(
            {period for load in replace_loads for period in _get_load_periods(load)}
        )

    def last_period(self) -> int | None:
        """Return the latest committed period, or ``None`` for a new table."""
        return max(self.periods(), default=None)

    def read(self, first: int | None = None, last: int | None = None) -> DataFrame:
        """Read the given periods (all by default) without listing files in other partitions."""
        requested = self.periods() if first is None else _period_range(first, last)
        sources = self._sources(requested)
        scans = {
            load: self._scan_periods(load, periods) for load, periods in sources.items()
        }
        rows_by_load = {
            load: (
                df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
                if load.mode == UPSERT
                else df
            )
            for load, df in scans.items()
        }
        df = (
            _merge_loads(rows_by_load, scans, self.spec)
            if rows_by_load
            else self._no_rows()
        )
        return df.select(self.schema.names)

    def read_previous(self, period: int) -> DataFrame:
        """Read the period preceding ``period``. The result is empty for a new table.

        Raises ``IntegrityError`` if the table has any period, even ``period`` itself, but lacks the
        preceding one, because every entity would then be treated as new and lose its history.
        """
        existing_periods = self.periods()
        if existing_periods and period - 1 not in existing_periods:
            raise IntegrityError(
                f"{self.spec.name}: cannot load {period} without {period - 1}"
            )
        return self.read(period - 1)

    def stage(self, rows: DataFrame, first: int, last: int | None = None) -> Load:
        """Write and audit the given periods' new contents. Readers see them after ``publish``."""
        return self._stage_periods(rows, REPLACE, _period_range(first, last))

    def replace(self, rows: DataFrame, first: int, last: int | None = None) -> None:
        """Overwrite the given periods with ``rows``."""
        self.publish(self.stage(rows, first, last))

    def upsert(
        self, rows: DataFrame, keys_df: DataFrame, first: int, last: int | None = None
    ) -> None:
        """Replace all rows matching ``keys_df`` with ``rows`` in the given committed periods.

        ``keys_df`` has the upsert key columns and must include every key in ``rows``. A key with no
        rows is deleted by writing a tombstone: one row with ``is_withdrawn`` set and all other
        non-key columns null. The current rows are the non-tombstone rows of each key's latest load.
        """
        spec = self.spec
        periods = _period_range(first, last)
        load = self._stage_periods(
            rows, UPSERT, periods, f"false AS {TOMBSTONE_COLUMN}"
        )
        staged_df = self._scan_periods(load, periods)
        typed_keys = [
            col(name).cast(self.schema[name].dataType) for name in keys_df.columns
        ]
        deleted_df = join_null_safe(
            keys_df.select(typed_keys), staged_df, keys_df.columns, "left_anti"
        ).distinct()
        deleted_df = deleted_df.withColumn(TOMBSTONE_COLUMN, lit(True))
        tombstones_df = self._no_rows().unionByName(
            deleted_df, allowMissingColumns=True
        )
        self._write(tombstones_df, load, spec.period, "append")
        self.publish(load)

    def _sources(self, periods: Iterable[int]) -> dict[Load, set[int]]:
        """Map each load holding current rows for ``periods`` to the periods it supplies."""
        remaining, sources = set(periods), {}
        for load in reversed(self.loads()):
            if covered := remaining.intersection(_get_load_periods(load)):
                sources[load] = covered
            if load.mode == REPLACE:
                remaining -= covered
        return sources

    def _stage_periods(
        self, rows: DataFrame, mode: str, periods: range, *extra_exprs: str
    ) -> Load:
        load = self._stage(rows, mode, f"{periods[0]}..{periods[-1]}", *extra_exprs)
        expected = {f"{self.spec.period}={period}" for period in periods}
        if unexpected := [
            name for name in self._partitions(load) if name not in expected
        ]:
            raise IntegrityError(
                f"{self.spec.name}: {unexpected[0]} lies outside {load.scope}"
            )
        return load

    def _partitions(self, load: Load) -> list[str]:
        names = list_child_names(self.spark, self._folder_of(load))
        return [name for name in names if name.startswith(f"{self.spec.period}=")]

    def _scan_periods(self, load: Load, periods: Iterable[int]) -> DataFrame:
        path, schema = self._folder_of(load), self.schema
        if load.mode == UPSERT:
            # The legacy layout stores tombstones separately. Ignoring them would undo the deletes.
            if list_child_names(self.spark, f"{path}.keys"):
                raise IntegrityError(
                    f"{path} has an outdated layout; replace its periods"
                )
            schema = StructType([*schema]).add(TOMBSTONE_COLUMN, "boolean")
        partitions = {f"{self.spec.period}={period}" for period in periods}
        return self._scan(
            list_existing_children(self.spark, path, partitions), schema, basePath=path
        )


def _merge_loads(
    rows_by_load: Mapping[Load, DataFrame],
    keys_by_load: Mapping[Load, DataFrame],
    spec: TableSpec,
) -> DataFrame:
    """Union the loads, dropping rows whose key appears in ``keys_by_load`` for a later upsert.

    The older half of the loads is anti-joined to the upserted keys of the newer half, recursively
    within each half. No load is joined to its own keys, so when loads overlap little, most of the
    table is not shuffled.
    """
    key_columns = spec.upsert_key or spec.primary_key

    def merge_halves(loads: list[Load]) -> DataFrame:
        if not any(load.mode == UPSERT for load in loads[1:]):
            return union_all(rows_by_load[load] for load in loads)
        midpoint = (len(loads) + 1) // 2
        older_df = merge_halves(loads[:midpoint])
        newer_loads = loads[midpoint:]
        if upserted_keys := [
            keys_by_load[load].select(*key_columns)
            for load in newer_loads
            if load.mode == UPSERT
        ]:
            older_df = filter_by_keys(
                older_df,
                union_all(upserted_keys),
                key_columns,
                "left_anti",
                spec.bucket_by,
            )
        return older_df.unionByName(merge_halves(newer_loads))

    return merge_halves(sorted(rows_by_load))


def _period_range(first: int, last: int | None) -> range:
    if last is not None and last < first:
        raise ValueError(f"the last period, {last}, lies before the first, {first}")
    return range(first, (first if last is None else last) + 1)


def _get_load_periods(load: Load) -> range:
    return _period_range(*map(int, load.scope.split(".."))) if load.scope else range(0)
