"""An SCD Type 2 history table that stores one full copy per as-of period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from annals.operators.scd import Scd2Spec, scd2_backfill, scd2_change_kinds, scd2_step
from annals.sources.loads import TableSpec
from annals.sources.tables import PeriodTable


class HistoryTable(PeriodTable):
    """A ``PeriodTable`` of SCD Type 2 versions, loaded from snapshots."""

    def __init__(
        self, spark: SparkSession, folder: str, spec: TableSpec, versioning: Scd2Spec
    ) -> None:
        super().__init__(spark, folder, spec)
        self.versioning = versioning

    def backfill(self, snapshots: DataFrame, as_of: int) -> None:
        """Backfill the history from all snapshots up to ``as_of``."""
        self.replace(scd2_backfill(snapshots, self.versioning, as_of), as_of)

    def advance(self, snapshot: DataFrame, period: int) -> None:
        """Apply a snapshot to the previous period's history and store the result for ``period``."""
        previous = self.read_previous(period)
        self.replace(scd2_step(previous, snapshot, self.versioning, period), period)

    def read_changes(self, as_of: int) -> DataFrame:
        """Read the history as of a period, with each version's change type in that period."""
        return scd2_change_kinds(self.read(as_of), self.versioning, as_of)
