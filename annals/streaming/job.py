"""Base classes for streaming jobs, providing checkpointing and exactly-once batch writes.

Spark replays the uncommitted batch after a restart. A job therefore tags each write with the batch
id, and a table skips any write whose tag is already published.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from threading import Lock
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from annals.errors import IntegrityError
from annals.runtime.session import SHUFFLE_PARTITIONS_CONF, settings
from annals.sources.files import list_child_names
from annals.sources.inputs import SCHEMAS
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

_start_lock = Lock()


@dataclass
class StreamJob(ABC):
    """Incrementally updates the ``output`` table under ``folder`` from the ``source`` input.

    Only the source's ``columns`` are read.
    """

    source: ClassVar[str]
    columns: ClassVar[tuple[str, ...]] = ("*",)
    output: ClassVar[TableSpec]
    output_mode: ClassVar[str] = "append"

    spark: SparkSession
    folder: str

    @cached_property
    def table(self) -> Table:
        """The output table."""
        return Table(self.spark, self.folder, self.output)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Returns the input unchanged by default.

        Apply filters here, because filters on a micro-batch are not pushed down to the scan.
        """
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Process and write one micro-batch. Must be idempotent for a given tag."""

    def has_progress(self) -> bool:
        """Return whether any batch has been written."""
        return any(load.scope.startswith("batch-") for load in self.table.loads())

    def read_files(self, landing_dir: str, **options: object) -> DataFrame:
        """Stream Parquet files from a landing directory using the source's declared schema."""
        # By default Spark skips files that are a week older than the newest one seen.
        reader = self.spark.readStream.options(maxFileAge="36500d", **options)
        # With partition discovery on, Spark reads a file whose name has brackets, braces or
        # wildcards once per file in the batch. Enable it only if partition directories exist.
        is_flat = not any(
            "=" in name for name in list_child_names(self.spark, landing_dir)
        )
        reader = reader.option("recursiveFileLookup", is_flat)
        return reader.schema(SCHEMAS[self.source]).parquet(landing_dir)

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job on any stream with the source's columns.

        Raises ``IntegrityError`` if batches were written but their checkpoint is missing. Batch ids
        would then restart at 0, and new rows would be skipped as replays.
        """
        checkpoint = f"{self.folder}/_checkpoints/{self.output.name}"
        if self.has_progress() and not list_child_names(
            self.spark, f"{checkpoint}/offsets"
        ):
            raise IntegrityError(
                f"{self.output.name} holds batches, but {checkpoint} is missing"
            )
        return (
            self.prepare(stream_df.select(*self.columns))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process everything that arrived since the last run, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()


@dataclass
class AggregatingJob(StreamJob):
    """A job with bounded state per key, which ``prepare`` aggregates in Spark's state store.

    Every state partition commits files in every batch, regardless of its size. ``state_partitions``
    defaults to the session's shuffle partition count and cannot change after the first run.
    """

    output_mode = "update"

    state_partitions: int | None = None

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        if self.state_partitions is None:
            return super().start(stream_df, **trigger)
        # A streaming query copies the session config when it starts.
        with _start_lock, settings(
            stream_df.sparkSession, {SHUFFLE_PARTITIONS_CONF: self.state_partitions}
        ):
            return super().start(stream_df, **trigger)

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        # The rows are totals, not deltas, so the upsert is idempotent. Replays must not be skipped:
        # the state store commits only when the batch is consumed.
        self.table.upsert(batch_df)

    def has_progress(self) -> bool:
        return bool(self.table.loads())


class RecomputingJob(StreamJob):
    """A job whose results can be invalidated by late data, such as SCD2 versions and streaks.

    Each batch is reduced and appended to the ``facts`` table. The batch operators then recompute
    the result for the affected entities. An entity's facts never have to fit in one state row, and
    the operators' skew handling for hot keys still applies.
    """

    seen: ClassVar[TableSpec]

    @cached_property
    def facts(self) -> Table:
        """The table of facts accumulated from all batches so far."""
        return Table(self.spark, self.folder, self.seen)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to the facts to store in ``seen``. Returns it unchanged by default."""
        return batch_df

    @abstractmethod
    def derive(self, facts_df: DataFrame) -> DataFrame:
        """The output rows of some entities, from all their facts; at least one row for each."""

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.facts.append(self.reduce(batch_df), tag)
        affected_keys_df = self.facts.read_load(tag).select(*self.output.upsert_key)
        self.table.upsert(self.derive(self.facts.read(among=affected_keys_df)), tag)

    def has_progress(self) -> bool:
        return bool(self.facts.loads())
