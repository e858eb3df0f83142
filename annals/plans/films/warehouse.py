"""Jobs that build and maintain the film warehouse's snapshot and history tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, isnotnull, lit

from annals.errors import IntegrityError
from annals.operators.cumulative import (
    CumulativeSpec,
    cumulate_as_of,
    cumulate_backfill,
    cumulate_seed,
    cumulate_step,
)
from annals.operators.integrity import diff_rows
from annals.operators.joins import semi_join
from annals.operators.scd import scd2_as_of_periods
from annals.plans.films.model import (
    ACTORS,
    ACTOR_HISTORY,
    CAREER_SPEC,
    FIRST_YEAR,
    LEAN_ACTORS,
    ACTOR_VERSIONING,
    build_actor_spans,
    build_actor_versions,
    to_credits,
)
from annals.plans.history_table import HistoryTable
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import materialize
from annals.sources.inputs import (
    SCHEMAS,
    validate_inputs,
    read_input,
    with_sized_session,
)
from annals.sources.loads import TableSpec
from annals.sources.tables import PeriodTable, Table

log = logging.getLogger(__name__)

INVALID_CREDITS = TableSpec("unusable_credits", SCHEMAS["actor_films"])


class FilmWarehouse:
    """The yearly ``actors`` snapshots and their SCD2 ``history``, stored in one directory.

    Credits before ``first_year`` are ignored. A ``lean`` warehouse stores each actor's film count
    without the film list. Every method is idempotent: a rerun overwrites the earlier output with
    the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        first_year: int = FIRST_YEAR,
        lean: bool = False,
    ) -> None:
        self.spark = spark
        self.first_year = first_year
        self.careers = CAREER_SPEC.without_items() if lean else CAREER_SPEC
        self.actors = PeriodTable(spark, base_dir, LEAN_ACTORS if lean else ACTORS)
        self.history = HistoryTable(spark, base_dir, ACTOR_HISTORY, ACTOR_VERSIONING)
        self.unusable = Table(spark, base_dir, INVALID_CREDITS)

    def seed(self, credits: DataFrame) -> None:
        """Create the actors table and write the first year's snapshot."""
        self.actors.create()
        self.actors.replace(
            cumulate_seed(credits, self.careers, self.first_year), self.first_year
        )

    def load_year(self, credits: DataFrame, year: int) -> None:
        """Load a snapshot incrementally from the previous snapshot and the credits for ``year``."""
        previous = self.actors.read_previous(year)
        self.actors.replace(cumulate_step(previous, credits, self.careers, year), year)

    def rebuild_year(self, credits: DataFrame, year: int) -> None:
        """Rebuild one snapshot from all credits up to ``year``, independently of stored data."""
        self.actors.replace(
            cumulate_as_of(credits, self.careers, self.first_year, year), year
        )

    def backfill(self, credits: DataFrame, last_year: int) -> None:
        """Write every snapshot from the first year to ``last_year`` in one job."""
        snapshots = cumulate_backfill(credits, self.careers, self.first_year, last_year)
        self.actors.replace(snapshots, self.first_year, last_year)

    def backfill_history(self, credits: DataFrame, as_of: int) -> None:
        """Write the full history as of a year. Does not require stored snapshots."""
        self.history.replace(
            build_actor_versions(credits, as_of, self.first_year), as_of
        )

    def load_history_year(self, year: int) -> None:
        """Write the history as of ``year`` from its stored snapshot and the previous history."""
        if year not in self.actors.periods():
            raise IntegrityError(
                f"cannot load the history of {year} before its snapshot"
            )
        self.history.advance(self.actors.read(year), year)

    def set_aside(self, actor_films: DataFrame, tag: str) -> None:
        """Quarantine raw rows that are excluded from snapshots due to a null actor id or year."""
        self.unusable.replace(
            actor_films.filter("actorid IS NULL OR year IS NULL"), tag
        )

    def due_loads(
        self, actor_films: DataFrame, target_year: int
    ) -> dict[str, Callable[[], None]]:
        """Return the next pending loads towards ``target_year``, keyed by description.

        The loads are determined only by stored state and are independent of each other. An empty
        table is backfilled. After that each table is loaded one year at a time, with the history
        lagging the snapshots it is merged from.
        """
        credits, pending = to_credits(actor_films), {}
        if not self.unusable.has(tag := f"to-{target_year}"):
            pending["unusable credits"] = partial(self.set_aside, actor_films, tag)

        snapshots_end = self.actors.last_period()
        history_end = self.history.last_period()
        if snapshots_end is None:
            pending[f"snapshots to {target_year}"] = partial(
                self.backfill, credits, target_year
            )
        elif snapshots_end < target_year:
            year = snapshots_end + 1
            pending[f"snapshot of {year}"] = partial(self.load_year, credits, year)

        if history_end is None:
            year = min(snapshots_end or target_year, target_year)
            pending[f"history to {year}"] = partial(
                self.backfill_history, credits, year
            )
        elif history_end < min(snapshots_end or history_end, target_year):
            year = history_end + 1
            pending[f"history of {year}"] = partial(self.load_history_year, year)
        return pending

    def restate(self, credits: DataFrame, late_credits: DataFrame) -> DataFrame:
        """Restate both tables after ``late_credits`` have been added to ``credits``.

        Only the affected actors are recomputed, and only rows from each actor's earliest late
        credit year onwards are written. Returns those actors with that year as ``restated_from``.
        """
        valid_credits = late_credits.filter(
            isnotnull("actorid") & (col("year") >= self.first_year)
        )
        earliest_years = valid_credits.groupBy("actorid").agg(
            expr("min(year) AS restated_from")
        )
        affected = materialize(earliest_years, "restated")
        self.restate_actors(semi_join(credits, affected.select("actorid")), affected)
        return affected

    def restate_actors(self, affected_credits: DataFrame, affected: DataFrame) -> None:
        """Rebuild the ``affected`` actors from ``restated_from`` onwards, given all their credits.

        Stored rows that can no longer be derived from the credits are deleted.
        """

        def build_snapshots(years: list[int]) -> DataFrame:
            # Attach restated_from to the credits first to keep the film lists out of any join.
            start_years = affected.groupBy("actorid").agg(
                expr("min(restated_from) AS restated_from")
            )
            credits = affected_credits.join(start_years, "actorid")
            spec = replace(self.careers, carry=(*self.careers.carry, "restated_from"))
            return self._snapshots_of(years, credits, spec).filter(
                "current_year >= restated_from"
            )

        def build_versions(years: list[int]) -> DataFrame:
            return filter_restated_rows(
                self._history_of(years, affected_credits), affected
            )

        def restate_table(
            table: PeriodTable, rebuild: Callable[[list[int]], DataFrame]
        ) -> None:
            if years := table.periods():
                keys = affected.withColumn("current_year", explode(lit(years)))
                keys = keys.filter("current_year >= restated_from").drop(
                    "restated_from"
                )
                table.upsert(rebuild(years), keys, years[0], years[-1])

        run_concurrently(
            self.spark,
            partial(restate_table, self.actors, build_snapshots),
            partial(restate_table, self.history, build_versions),
        )

    def drift(self, credits: DataFrame) -> DataFrame:
        """Return actors whose stored rows differ from a rebuild, with the first mismatched year.

        Incremental loads assume the previous year is correct, so late or corrected credits go
        undetected until this check runs. Film lists are compared by length only.
        """
        years = self.actors.periods()
        as_of_years = self.history.periods()
        if not (years and as_of_years):
            raise IntegrityError("the warehouse lacks its snapshots or its history")
        snapshots = self._snapshots_of(years, credits, self.careers.without_items())
        mismatches = diff_rows(self.actors.read(), snapshots).unionByName(
            diff_rows(self.history.read(), self._history_of(as_of_years, credits)),
            allowMissingColumns=True,
        )
        return mismatches.groupBy("actorid").agg(
            expr("min(current_year) AS differs_from")
        )

    def _snapshots_of(
        self, years: list[int], credits: DataFrame, spec: CumulativeSpec
    ) -> DataFrame:
        snapshots = cumulate_backfill(credits, spec, self.first_year, years[-1])
        return snapshots.filter(col("current_year").isin(years))

    def _history_of(self, years: list[int], credits: DataFrame) -> DataFrame:
        return scd2_as_of_periods(
            build_actor_spans(credits, years[-1], self.first_year),
            ACTOR_VERSIONING,
            years,
        )


def filter_restated_rows(df: DataFrame, affected: DataFrame) -> DataFrame:
    """Return the snapshot or history rows replaced when the ``affected`` actors are restated."""
    join_condition = expr(
        "actorid = restated_actorid AND current_year >= restated_from"
    )
    return df.join(
        affected.toDF("restated_actorid", "restated_from"), join_condition, "left_semi"
    )


def rebuild_history(actors: PeriodTable, output_dir: str, as_of: int) -> HistoryTable:
    """Write the history as of a year to ``output_dir``, using only stored snapshots.

    The film lists are not read. Raises ``IntegrityError`` if a year up to ``as_of`` is missing,
    since every version would be split at the gap.
    """
    stored_years = actors.periods()
    first_year = min([as_of, *stored_years])
    if missing := [
        year for year in range(first_year, as_of + 1) if year not in stored_years
    ]:
        raise IntegrityError(
            f"cannot rebuild the history without the snapshots of {missing}"
        )
    history = HistoryTable(actors.spark, output_dir, ACTOR_HISTORY, ACTOR_VERSIONING)
    history.backfill(actors.read(first_year, as_of), as_of)
    return history


@with_sized_session("actor_films")
def run_film_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    target_year: int,
    first_year: int = FIRST_YEAR,
    lean: bool = False,
    max_steps: int | None = None,
) -> FilmWarehouse:
    """Load the warehouse in ``output_dir`` up to ``target_year``, resuming from its stored state.

    Each step runs the ``due_loads``. ``max_steps`` ends the run early, for instance to fit a
    maintenance window; the next run completes the remaining loads, as it would after a crash.
    """
    validate_inputs(spark, input_dir, "actor_films")
    actor_films = read_input(spark, input_dir, "actor_films")
    warehouse = FilmWarehouse(spark, output_dir, first_year, lean)
    steps = 0
    while steps != max_steps and (
        pending := warehouse.due_loads(actor_films, target_year)
    ):
        log.info("loading %s", " and ".join(pending))
        run_concurrently(spark, *pending.values())
        steps += 1
    return warehouse
