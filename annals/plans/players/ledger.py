"""The ledger of new, continuing, retired and returning players.

It has one row per player name and season from the name's first appearance, so a query such as "who
came back in 2019?" reads a single partition. ``annals.operators.states`` defines the states.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from annals.operators.states import backfill_states, advance_states
from annals.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    LEDGER,
    PLAYER_LIFECYCLE,
    with_years_as_text,
)
from annals.runtime.scratch import new_scratch_path
from annals.sources.csv import read_csv, write_csv
from annals.sources.inputs import read_input
from annals.sources.loads import Load
from annals.sources.tables import PeriodTable

log = logging.getLogger(__name__)


class PlayerLedger(PeriodTable):
    """The ledger table. All loads are idempotent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, LEDGER)

    def seed(self, players: DataFrame, year: int) -> None:
        """Create the ledger and load its first year with no prior state."""
        self.create()
        self.replace(advance_states(None, players, PLAYER_LIFECYCLE, year), year)

    def backfill(self, players: DataFrame, first_year: int, last_year: int) -> None:
        """Load every year from ``first_year`` to ``last_year`` in one job."""
        states = backfill_states(players, PLAYER_LIFECYCLE, first_year, last_year)
        self.replace(states, first_year, last_year)

    def stage_year(self, players: DataFrame, year: int) -> Load:
        """Derive a year from the previous year's partition and stage it without publishing."""
        return self.stage(
            advance_states(self.read_previous(year), players, PLAYER_LIFECYCLE, year),
            year,
        )

    def load_year(self, players: DataFrame, year: int) -> None:
        """Load a year incrementally from its status rows and the previous year's partition."""
        self.publish(self.stage_year(players, year))


def catch_up_ledger(
    players: DataFrame, folder: str, target_year: int, first_year: int = FIRST_SEASON
) -> PlayerLedger:
    """Load the ledger in ``folder`` up to ``target_year``, resuming after its last published year.

    A ledger with no published years is backfilled from ``first_year``.
    """
    ledger = PlayerLedger(players.sparkSession, folder)
    if not ledger.periods():
        log.info("backfilling the ledger to %d", target_year)
        ledger.backfill(players, first_year, target_year)
    for year in range(ledger.periods()[-1] + 1, target_year + 1):
        log.info("loading the ledger of %d", year)
        ledger.load_year(players, year)
    return ledger


def player_state_yearly_load(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_SEASON
) -> DataFrame:
    """Seed the ledger, load the next year incrementally, and return both years."""
    players = read_input(spark, data_dir, "players")
    ledger = PlayerLedger(spark, new_scratch_path(spark, "players"))
    ledger.seed(players, first_year)
    ledger.load_year(players, first_year + 1)
    return with_years_as_text(ledger.read())


def player_state_backfill(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_SEASON,
    last_year: int = LAST_SEASON,
) -> DataFrame:
    """Backfill and return the ledger, with one row per name and year from its first appearance."""
    ledger = PlayerLedger(spark, new_scratch_path(spark, "players"))
    ledger.backfill(read_input(spark, data_dir, "players"), first_year, last_year)
    return with_years_as_text(ledger.read())


def player_state_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up a ledger from 2017 to 2022, with an interrupted load in 2020, and export it as CSV.

    Returns the years after 2017 as read back from the export.
    """
    players = read_input(spark, data_dir, "players")
    folder = new_scratch_path(spark, "players")
    catch_up_ledger(players, folder, 2017)
    # Simulate an interrupted run: 2020 is staged but never published.
    catch_up_ledger(players, folder, 2019).stage_year(players, 2020)
    ledger = catch_up_ledger(players, folder, LAST_SEASON)

    export_path = f"{folder}/export"
    write_csv(ledger.read(), export_path)
    return with_years_as_text(
        read_csv(spark, export_path, LEDGER.schema).filter("year > 2017")
    )
