"""Making the input and stored tables available to Spark SQL under their names."""

from __future__ import annotations

from pyspark.sql import SparkSession

from annals.catalog import STREAM_JOBS
from annals.plans.films.bitemporal import BITEMPORAL_HISTORY
from annals.plans.films.corrections import CREDITS, REJECTED_CHANGES
from annals.plans.films.model import ACTORS, ACTOR_HISTORY, LEAN_ACTORS
from annals.plans.films.star import ACTOR_DIMENSION, CREDIT_FACTS, FILM_DIMENSION
from annals.plans.films.warehouse import INVALID_CREDITS
from annals.plans.games.box_scores import UNIDENTIFIED_LINES, CLEAN_LINES
from annals.plans.games.careers import PLAYER_CAREERS
from annals.plans.games.report import REPORT, TEAM_GAMES
from annals.plans.games.totals import COUNTED_WINS, GAME_TOTALS
from annals.plans.intake.feeds import FEEDS, GAMES
from annals.plans.intake.rollover import (
    LEAGUE_LINES,
    LEAGUE_STATUSES,
    LEAGUE_TEAMS,
    MOVED_TOTALS,
)
from annals.plans.players.contracts import (
    CAREER_TIMELINE,
    REJECTED_CONTRACTS,
    REPAIRED_CONTRACTS,
)
from annals.plans.players.model import LEDGER
from annals.plans.players.status_history import STATUS_HISTORY
from annals.plans.reports.publication import REPORT_TABLES
from annals.sources.files import list_child_names
from annals.sources.inputs import SCHEMAS, read_input
from annals.sources.loads import TableSpec
from annals.sources.tables import PeriodTable, Table
from annals.streaming.job import RecomputingJob

STORED_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        ACTORS,
        LEAN_ACTORS,
        ACTOR_HISTORY,
        INVALID_CREDITS,
        CREDITS,
        REJECTED_CHANGES,
        BITEMPORAL_HISTORY,
        ACTOR_DIMENSION,
        FILM_DIMENSION,
        CREDIT_FACTS,
        LEDGER,
        STATUS_HISTORY,
        REPAIRED_CONTRACTS,
        REJECTED_CONTRACTS,
        CAREER_TIMELINE,
        PLAYER_CAREERS,
        GAMES,
        CLEAN_LINES,
        UNIDENTIFIED_LINES,
        GAME_TOTALS,
        COUNTED_WINS,
        TEAM_GAMES,
        REPORT,
        LEAGUE_LINES,
        LEAGUE_STATUSES,
        LEAGUE_TEAMS,
        MOVED_TOTALS,
        *REPORT_TABLES.values(),
        *[feed.records for feed in FEEDS.values()],
        *[feed.quarantine for feed in FEEDS.values()],
        *[job.output for job in STREAM_JOBS.values()],
        *[job.seen for job in STREAM_JOBS.values() if issubclass(job, RecomputingJob)],
    )
}


def find_stored_tables(
    spark: SparkSession, base_dir: str
) -> dict[str, Table | PeriodTable]:
    """Return the ``STORED_TABLES`` present in an output directory, keyed by name."""
    specs = [
        STORED_TABLES[name]
        for name in list_child_names(spark, base_dir)
        if name in STORED_TABLES
    ]
    return {
        spec.name: (PeriodTable if spec.period else Table)(spark, base_dir, spec)
        for spec in specs
    }


def register_views(spark: SparkSession, base_dir: str) -> list[str]:
    """Create a temporary view for each input or stored table in a directory, and return the names.

    A stored table's view is a snapshot of the loads published when the view was created.
    """
    tables = {
        name: table.read()
        for name, table in find_stored_tables(spark, base_dir).items()
    }
    child_names = list_child_names(spark, base_dir)
    for name in SCHEMAS:
        if f"{name}.parquet" in child_names:
            tables[name] = read_input(spark, base_dir, name)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)
