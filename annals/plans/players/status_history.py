"""SCD Type 2 history of each player's activity flag.

The source snapshots are irregular: seasons can be missing, flags can be null and players can
stop appearing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, row_number

from annals.operators.scd import Scd2Spec
from annals.operators.states import aggregate_period_flags
from annals.plans.history_table import HistoryTable
from annals.plans.players.model import FIRST_SEASON, LAST_SEASON, PLAYER_LIFECYCLE
from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import read_input
from annals.sources.loads import TableSpec

STATUS_VERSIONING = Scd2Spec(
    key=("player_name",),
    tracked=("is_active",),
    period="current_season",
    start="start_season",
    end="end_season",
)

STATUS_HISTORY = TableSpec(
    name="player_status_history",
    schema="""
        player_name string, start_season int, end_season int, is_active boolean,
        current_season int""",
    primary_key=("player_name", "start_season", "current_season"),
    period="current_season",
)


def build_status_snapshots(
    spark: SparkSession, data_dir: str, last_season: int = LAST_SEASON
) -> DataFrame:
    """Return one activity flag per player name and season in the input, up to ``last_season``."""
    return aggregate_period_flags(
        read_input(spark, data_dir, "players"),
        PLAYER_LIFECYCLE,
        FIRST_SEASON,
        last_season,
    )


def player_status_scd_backfill(
    spark: SparkSession, data_dir: str, as_of: int = LAST_SEASON
) -> DataFrame:
    """Backfill and return the history as of a season, numbering each name's versions from 0."""
    history = HistoryTable(
        spark, new_scratch_path(spark, "players"), STATUS_HISTORY, STATUS_VERSIONING
    )
    history.backfill(build_status_snapshots(spark, data_dir, as_of), as_of)
    version_columns = {
        "version_no": (row_number().over(STATUS_VERSIONING.in_order) - 1).cast(
            "bigint"
        ),
        "is_open": col("end_season") == as_of,
    }
    return history.read(as_of).drop("current_season").withColumns(version_columns)


def player_status_scd_increment(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON
) -> DataFrame:
    """Merge one season into the previous season's stored history.

    Returns the updated history, with each version's merge outcome in ``change_kind``.
    """
    snapshots = build_status_snapshots(spark, data_dir, season)
    history = HistoryTable(
        spark, new_scratch_path(spark, "players"), STATUS_HISTORY, STATUS_VERSIONING
    )
    history.backfill(snapshots, season - 1)
    history.advance(snapshots, season)
    return history.read_changes(season).drop("current_season")
