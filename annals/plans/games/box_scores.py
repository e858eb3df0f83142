"""Deduplication and enrichment of box-score lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from annals.operators.latest import get_latest_per_key
from annals.operators.sequences import add_first_row_measure
from annals.operators.timeline import Timeline
from annals.plans.games.model import (
    RESULT_COLUMNS,
    join_lines_to_games,
    read_box_scores,
    with_game_columns,
    with_team_name,
    with_wins,
)
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import SCHEMAS, read_input, with_sized_session
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

LINE_KEY = ("game_id", "player_id")
LINE_PRECEDENCE = ("loaded_at", "pts", "team_id", "player_name")
LINE_SCHEMA = """
    game_id bigint, player_id bigint, team_id bigint, player_name string, pts int,
    loaded_at timestamp_ntz"""

CLEAN_LINES = TableSpec(
    "box_scores", f"{LINE_SCHEMA}, deliveries bigint, first_loaded_at timestamp_ntz"
)
UNIDENTIFIED_LINES = TableSpec("anonymous_box_scores", SCHEMAS["game_details"])


def filter_identified_lines(details: DataFrame) -> DataFrame:
    """Return lines with a non-null player id, projected to the ``LINE_SCHEMA`` columns."""
    return details.filter("player_id IS NOT NULL").select(*LINE_KEY, *LINE_PRECEDENCE)


def get_latest_lines(details: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate to the latest line per game and player, ranked by ``LINE_PRECEDENCE``."""
    return get_latest_per_key(
        filter_identified_lines(details), LINE_KEY, LINE_PRECEDENCE, **aggregates
    )


def store_clean_lines(details: DataFrame, output_dir: str) -> Table:
    """Write the deduplicated lines and quarantine those with a null player id."""
    spark = details.sparkSession
    clean_table = Table(spark, output_dir, CLEAN_LINES)
    quarantine_table = Table(spark, output_dir, UNIDENTIFIED_LINES)
    latest = get_latest_lines(
        details, deliveries=count("*"), first_loaded_at=F.min("loaded_at")
    )
    run_concurrently(
        spark,
        lambda: clean_table.replace(latest),
        lambda: quarantine_table.replace(details.filter("player_id IS NULL")),
    )
    return clean_table


def enrich_outcomes(
    details: DataFrame, games: DataFrame, teams: DataFrame, line_no: Column
) -> DataFrame:
    """Add the season, team name and the ``player_win`` and ``home_win`` flags to every line.

    ``team_win`` repeats ``player_win`` on one line per game and team, so its sum counts games won.
    ``line_no`` is any deterministic value that differs between most exact duplicates of a line. It
    lets a large group of duplicates be sliced like any other, and does not affect the result.
    """
    line_cols = ["game_id", "team_id", "player_id", "pts"]
    lines = details.withColumn("line_no", line_no)
    results = with_wins(join_lines_to_games(lines, games, "season", *RESULT_COLUMNS))
    timeline = Timeline.of(
        results.select(*line_cols, "line_no", "season", "won", "home_won"),
        key=["game_id", "team_id"],
        order=["player_id", "pts", "line_no"],
        raw=lines,
    )
    return with_team_name(
        add_first_row_measure(timeline, "team_win", col("won")), teams
    ).selectExpr(
        *line_cols,
        "season",
        "team_name",
        "won AS player_win",
        "home_won AS home_win",
        "team_win",
    )


@with_sized_session("game_details")
def game_details_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest line per game and player, with its delivery count."""
    details = read_input(spark, data_dir, "game_details")
    return store_clean_lines(details, new_scratch_path(spark, "box-scores")).read()


@with_sized_session("game_details")
def player_game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every box-score line with its result, crediting each team win to exactly one line."""
    details, games = read_box_scores(spark, data_dir)
    teams = read_input(spark, data_dir, "teams")
    return enrich_outcomes(details, games, teams, line_no=col("_metadata.row_index"))


@with_sized_session("game_details")
def team_game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date, venue, opponent, points and result per game and team in the box scores.

    Points are summed over all lines, including duplicates. Venue and opponent are null unless
    ``games`` lists the team as the home or visiting team.
    """
    details, games = read_box_scores(spark, data_dir)
    by_game_team = details.filter("team_id IS NOT NULL").groupBy("game_id", "team_id")
    totals = by_game_team.agg(
        expr("count(*) AS detail_rows"), expr("sum(pts) AS points")
    )
    return with_wins(
        with_game_columns(totals, games, "game_date", *RESULT_COLUMNS)
    ).selectExpr(
        "game_id",
        "team_id",
        "game_date",
        "CASE team_id WHEN home_team_id THEN 'home' WHEN visitor_team_id THEN 'away' END AS venue",
        """CASE team_id WHEN home_team_id THEN visitor_team_id
                        WHEN visitor_team_id THEN home_team_id END AS opponent_id""",
        "detail_rows",
        "points",
        "won",
    )
