"""Cumulative snapshots and SCD2 history of player seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    element_at,
    expr,
    transform,
)

from annals.functions.bands import Bands
from annals.functions.lists import total
from annals.operators.cumulative import (
    CumulativeSpec,
    ItemListSpec,
    cumulate_backfill,
    cumulate_spans,
)
from annals.operators.scd import Scd2Spec, merge_adjacent
from annals.plans.games.model import read_box_scores, with_game_columns
from annals.plans.players.model import FIRST_SEASON, LAST_SEASON
from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import with_sized_session
from annals.sources.loads import TableSpec
from annals.sources.tables import PeriodTable

# Scoring class thresholds, based on a player's points per game in a season.
SCORING_BANDS = Bands(above={"star": 20, "good": 15, "average": 10}, lowest="bad")

PLAYER_CAREER_SPEC = CumulativeSpec(
    key=("player_id",),
    period="season",
    measure="points_per_game",
    bands=SCORING_BANDS,
    band="scoring_class",
    as_of="current_season",
    items=ItemListSpec("seasons", fields=("season", "games_played", "points")),
)
SCORING_VERSIONING = Scd2Spec(
    key=("player_id",),
    tracked=("scoring_class", "is_active"),
    period="current_season",
    start="start_season",
    end="end_season",
)

PLAYER_CAREERS = TableSpec(
    name="player_careers",
    schema="""
        player_id bigint, seasons array<struct<season: int, games_played: bigint, points: bigint>>,
        scoring_class string, is_active boolean, current_season int""",
    primary_key=("player_id", "current_season"),
    labels={"scoring_class": SCORING_BANDS.labels},
    period="current_season",
)


def compute_season_totals(details: DataFrame, games: DataFrame) -> DataFrame:
    """Aggregate games, points and points per game by player and season, skipping null points."""
    valid_lines = details.filter("player_id IS NOT NULL AND pts IS NOT NULL")
    per_game = valid_lines.groupBy("player_id", "game_id").agg(
        expr("sum(pts) AS points")
    )
    by_player_season = with_game_columns(per_game, games, "season").groupBy(
        "player_id", "season"
    )
    return by_player_season.agg(
        expr("count(*) AS games_played"),
        expr("sum(points) AS points"),
        expr("sum(points) / count(*) AS points_per_game"),
    )


def store_player_careers(
    details: DataFrame, games: DataFrame, output_dir: str, first: int, last: int
) -> PeriodTable:
    """Write each player's cumulative season list for every season from their debut onwards."""
    careers = PeriodTable(details.sparkSession, output_dir, PLAYER_CAREERS)
    # Each player has at most one fact per season, so no skew handling is needed.
    seasons = compute_season_totals(details, games)
    snapshots = cumulate_backfill(
        seasons, PLAYER_CAREER_SPEC, first, last, spread_busy=False
    )
    careers.replace(snapshots, first, last)
    return careers


@with_sized_session("game_details")
def player_season_cumulation(
    spark: SparkSession,
    data_dir: str,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
) -> DataFrame:
    """Write and return every player's season and career totals as of each season.

    Includes inactive seasons. ``season_points`` formats the stored list, e.g. ``1999:84,2001:7``.
    """
    details, games = read_box_scores(spark, data_dir)
    careers = store_player_careers(
        details, games, new_scratch_path(spark, "careers"), first, last
    )
    formatted_seasons = transform(
        "seasons", lambda s: concat_ws(":", s["season"], s["points"])
    )
    return (
        careers.read()
        .withColumn("latest", element_at("seasons", -1))
        .select(
            "player_id",
            expr("current_season AS season"),
            expr("if(is_active, latest.games_played, 0) AS games_played"),
            expr("if(is_active, latest.points, 0) AS points"),
            total(col("seasons.games_played")).alias("career_games"),
            total(col("seasons.points")).alias("career_points"),
            expr("current_season - latest.season AS seasons_idle"),
            array_join(formatted_seasons, ",").alias("season_points"),
        )
    )


@with_sized_session("game_details")
def player_scoring_class_history(
    spark: SparkSession,
    data_dir: str,
    first: int = FIRST_SEASON,
    last: int = LAST_SEASON,
) -> DataFrame:
    """Return each player's runs of consecutive seasons with the same scoring class and activity.

    The class is based on points per game in the most recent season played.
    """
    seasons = compute_season_totals(*read_box_scores(spark, data_dir))
    spans = cumulate_spans(
        seasons, PLAYER_CAREER_SPEC, first, last, "start_season", "end_season"
    )
    return merge_adjacent(spans, SCORING_VERSIONING)
