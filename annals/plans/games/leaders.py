"""Who leads at each grain.

Every line counts towards points, repeats included, whereas a game is won only once. Ties go to the
smallest ids, and null keys do not compete. A player is shown under the greatest of their spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from annals.operators.grains import get_top_k_per_group, get_top_k, aggregate_by_grains
from annals.operators.joins import prepare_lookup_table
from annals.plans.games.model import (
    WIN_MODES,
    join_lines_to_games,
    read_box_scores,
    team_games,
    with_team_name,
)
from annals.sources.inputs import read_input, with_sized_session

LEADERBOARD_GRAINS = {
    "season": ("player_id", "season"),
    "team": ("player_id", "team_id"),
    "career": ("player_id",),
}


def get_best_team_per_mode(teams: DataFrame, name: str) -> DataFrame:
    """From per-team values of the ``WIN_MODES`` columns: each mode's best team and its value."""
    values = [col(column).alias(mode) for mode, column in WIN_MODES.items()]
    modes = teams.unpivot("team_id", values, "wins_mode", name)
    place = row_number().over(
        Window.partitionBy("wins_mode").orderBy(desc(name), "team_id")
    )
    return (
        modes.withColumn("place", place)
        .filter("place = 1")
        .select("wins_mode", "team_id", name)
    )


@with_sized_session("game_details")
def top_team_by_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team that won the most games, once counting all wins and once home wins only."""
    played = team_games(*read_box_scores(spark, data_dir))
    wins = played.groupBy("team_id").agg(
        *[F.sum(name).alias(name) for name in WIN_MODES.values()]
    )
    best = get_best_team_per_mode(wins, "total_team_wins")
    named = with_team_name(best, read_input(spark, data_dir, "teams"))
    return named.select("wins_mode", "team_id", "team_name", "total_team_wins")


@with_sized_session("game_details")
def top_player_for_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player who scored the most points for one team."""
    return _get_top_scorer(read_input(spark, data_dir, "game_details"), "team_id")


@with_sized_session("game_details")
def top_player_in_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player who scored the most points in one season."""
    details, games = read_box_scores(spark, data_dir)
    # Names are most of a line's bytes, so only the leader's pass through the join to the games.
    key = ["player_id", "season"]
    seasons = join_lines_to_games(details, games, "season").groupBy(*key)
    best = get_top_k(seasons.agg(expr("sum(pts) AS points")), key, "points").select(
        "player_id"
    )
    own_lines = details.join(
        prepare_lookup_table(best, "leader"), "player_id", "left_semi"
    )
    return _get_top_scorer(join_lines_to_games(own_lines, games, "season"), "season")


@with_sized_session("game_details")
def scoring_leaders_by_grain(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """The top scorers of every season, of every team and of all time. Ties lengthen a board."""
    details, games = read_box_scores(spark, data_dir)
    scored = details.filter("player_id IS NOT NULL AND pts IS NOT NULL")
    totals = aggregate_by_grains(
        _sum_points_by_name(
            join_lines_to_games(scored, games, "season"), "team_id", "season"
        ),
        LEADERBOARD_GRAINS,
        player_name=F.max("player_name"),
        total_points=F.sum("points"),
    )
    on_a_board = totals.filter(
        "grain = 'career' OR season IS NOT NULL OR team_id IS NOT NULL"
    )
    board = ["grain", "season", "team_id"]
    ranked = get_top_k_per_group(on_a_board, board, "total_points", places)
    return ranked.select(*board, "player_id", "player_name", "total_points", "standing")


def _get_top_scorer(lines: DataFrame, within: str) -> DataFrame:
    players = _sum_points_by_name(lines, within).groupBy("player_id", within)
    totals = players.agg(
        expr("max(player_name) AS player_name"), expr("sum(points) AS total_points")
    )
    return get_top_k(totals, ["player_id", within], "total_points")


def _sum_points_by_name(lines: DataFrame, *within: str) -> DataFrame:
    """Group by the name first: asking for the greatest name would make Spark sort every line."""
    return lines.groupBy("player_id", *within, "player_name").agg(
        expr("sum(pts) AS points")
    )
