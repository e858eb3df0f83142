"""Season standings and team strength ratings, computed from decided games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, struct

from annals.operators.ratings import fit_bradley_terry
from annals.plans.games.model import (
    explode_game_teams,
    get_decided_games,
    with_team_name,
)
from annals.sources.inputs import read_input


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's season record, rank by wins and season-over-season change in wins.

    Teams with equal wins share a rank. The change is null if the team has no decided games in the
    previous season.
    """
    team_games = explode_game_teams(
        get_decided_games(read_input(spark, data_dir, "games"))
    )
    season_totals = team_games.groupBy("season", "team_id").agg(
        expr("count(*) AS played"),
        expr("sum(won) AS wins"),
        expr("sum(home_won) AS home_wins"),
    )
    team_window = Window.partitionBy("team_id").orderBy("season")
    previous_season = lag(struct("season", "wins")).over(team_window)
    enriched = with_team_name(season_totals, read_input(spark, data_dir, "teams"))
    return enriched.withColumn("previous", previous_season).selectExpr(
        "season",
        "team_id",
        "team_name",
        "wins",
        "played - wins AS losses",
        "home_wins",
        "wins - home_wins AS away_wins",
        "wins / played AS win_share",
        "rank() OVER (PARTITION BY season ORDER BY wins DESC) AS standing",
        "if(previous.season + 1 = season, wins - previous.wins, NULL) AS wins_change",
    )


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an opponent-adjusted Bradley-Terry strength rating for each season and team."""
    team_games = explode_game_teams(
        get_decided_games(read_input(spark, data_dir, "games"))
    )
    return fit_bradley_terry(team_games, "season", "team_id", "opponent_id", "won")
