"""A team's form over time: rolling wins, best stretches and winning streaks.

A team's games are those in which it has box-score lines, in order of date and then id. Stretches
and streaks cross seasons, and the short stretches at the start count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from annals.functions.windows import trailing_sum
from annals.operators.sequences import (
    find_max_rolling_sums,
    add_rolling_sums,
    get_streak_history,
)
from annals.plans.games.leaders import get_best_team_per_mode
from annals.plans.games.model import (
    WINDOW_GAMES,
    WIN_MODES,
    read_box_scores,
    team_games,
    build_team_timeline,
)
from annals.sources.inputs import with_sized_session

FORM_WINDOW_DAYS = 90


@with_sized_session("game_details")
def team_rolling_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game of every team, with its result and the wins of the last 90 games up to it."""
    timeline = build_team_timeline(*read_box_scores(spark, data_dir))
    sums = {"wins_last_90": col("won"), "home_wins_last_90": col("home_won")}
    return add_rolling_sums(timeline, WINDOW_GAMES, **sums).selectExpr(
        "team_id", "game_id", "game_date", "position AS game_no", "won", *sums
    )


@with_sized_session("game_details")
def best_90_game_stretch(
    spark: SparkSession, data_dir: str, length: int = WINDOW_GAMES
) -> DataFrame:
    """The most wins of any team within ``length`` consecutive games: all wins, and home wins."""
    timeline = build_team_timeline(*read_box_scores(spark, data_dir))
    flags = WIN_MODES.values()
    stretches = add_rolling_sums(
        timeline, length, **{f"{flag}_sum": col(flag) for flag in flags}
    )
    best = stretches.groupBy("team_id").agg(
        *[F.max(f"{flag}_sum").alias(flag) for flag in flags]
    )
    return get_best_team_per_mode(best, "wins")


@with_sized_session("game_details")
def best_stretch_per_team(
    spark: SparkSession, data_dir: str, length: int = WINDOW_GAMES
) -> DataFrame:
    """Each team's most successful stretch of ``length`` games, the earliest of equals."""
    timeline = build_team_timeline(*read_box_scores(spark, data_dir))
    return find_max_rolling_sums(timeline, length, col("won")).selectExpr(
        "team_id",
        "total AS wins",
        "stretch_rows AS stretch_games",
        "stretch_start AS first_game_id",
        "game_id AS last_game_id",
        "game_date AS end_date",
    )


@with_sized_session("game_details")
def team_wins_last_90_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and day of play: its games and wins that day and over the trailing 90 days."""
    played = team_games(*read_box_scores(spark, data_dir), "game_date")
    # One row per day bounds each team's window by the calendar.
    days = played.filter("game_date IS NOT NULL").groupBy("team_id", "game_date")
    by_day = Window.partitionBy("team_id").orderBy("day")

    def recent(name: str) -> Column:
        return trailing_sum(col(name), by_day.rangeBetween, 1 - FORM_WINDOW_DAYS, 0)

    return (
        days.agg(expr("count(*) AS games_today"), expr("sum(won) AS wins_today"))
        .withColumn("day", unix_date("game_date"))
        .withColumns(
            {
                "games_last_90_days": recent("games_today"),
                "wins_last_90_days": recent("wins_today"),
            }
        )
        .drop("day")
    )


@with_sized_session("game_details")
def team_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every winning streak of every team: its ends, its length, and if it runs or set a record."""
    timeline = build_team_timeline(*read_box_scores(spark, data_dir))
    return get_streak_history(timeline, expr("won = 1")).selectExpr(
        "team_id",
        "first_game_id",
        "last_game_id",
        "first_game_date AS start_date",
        "last_game_date AS end_date",
        "streak_length AS wins",
        "is_current",
        "is_record",
    )
