"""Player performance over time: scoring streaks, best rolling windows, records and team stints.

Streaks and rolling windows count each game once, using the player's maximum points in it, and span
seasons and teams. Games the player did not play are skipped and do not interrupt either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from annals.operators.sequences import (
    find_max_rolling_sums,
    get_longest_streak,
    add_streak_ids,
    collapse_value_runs,
)
from annals.operators.timeline import Timeline
from annals.plans.games.model import (
    GAME_ORDER,
    POINTS_THRESHOLD,
    join_lines_to_games,
    build_player_timeline,
    read_box_scores,
    with_game_columns,
)
from annals.sources.inputs import with_sized_session

FEATURED_PLAYER = "Vorlan Ketheby"


def get_longest_streak_by_name(
    details: DataFrame, games: DataFrame, name: str, threshold: int
) -> DataFrame:
    """Return the longest streak of games above ``threshold`` points for an exact player name.

    The result is empty if no games were played under that name.
    """
    player_lines = details.filter(col("player_name") == name)
    longest = get_longest_streak(
        build_player_timeline(player_lines, games, "player_name"),
        col("pts") > threshold,
    )
    return longest.select("player_name", "streak_id", "streak_length", "largest_group")


@with_sized_session("game_details")
def named_player_longest_streak(
    spark: SparkSession,
    data_dir: str,
    name: str = FEATURED_PLAYER,
    threshold: int = POINTS_THRESHOLD,
) -> DataFrame:
    """Return the named player's longest streak of games with more than ``threshold`` points.

    ``largest_group`` is the maximum length when each streak also counts the non-qualifying game
    that precedes it.
    """
    return get_longest_streak_by_name(
        *read_box_scores(spark, data_dir), name, threshold
    )


@with_sized_session("game_details")
def scoring_streak_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each player's games with the id and running length of their streak above 10 points."""
    timeline = build_player_timeline(*read_box_scores(spark, data_dir))
    labelled = add_streak_ids(timeline, col("pts") > POINTS_THRESHOLD)
    game_cols = ["player_id", "game_id", "game_date", "pts"]
    return labelled.selectExpr(
        *game_cols, "passed AS over_10", "streak_id", "streak_so_far"
    )


@with_sized_session("game_details")
def longest_streak_per_player(
    spark: SparkSession, data_dir: str, threshold: int = POINTS_THRESHOLD
) -> DataFrame:
    """Return each player's longest streak above ``threshold`` points. Ties go to the earliest.

    A player who never exceeds the threshold gets length 0 and null streak and game ids.
    """
    timeline = build_player_timeline(*read_box_scores(spark, data_dir))
    return get_longest_streak(timeline, col("pts") > threshold).selectExpr(
        "player_id",
        "streak_length",
        "if(streak_length > 0, streak_id, NULL) AS streak_id",
        "first_game_id",
        "if(streak_length > 0, last_game_id, NULL) AS last_game_id",
        "events AS games_played",
    )


@with_sized_session("game_details")
def player_best_scoring_stretch(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Return each player's highest-scoring ``length``-game window. Ties go to the earliest."""
    timeline = build_player_timeline(*read_box_scores(spark, data_dir))
    return find_max_rolling_sums(timeline, length, col("pts")).selectExpr(
        "player_id",
        "total AS points",
        "stretch_rows AS stretch_games",
        "stretch_start AS first_game_id",
        "game_id AS last_game_id",
        "game_date AS end_date",
    )


@with_sized_session("game_details")
def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stints (consecutive dated games with one team) and the next team.

    If a player is listed for several teams in one game, the smallest team id is used.
    """
    details, games = read_box_scores(spark, data_dir)
    valid_lines = details.filter("player_id IS NOT NULL AND team_id IS NOT NULL")
    player_games = valid_lines.groupBy("player_id", "game_id").agg(
        expr("min(team_id) AS team_id")
    )
    dated_games = with_game_columns(player_games, games, "game_date").filter(
        "game_date IS NOT NULL"
    )
    timeline = Timeline.of_reduced(dated_games, valid_lines, ["player_id"], GAME_ORDER)
    return collapse_value_runs(timeline, ["team_id"]).selectExpr(
        "player_id",
        "run_no AS stint_no",
        "team_id",
        "run_start AS start_date",
        "run_end AS end_date",
        "run_rows AS games_listed",
        "next.value.team_id AS next_team_id",
    )


@with_sized_session("game_details")
def career_points_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date a career scoring record was set, with the new and previous holders."""
    details, games = read_box_scores(spark, data_dir)
    valid_lines = details.filter("player_id IS NOT NULL AND pts IS NOT NULL")
    # Every window partition below has one row per day, so the number of dates bounds its size.
    daily_points = (
        join_lines_to_games(valid_lines, games, "game_date")
        .filter("game_date IS NOT NULL")
        .groupBy("player_id", "game_date")
        .agg(expr("sum(pts) AS points"))
    )
    career_points = F.sum("points").over(
        Window.partitionBy("player_id").orderBy("game_date")
    )
    daily_leaders = (
        daily_points.withColumn("career", career_points)
        .groupBy("game_date")
        .agg(
            expr("min(struct(-career, player_id)).player_id AS player_id"),
            expr("max(career) AS record_points"),
        )
    )
    date_window = Window.orderBy("game_date")
    previous_record = F.max("record_points").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    records = daily_leaders.withColumn("previous_points", previous_record).filter(
        "previous_points IS NULL OR record_points > previous_points"
    )
    previous_holder = lag("player_id").over(date_window).alias("previous_player_id")
    return records.select(
        "game_date", "player_id", "record_points", previous_holder, "previous_points"
    )
