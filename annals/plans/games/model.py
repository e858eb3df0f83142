"""The views of games and box scores that the basketball jobs share.

A *line* is one row of ``game_details``. A team wins a game as the home team with result 1 or as the
visitor with result 0; any other result, or a game that ``games`` lacks, is nobody's win.

``games`` grows with the box scores, so no join here asks for its broadcast. Spark broadcasts a side
whose size it knows to be small, and otherwise shuffles and splits the hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from annals.functions.conditions import all_not_null
from annals.operators.skew import skew_aware_left_join
from annals.operators.timeline import Timeline
from annals.sources.inputs import read_input

# Games on one date follow their ids. Games without a date, or unknown ones, come last.
GAME_ORDER = ("game_date", "game_id")
RESULT_COLUMNS = ("home_team_id", "visitor_team_id", "home_team_wins")
# The ways to count wins, and the 0/1 column of each.
WIN_MODES = {"all": "won", "home": "home_won"}

# The games in a team's stretch, and the points that a game of a scoring streak must exceed.
WINDOW_GAMES = 90
POINTS_THRESHOLD = 10


def read_box_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The ``game_details`` and ``games`` tables of an input folder."""
    return read_input(spark, data_dir, "game_details"), read_input(
        spark, data_dir, "games"
    )


def deduplicate_games(games: DataFrame, *columns: str) -> DataFrame:
    """One row per game with the given columns. The day of play is called ``game_date``.

    Rows with one id are exact copies. Removing them by all columns, and not by id, gives a later
    join on the id a shuffle of its own, without which Spark would not split a hot game.
    """
    renamed = games.withColumnRenamed("game_date_est", "game_date")
    return renamed.select("game_id", *columns).distinct()


def with_game_columns(totals: DataFrame, games: DataFrame, *columns: str) -> DataFrame:
    """Add columns of their game to rows aggregated from lines; null if the game is unknown."""
    return totals.join(deduplicate_games(games, *columns), "game_id", "left")


def join_lines_to_games(
    details: DataFrame, games: DataFrame, *columns: str
) -> DataFrame:
    """Like ``with_game`` for raw lines, of which one game may have any number."""
    return skew_aware_left_join(details, deduplicate_games(games, *columns), "game_id")


def with_wins(rows: DataFrame) -> DataFrame:
    """Add ``won`` and ``home_won`` to rows that have a ``team_id`` and the ``RESULT_COLUMNS``."""
    at_home = "team_id = home_team_id AND home_team_wins = 1"
    away = "team_id = visitor_team_id AND home_team_wins = 0"
    return rows.selectExpr(
        "*", f"if({at_home} OR {away}, 1, 0) AS won", f"if({at_home}, 1, 0) AS home_won"
    )


def with_team_name(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name``; null if the team is unknown."""
    return rows.join(
        teams.selectExpr("team_id", "nickname AS team_name"), "team_id", "left"
    )


def team_games(details: DataFrame, games: DataFrame, *columns: str) -> DataFrame:
    """One row per team and game in its lines, with ``won``, ``home_won`` and the game's columns."""
    played = (
        details.filter("team_id IS NOT NULL").select("team_id", "game_id").distinct()
    )
    return with_wins(with_game_columns(played, games, *columns, *RESULT_COLUMNS)).drop(
        *RESULT_COLUMNS
    )


def get_max_points_per_game(details: DataFrame, player: str = "player_id") -> DataFrame:
    """The greatest ``pts`` per player and game. Games that a player sat out are left out."""
    scored = details.filter(all_not_null(player, "pts"))
    return scored.groupBy(player, "game_id").agg(expr("max(pts) AS pts"))


def build_team_timeline(details: DataFrame, games: DataFrame) -> Timeline:
    """Each team's ``team_games`` in order of play."""
    played = team_games(details, games, "game_date")
    return Timeline.of_reduced(played, details, ["team_id"], GAME_ORDER)


def build_player_timeline(
    details: DataFrame, games: DataFrame, player: str = "player_id"
) -> Timeline:
    """Each player's ``best_lines`` in order of play."""
    lines = with_game_columns(
        get_max_points_per_game(details, player), games, "game_date"
    )
    return Timeline.of_reduced(lines, details, [player], GAME_ORDER)


def get_decided_games(games: DataFrame) -> DataFrame:
    """One row per game that has a season, two different teams and a winner."""
    decided = games.filter(
        "season IS NOT NULL AND home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)"
    )
    return deduplicate_games(decided, "game_date", "season", *RESULT_COLUMNS)


def explode_game_teams(games: DataFrame) -> DataFrame:
    """Two rows per game, adding ``team_id``, ``opponent_id``, ``won`` and ``home_won``."""
    sides = "stack(2, home_team_id, visitor_team_id, visitor_team_id, home_team_id)"
    return with_wins(games.selectExpr("*", f"{sides} AS (team_id, opponent_id)"))
