"""Audits of keys, accepted values, referential integrity and game results against box scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, get, lit

from annals.operators import integrity
from annals.operators.joins import union_all
from annals.operators.latest import get_latest_per_key
from annals.plans.games.model import RESULT_COLUMNS, deduplicate_games, read_box_scores
from annals.sources.inputs import read_input, with_sized_session

TABLE_KEYS = {
    "actor_films": ("actorid", "filmid"),
    "players": ("player_name", "current_season"),
    "games": ("game_id",),
    "game_details": ("game_id", "player_id"),
    "teams": ("team_id",),
    "players_scd": ("player_id", "start_season"),
}

ACCEPTED_VALUES = {
    "players_scd": {
        "court_role": ("guard", "forward", "center"),
        "contract_type": ("rookie", "standard", "veteran", "trial"),
    },
    "games": {"home_team_wins": (0, 1)},
    "actor_film_changes": {"op": ("upsert", "delete")},
}

# Maps each check name to (referencing table, referenced table, join key).
REFERENTIAL_CHECKS = {
    "detail_without_game": ("game_details", "games", "game_id"),
    "game_without_detail": ("games", "game_details", "game_id"),
    "detail_without_team": ("game_details", "teams", "team_id"),
    "detail_without_roster": ("game_details", "player_seasons", "player_id"),
    "roster_without_team": ("player_seasons", "teams", "team_id"),
}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null or duplicate keys in the input tables, cast to strings, with their row counts."""

    def audit_table(table: str, key_columns: tuple[str, ...]) -> DataFrame:
        key_values = array(*[col(name).cast("string") for name in key_columns])
        return integrity.find_key_violations(
            read_input(spark, data_dir, table), key_columns
        ).select(
            lit(table).alias("table_name"),
            get(key_values, 0).alias("key_1"),
            get(key_values, 1).alias("key_2"),
            "problem",
            "row_count",
        )

    return union_all(
        audit_table(table, key_columns) for table, key_columns in TABLE_KEYS.items()
    )


def domain_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report values outside each column's accepted values, with their row counts.

    With ``strict``, the first violation raises ``IntegrityError`` instead.
    """

    def audit_table(table: str) -> DataFrame:
        df = read_input(spark, data_dir, table)
        if strict:
            integrity.require_labels(df, ACCEPTED_VALUES[table], table)
        violations = integrity.find_domain_violations(df, ACCEPTED_VALUES[table])
        return violations.select(lit(table).alias("table_name"), "*")

    return union_all(map(audit_table, ACCEPTED_VALUES))


@with_sized_session("game_details")
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the basketball tables, with their row counts."""

    def run_check(
        check_name: str, table: str, referenced_table: str, join_key: str
    ) -> DataFrame:
        df = read_input(spark, data_dir, table)
        referenced_df = read_input(spark, data_dir, referenced_table)
        return integrity.find_orphan_keys(df, referenced_df, join_key).select(
            lit(check_name).alias("check_name"), "*"
        )

    return union_all(
        run_check(check_name, *relationship)
        for check_name, relationship in REFERENTIAL_CHECKS.items()
    )


@with_sized_session("game_details")
def game_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report games whose result is missing or does not reconcile with the latest box-score lines.

    All other queries take wins from ``games``, so their wins may be unreliable for these games.
    """
    details, games = read_box_scores(spark, data_dir)
    line_key = ["game_id", "team_id", "player_id"]
    precedence = ["loaded_at", "pts"]
    latest_lines = get_latest_per_key(
        details.select(*line_key, *precedence), line_key, precedence
    )
    team_scores = latest_lines.groupBy("game_id", "team_id").agg(
        expr("sum(pts) AS points")
    )
    game_scores = (
        deduplicate_games(games, *RESULT_COLUMNS)
        .join(team_scores, "game_id", "left")
        .groupBy("game_id", "home_team_wins")
        .agg(
            expr("max(points) FILTER (WHERE team_id = home_team_id) AS home_points"),
            expr(
                "max(points) FILTER (WHERE team_id = visitor_team_id) AS visitor_points"
            ),
        )
    )
    problem_expr = """
        CASE WHEN home_points IS NULL OR visitor_points IS NULL THEN 'no_box_score'
             WHEN home_team_wins IS NULL OR home_team_wins NOT IN (0, 1) THEN 'no_result'
             WHEN home_points = visitor_points THEN 'tied'
             WHEN (home_team_wins = 1) <> (home_points > visitor_points) THEN 'wrong_winner'
        END AS problem"""
    audited_games = game_scores.selectExpr(
        "game_id", problem_expr, "* EXCEPT (game_id)"
    )
    return audited_games.filter("problem IS NOT NULL")
