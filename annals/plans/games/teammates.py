"""Statistics for teammate pairs in games played with and without each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from annals.functions.conditions import all_not_null
from annals.operators.joins import join_null_safe
from annals.operators.pairs import generate_pairs_per_group
from annals.plans.games.model import (
    RESULT_COLUMNS,
    read_box_scores,
    with_game_columns,
    with_wins,
)
from annals.runtime.scratch import materialize
from annals.sources.inputs import with_sized_session


@with_sized_session("game_details")
def teammate_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games, wins and points together, and games and wins apart, per team and player pair.

    Each game counts once per player, using their maximum points. Games they did not play are
    excluded.
    """
    details, games = read_box_scores(spark, data_dir)
    valid_lines = details.filter(all_not_null("team_id", "player_id", "pts"))
    max_points = valid_lines.groupBy("game_id", "team_id", "player_id").agg(
        expr("max(pts) AS pts")
    )
    appearances = with_wins(with_game_columns(max_points, games, *RESULT_COLUMNS)).drop(
        *RESULT_COLUMNS
    )
    appearances = materialize(appearances, "appearances")

    pairs = generate_pairs_per_group(
        appearances, ["game_id", "team_id", "won"], "player_id"
    )
    pair_stats = pairs.groupBy(
        "team_id", expr("a.player_id AS player_a"), expr("b.player_id AS player_b")
    ).agg(
        expr("count(*) AS games_together"),
        expr("sum(won) AS wins_together"),
        expr("sum(bigint(a.pts) + b.pts) AS points_together"),
    )
    player_totals = appearances.groupBy("team_id", "player_id").agg(
        expr("count(*) AS games"), expr("sum(won) AS wins")
    )
    for side in "ab":
        side_totals = player_totals.withColumnRenamed("player_id", f"player_{side}")
        without_teammate_cols = {
            f"{stat}_{side}_only": expr(f"{stat} - {stat}_together")
            for stat in ("games", "wins")
        }
        pair_stats = join_null_safe(
            pair_stats, side_totals, ["team_id", f"player_{side}"], "inner"
        )
        pair_stats = pair_stats.withColumns(without_teammate_cols).drop("games", "wins")
    return pair_stats
