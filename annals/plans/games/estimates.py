"""Approximate distinct counts and quantiles of box scores, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from annals.functions.sketches import (
    build_hll_sketch,
    estimate_union_count,
    percentiles,
)
from annals.operators.grains import aggregate_by_grains
from annals.plans.games.model import join_lines_to_games, read_box_scores
from annals.sources.inputs import with_sized_session

REACH_GRAINS = {
    "team_season": ("team_id", "season"),
    "team": ("team_id",),
    "season": ("season",),
    "all": (),
}
SKETCH_ERROR = 0.0125


@with_sized_session("game_details")
def approx_players_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count box-score lines and estimate distinct players and games at each grain.

    HLL sketches are built once per team and season, then merged for the team, season and overall
    grains.
    """
    details, games = read_box_scores(spark, data_dir)
    team_seasons = join_lines_to_games(details, games, "season").groupBy(
        "team_id", "season"
    )
    sketches = team_seasons.agg(
        count("*").alias("lines"),
        build_hll_sketch("player_id", SKETCH_ERROR).alias("players"),
        build_hll_sketch("game_id", SKETCH_ERROR).alias("games"),
    )
    return aggregate_by_grains(
        sketches,
        REACH_GRAINS,
        detail_rows=F.sum("lines"),
        approx_players=estimate_union_count("players"),
        approx_games=estimate_union_count("games"),
    )


@with_sized_session("game_details")
def approx_season_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of players' season point totals, per season and across all seasons."""
    details, games = read_box_scores(spark, data_dir)
    valid_lines = details.filter("player_id IS NOT NULL AND pts IS NOT NULL")
    season_lines = join_lines_to_games(valid_lines, games, "season").filter(
        "season IS NOT NULL"
    )
    return aggregate_by_grains(
        season_lines.groupBy("player_id", "season").agg(expr("sum(pts) AS points")),
        {"season": ["season"], "all": []},
        player_seasons=count("*"),
        **percentiles("points", 50, 90, 99),
    )
