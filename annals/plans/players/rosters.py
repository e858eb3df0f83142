"""Roster turnover, and record linkage from status rows to roster player ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, lag, when

from annals.functions.names import normalize_name
from annals.operators.joins import join_null_safe
from annals.sources.inputs import read_input


def roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per team and season who stayed, returned, transferred in, debuted or departed.

    The first four sum to the roster size. A traded player is on several rosters in one season.
    """
    player_seasons = read_input(spark, data_dir, "player_seasons")
    memberships = (
        player_seasons.select("player_id", "team_id", "season").dropna().distinct()
    )
    memberships = memberships.selectExpr(
        "*", "min(season) OVER (PARTITION BY player_id) AS debut"
    ).selectExpr(
        "*",
        "lag(season) OVER (PARTITION BY player_id, team_id ORDER BY season) AS last_here",
    )
    roster_counts = memberships.groupBy("team_id", "season").agg(
        expr("count(*) AS roster_size"),
        expr("count_if(last_here + 1 = season) AS stayed"),
        expr("count_if(last_here + 1 < season) AS returned"),
        expr("count_if(last_here IS NULL AND debut < season) AS transferred"),
        expr("count_if(debut = season) AS debuts"),
    )
    team_window = Window.partitionBy("team_id").orderBy("season")
    is_consecutive = lag("season").over(team_window) + 1 == col("season")
    departed = when(
        is_consecutive, lag("roster_size").over(team_window) - col("stayed")
    ).otherwise(0)
    return roster_counts.withColumn("departed", departed)


def match_names_to_ids(players: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """Return each raw name's candidate id count and best match, joining on the normalized name.

    The best match shares the most seasons with the name's active ones; ties go to the smallest id.
    """
    normalized_name = normalize_name(col("player_name")).alias("name")
    name_variants = (
        players.filter("player_name IS NOT NULL")
        .groupBy("player_name")
        .agg(expr("collect_set(current_season) FILTER (WHERE is_active) AS active"))
        .select("*", normalized_name)
    )
    roster_names = (
        player_seasons.select("player_id", "player_name")
        .distinct()
        .select("player_id", normalized_name)
    )
    careers = player_seasons.groupBy("player_id").agg(
        expr("sort_array(collect_set(season)) AS seasons")
    )
    # Players with the same name and seasons differ only by id, so collapse them into one row.
    # This limits join fan-out to a name's distinct season sets, however common the name is.
    candidates = (
        join_null_safe(roster_names.distinct(), careers, ["player_id"], "inner")
        .groupBy("name", "seasons")
        .agg(expr("min(player_id) AS player_id"), expr("count(*) AS ids"))
    )
    scored_pairs = name_variants.join(candidates, "name", "left").selectExpr(
        "*", "bigint(array_size(array_intersect(active, seasons))) AS shared"
    )
    return scored_pairs.groupBy("player_name").agg(
        expr("coalesce(sum(ids), 0) AS candidates"),
        expr("min(struct(-shared, player_id)).player_id AS player_id"),
        expr("max(shared) AS shared_seasons"),
    )


def player_name_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each name in the status rows to a player id, handling name variants and shared names."""
    players = read_input(spark, data_dir, "players")
    return match_names_to_ids(players, read_input(spark, data_dir, "player_seasons"))
