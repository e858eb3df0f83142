"""Player contract history, which is maintained upstream and arrives with data quality issues."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    sort_array,
)

from annals.functions.lists import join_with_commas
from annals.operators.intervals import (
    audit_spans,
    combine_histories,
    has_valid_bounds,
    join_point_in_time,
    resolve_overlaps,
)
from annals.operators.scd import Scd2Spec, merge_adjacent, scd2_rewind
from annals.plans.games.model import join_lines_to_games, read_box_scores
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import SCHEMAS, read_input, with_sized_session
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

CONTRACT_VERSIONING = Scd2Spec(
    key=("player_id",),
    tracked=("court_role", "contract_type"),
    period="season",
    start="start_season",
    end="end_season",
)

REPAIRED_CONTRACTS = TableSpec(
    name="contract_history",
    schema="""
        player_id bigint, start_season int, end_season int, court_role string,
        contract_type string""",
)
REJECTED_CONTRACTS = TableSpec("rejected_contracts", SCHEMAS["players_scd"])
CAREER_TIMELINE = TableSpec(
    name="career_timeline",
    schema="""
        player_id bigint, start_season int, end_season int, under_contract boolean,
        contract_type string, court_role string, team_ids string""",
    primary_key=("player_id", "start_season"),
)


def resolve_contract_overlaps(raw_contracts: DataFrame) -> DataFrame:
    """Resolve overlapping versions by keeping the one with the latest start for each season."""
    return resolve_overlaps(
        raw_contracts, CONTRACT_VERSIONING, precedence=("contract_type", "court_role")
    )


def store_repaired_contracts(raw_contracts: DataFrame, folder: str) -> Table:
    """Store the repaired history and quarantine rows with null or inverted bounds."""
    spark = raw_contracts.sparkSession
    repaired_table = Table(spark, folder, REPAIRED_CONTRACTS)
    rejected_table = Table(spark, folder, REJECTED_CONTRACTS)
    run_concurrently(
        spark,
        lambda: repaired_table.replace(resolve_contract_overlaps(raw_contracts)),
        lambda: rejected_table.replace(
            raw_contracts.filter(~has_valid_bounds(CONTRACT_VERSIONING))
        ),
    )
    return repaired_table


def build_career_timeline(raw_contracts: DataFrame, rosters: DataFrame) -> DataFrame:
    """Merge contracts and rosters into one history per player. A season with neither is a gap."""
    by_player_season = rosters.filter(
        "season IS NOT NULL AND team_id IS NOT NULL"
    ).groupBy(
        "player_id",
        col("season").alias("start_season"),
        col("season").alias("end_season"),
    )
    teams = by_player_season.agg(
        join_with_commas(sort_array(collect_set("team_id"))).alias("team_ids")
    )
    spans = combine_histories(
        CONTRACT_VERSIONING,
        contract=resolve_contract_overlaps(raw_contracts),
        roster=teams,
    )
    tracked_columns = {
        "under_contract": isnotnull("contract"),
        "contract_type": col("contract.contract_type"),
        "court_role": col("contract.court_role"),
        "team_ids": coalesce("roster.team_ids", lit("")),
    }
    return merge_adjacent(
        spans.withColumns(tracked_columns),
        replace(CONTRACT_VERSIONING, tracked=tuple(tracked_columns)),
    )


def player_career_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each player's contract, role and team history, with a version per change."""
    table = Table(spark, new_scratch_path(spark, "contracts"), CAREER_TIMELINE)
    inputs = [
        read_input(spark, data_dir, name) for name in ("players_scd", "player_seasons")
    ]
    table.replace(build_career_timeline(*inputs))
    return table.read()


def players_scd_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source spans with invalid bounds, duplicates, an overlap or a preceding gap."""
    return audit_spans(read_input(spark, data_dir, "players_scd"), CONTRACT_VERSIONING)


def players_scd_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the history with overlaps resolved and equal adjacent versions merged."""
    raw_contracts = read_input(spark, data_dir, "players_scd")
    return store_repaired_contracts(
        raw_contracts, new_scratch_path(spark, "contracts")
    ).read()


def players_scd_as_of(
    spark: SparkSession, data_dir: str, season: int = 2020
) -> DataFrame:
    """Return the distinct valid versions as of ``season``, open or closed, without repairs."""
    valid_contracts = read_input(spark, data_dir, "players_scd").filter(
        has_valid_bounds(CONTRACT_VERSIONING)
    )
    versions = (
        scd2_rewind(valid_contracts, CONTRACT_VERSIONING, season)
        .select(*CONTRACT_VERSIONING.columns)
        .distinct()
    )
    return versions.withColumn("is_open", col("end_season") == season)


@with_sized_session("game_details")
def points_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate box-score lines, players and points by season and the contract and role in effect.

    Lines with no matching version are grouped separately, with ``matched`` set to false.
    """
    details, games = read_box_scores(spark, data_dir)
    player_seasons = (
        join_lines_to_games(details, games, "season")
        .groupBy("player_id", "season")
        .agg(count("*").alias("lines"), F.sum("pts").alias("points"))
    )
    effective_contracts = resolve_contract_overlaps(
        read_input(spark, data_dir, "players_scd")
    )
    joined = join_point_in_time(
        player_seasons, effective_contracts, CONTRACT_VERSIONING
    )
    is_matched = isnotnull("start_season").alias("matched")
    return joined.groupBy("season", is_matched, "contract_type", "court_role").agg(
        F.sum("lines").alias("detail_rows"),
        count("player_id").alias("player_count"),
        F.sum("points").alias("total_points"),
    )
