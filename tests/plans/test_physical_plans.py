"""Physical plan tests for scalability: pruning, shuffle counts, and skew handling."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from annals.catalog import QUERIES
from annals.operators import joins, timeline
from annals.operators.cumulative import cumulate_backfill, cumulate_seed
from annals.operators.joins import semi_join
from annals.operators.scd import scd2_backfill, scd2_step
from annals.operators.skew import SKEW_THRESHOLD_CONF
from annals.operators.states import backfill_states
from annals.plans.films.model import (
    CAREER_SPEC,
    ACTOR_VERSIONING,
    build_actor_versions,
    read_credits,
    summarize_snapshots,
)
from annals.plans.films.warehouse import FilmWarehouse
from annals.plans.games.model import (
    join_lines_to_games,
    read_box_scores,
    with_game_columns,
)
from annals.plans.games.totals import preaggregate_lines, aggregate_by_grain
from annals.plans.players.model import PLAYER_LIFECYCLE
from annals.runtime.scratch import materialize
from annals.runtime.session import settings
from annals.sources.inputs import read_input
from tests.support import SMALL_TASK_CONF, executed_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "10000"}
AGGRESSIVE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", executed_plan(df)))


def get_file_scans(df):
    with settings(df.sparkSession, FULL_PATHS_CONF):
        return [line for line in executed_plan(df).splitlines() if "FileScan" in line]


def get_scanned_columns(df):
    schemas = [scan.split("ReadSchema: ")[-1] for scan in get_file_scans(df)]
    return set(re.findall(r"(\w+):", " ".join(schemas)))


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    film_warehouse = FilmWarehouse(spark, str(tmp_path_factory.mktemp("films")))
    film_warehouse.rebuild_year(read_credits(spark, small_dir), 2021)
    film_warehouse.backfill_history(read_credits(spark, small_dir), 2020)
    return film_warehouse


@pytest.fixture
def hot_lines(spark):
    lines = spark.range(60_000, numPartitions=8)
    return lines.selectExpr(
        "if(id % 3 = 0, 0, id) AS game_id", "xxhash64(id) AS payload"
    )


@pytest.mark.parametrize(
    "name",
    [
        "actor_career_summary",
        "actor_change_runs",
        "actors_scd_change_feed",
        "customer_tier_history",
        "film_cast_prior_class",
        "game_result_reconciliation",
        "longest_streak_per_player",
        "orphan_references",
        "player_game_outcomes",
        "player_name_linkage",
        "points_by_contract",
        "roster_turnover",
        "scoring_leaders_by_grain",
        "team_rolling_wins",
        "top_team_by_wins",
    ],
)
def test_plan_avoids_forced_broadcast_single_partition_and_python_udfs(
    spark, small_dir, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(QUERIES[name](spark, small_dir))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python|Pandas", plan)


def test_backfills_shuffle_only_their_input(spark, small_dir, warehouse):
    credits = read_credits(spark, small_dir)
    players = read_input(spark, small_dir, "players")
    assert count_shuffles(backfill_states(players, PLAYER_LIFECYCLE, 1996, 2022)) == 1
    assert (
        count_shuffles(scd2_backfill(warehouse.actors.read(), ACTOR_VERSIONING, 2021))
        == 1
    )
    assert count_shuffles(build_actor_versions(credits)) == 2
    last_stage = executed_plan(
        cumulate_backfill(credits, CAREER_SPEC, 1970, 2021)
    ).split("Exchange")[0]
    assert "Generate explode(sequence(" in last_stage


def test_yearly_load_pushes_down_year_filter(spark, small_dir):
    (scan,) = get_file_scans(
        cumulate_seed(read_credits(spark, small_dir), CAREER_SPEC, 1999)
    )
    assert "GreaterThanOrEqual(year,1999), LessThanOrEqual(year,1999)" in scan


def test_scd2_merge_prunes_films_column_and_shuffles_only_open_versions(warehouse):
    merged = scd2_step(
        warehouse.history.read(2020),
        warehouse.actors.read(2021),
        ACTOR_VERSIONING,
        2021,
    )
    assert "quality_class" in get_scanned_columns(
        merged
    ) and "films" not in get_scanned_columns(merged)
    assert count_shuffles(merged) == 2
    assert sum("EqualTo(end_year,2020)" in scan for scan in get_file_scans(merged)) == 1


def test_summary_prunes_unused_nested_fields(warehouse):
    fields = get_scanned_columns(summarize_snapshots(warehouse.actors.read())) & set(
        CAREER_SPEC.items.fields
    )
    assert fields == {"film_id", "votes"}


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    leaderboard_plan = executed_plan(
        QUERIES["scoring_leaders_by_grain"](spark, small_dir)
    )
    assert re.search(r"WindowGroupLimit .* Partial", leaderboard_plan)
    top_scorer = QUERIES["top_player_for_team"](spark, small_dir)
    assert "TakeOrderedAndProject" in executed_plan(top_scorer)
    assert get_scanned_columns(top_scorer) == {
        "team_id",
        "player_id",
        "player_name",
        "pts",
    }


def test_totals_scan_lines_once_and_join_games_once(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONF):
        totals = aggregate_by_grain(
            preaggregate_lines(*read_box_scores(spark, small_dir))
        )
        assert len(get_file_scans(totals)) == 2 and count_shuffles(totals) == 5
        assert re.findall("Join|Window", executed_plan(totals)) == ["Join"]


@pytest.mark.parametrize("name", ["team_rolling_wins", "scoring_streak_ids"])
def test_sliced_timeline_scans_lines_once_and_sorts_each_slice_once(
    spark, awkward_dir, monkeypatch, name
):
    step_dfs = []

    def materialize_spy(df, purpose):
        step_dfs.append(df)
        return materialize(df, purpose)

    monkeypatch.setattr(timeline, "materialize", materialize_spy)
    with settings(
        spark,
        {**SMALL_TASK_CONF, **FULL_PATHS_CONF, "spark.sql.shuffle.partitions": "64"},
    ):
        step_dfs.append(QUERIES[name](spark, awkward_dir))
        scans = [scan for step_df in step_dfs for scan in get_file_scans(step_df)]
        plans = "".join(map(executed_plan, step_dfs))
    assert sum("game_details" in scan for scan in scans) == 1
    sort_pattern = (
        r"Sort \[\w+_id#\w+ ASC NULLS FIRST, _(?:slice|block)#\w+ ASC NULLS FIRST,"
    )
    sorts = re.findall(rf"{sort_pattern}(?:.*\n)+?.*FileScan.*", plans)
    assert sum("_slice:int" in sort for sort in sorts) == 1


def test_lookup_table_is_broadcast_only_within_row_limit(spark, hot_lines, monkeypatch):
    def is_broadcast(row_count):
        games = joins.prepare_lookup_table(
            spark.range(row_count).toDF("game_id"), "test"
        )
        return "Broadcast" in executed_plan(hot_lines.join(games, "game_id"))

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    with settings(spark, NO_BROADCAST_CONF):
        assert is_broadcast(10) and not is_broadcast(11)


def test_skewed_game_id_is_split_across_tasks(spark, hot_lines):
    games = spark.range(60_000).selectExpr("id AS game_id", "int(id % 27) AS season")
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined = with_game_columns(hot_lines, games, "season").agg(
            F.max("payload"), count("season")
        )
        assert joined.collect()[0][1] == 60_000
    assert "skew=true" in executed_plan(joined)


def test_heavily_duplicated_key_is_joined_without_shuffle(spark, hot_lines):
    games = spark.range(1, 60_001).selectExpr("id % 30000 AS game_id", "2020 AS season")
    with settings(spark, {**NO_BROADCAST_CONF, SKEW_THRESHOLD_CONF: "1000"}):
        joined = join_lines_to_games(hot_lines.select("game_id"), games, "season")
        rows = joined.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.season for row in rows) == {2020: 40_000, None: 20_000}
    assert (
        max(Counter(row.task for row in rows if row.game_id == 0).values())
        == 20_000 / 8
    )


def test_semi_join_splits_skewed_key_between_aggregations_on_same_key(spark, hot_lines):
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        matched = semi_join(hot_lines, hot_lines.select("game_id").where("game_id < 2"))
        counts = matched.groupBy("game_id").agg(count("*"), F.max("payload"))
        assert sorted(row[:2] for row in counts.collect()) == [(0, 20_000), (1, 1)]
    assert "skew=true" in executed_plan(counts)


def test_cumulative_backfill_shuffles_credits_once(spark, awkward_dir):
    assert (
        count_shuffles(
            cumulate_backfill(read_credits(spark, awkward_dir), CAREER_SPEC, 1970, 2021)
        )
        == 1
    )


def test_only_season_leader_names_are_shuffled(spark, awkward_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(QUERIES["top_player_in_season"](spark, awkward_dir))
    assert re.search(
        r"Exchange hashpartitioning\(game_id(.*\n)+.*Broadcast.* LeftSemi", plan
    )
