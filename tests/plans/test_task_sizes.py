"""Tests that task count, rather than task size, scales with the input without changing results."""

from __future__ import annotations

import pytest

from annals.catalog import QUERIES
from annals.plans.films.bitemporal import build_bitemporal_history
from annals.plans.films.model import read_credits
from annals.runtime import sizes
from annals.runtime.session import settings
from annals.sources.inputs import read_input
from tests.support import assert_matches_sql, assert_rows_equal
from tests.test_queries import REFERENCE_SQL

LARGEST_INPUTS = {
    "film_corrections_run": "actor_films",
    "season_rollover_run": "game_details",
    "actors_backfill": "actor_films",
    "actors_scd_from_snapshots": "actor_films",
    "film_warehouse_run": "actor_films",
    "approx_season_points_quantiles": "game_details",
    "career_points_record": "game_details",
    "stream_game_details_upsert": "game_details",
    "cluster_player_seasons": "game_details",
    "player_game_outcomes": "game_details",
    "points_by_contract": "game_details",
    "top_player_in_season": "game_details",
    "longest_streak_per_player": "game_details",
    "orphan_references": "game_details",
    "teammate_pair_records": "game_details",
    "game_totals_increment": "game_details",
    "game_totals_by_grain": "game_details",
    "stream_scoring_streaks": "game_details",
    "league_report_run": "game_details",
}


@pytest.fixture
def outgrown(spark, awkward_dir, monkeypatch):
    """Provide a function that lowers ``TASK_BYTES`` so a table needs two tasks, returning the new size."""

    def reduce_task_size(table_name):
        input_bytes = sizes.estimated_bytes(read_input(spark, awkward_dir, table_name))
        monkeypatch.setattr(sizes, "TASK_BYTES", input_bytes * 2 // 3)
        return sizes.TASK_BYTES

    return reduce_task_size


@pytest.mark.parametrize("name", LARGEST_INPUTS)
def test_large_input_runs_with_bounded_task_size(spark, awkward_dir, outgrown, name):
    baseline = None if name in REFERENCE_SQL else QUERIES[name](spark, awkward_dir)
    task_bytes = outgrown(LARGEST_INPUTS[name])
    result = QUERIES[name](spark, awkward_dir)
    conf = result.sparkSession.conf
    assert (
        conf.get(sizes.SCAN_BYTES) == conf.get(sizes.SHUFFLE_BYTES) == str(task_bytes)
    )
    if baseline is None:
        assert_matches_sql(result, awkward_dir, REFERENCE_SQL[name])
    else:
        # The cluster IDs in the style column are arbitrary and may differ between runs.
        assert_rows_equal(result.drop("style"), baseline)


def test_shuffle_partitions_scale_with_input_and_caller_conf_is_preserved(spark):
    with settings(
        spark, {sizes.SCAN_BYTES: "2m", "spark.sql.session.timeZone": "Asia/Tokyo"}
    ):
        conf_before = spark.conf.getAll
        small_conf, large_conf = (
            sizes.get_sized_session(spark, n * sizes.TASK_BYTES).conf
            for n in (100, 600)
        )
        assert spark.conf.getAll == conf_before
    partition_counts = [
        int(conf.get(sizes.INITIAL_PARTITIONS)) for conf in (small_conf, large_conf)
    ]
    assert partition_counts[1] == 6 * partition_counts[0]
    assert large_conf.get(sizes.SCAN_BYTES) == str(2 * 2**20)
    assert large_conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert sizes.get_sized_session(spark, sizes.TASK_BYTES) is spark


def test_bitemporal_history_partitions_scale_with_generated_rows(
    spark, awkward_dir, monkeypatch
):
    credits = read_credits(spark, awkward_dir).select(
        "actorid", "year", "rating", "loaded_at"
    )
    monkeypatch.setattr(sizes, "TASK_BYTES", sizes.estimated_bytes(credits))
    history = build_bitemporal_history(credits, 1970, 2021, 2023)
    assert history.rdd.getNumPartitions() >= 2023 - 1970 + 1
    assert_matches_sql(history, awkward_dir, REFERENCE_SQL["actors_bitemporal_history"])
