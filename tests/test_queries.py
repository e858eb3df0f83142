"""Test queries against their DuckDB reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from annals.catalog import QUERIES
from annals.plans.films import sql as films_sql
from annals.plans.games import sql as games_sql
from annals.plans.intake import sql as intake_sql
from annals.plans.players import sql as players_sql
from annals.plans.quality import sql as quality_sql
from annals.plans.reports import sql as reports_sql
from annals.plans.retail import sql as retail_sql
from annals.runtime.session import settings
from annals.streaming import sql as streaming_sql
from tests.support import SMALL_TASK_CONF, assert_matches_sql

SQL_MODULES = (
    films_sql,
    games_sql,
    intake_sql,
    players_sql,
    quality_sql,
    reports_sql,
    retail_sql,
    streaming_sql,
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in SQL_MODULES
    if hasattr(module, name.upper())
}

# Approximate aggregates, ML models and free text. Each has dedicated tests under ``plans``.
QUERIES_WITHOUT_SQL = (
    "approx_cumulative_actors",
    "approx_players_by_grain",
    "approx_season_points_quantiles",
    "approx_votes_by_band",
    "cluster_player_seasons",
    "game_details_csv_load",
    "players_csv_load",
    "predict_actor_class",
    "predict_home_win",
    "predict_player_retirement",
    "team_strength_ratings",
)
LARGE_KEY_QUERIES = (
    "actors_backfill",
    "best_90_game_stretch",
    "game_totals_by_grain",
    "longest_streak_per_player",
    "named_player_longest_streak",
    "player_best_scoring_stretch",
    "player_game_outcomes",
    "player_team_stints",
    "stream_credit_history",
    "team_rolling_wins",
    "team_win_streaks",
)


def test_every_query_is_covered():
    assert sorted([*REFERENCE_SQL, *QUERIES_WITHOUT_SQL]) == sorted(QUERIES)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Return a completed future per selected test. Comparisons are small, so run concurrently."""

    def assert_matches_reference(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name]
        )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["data"]) for test in tests
    ]
    futures = {}
    with ThreadPoolExecutor(max_workers=8) as pool:
        for name, data in cases:
            with suppress(pytest.skip.Exception):
                futures[name, data] = pool.submit(
                    assert_matches_reference, name, request.getfixturevalue(data)
                )
    return futures


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(comparisons, request, name, data):
    request.getfixturevalue(data)
    comparisons[name, data].result()


@pytest.mark.parametrize("name", LARGE_KEY_QUERIES)
def test_splitting_skewed_keys_preserves_results(spark, awkward_dir, name):
    with settings(spark, {**SMALL_TASK_CONF, "spark.sql.shuffle.partitions": "16"}):
        assert_matches_sql(
            QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
        )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, name):
    calendar_rows = 52 if name == "approx_cumulative_actors" else 0
    assert len(QUERIES[name](spark, empty_dir).collect()) == calendar_rows
