"""Tests comparing approximate counts, quantiles and team strength ratings with exact values."""

from __future__ import annotations

from collections import Counter

import pytest

from annals.plans.films.estimates import (
    ACTOR_SKETCHES,
    estimate_actors_by_horizon,
    approx_cumulative_actors,
    approx_votes_by_band,
    store_actor_sketches,
)
from annals.plans.films.model import read_credits
from annals.plans.films.sql import EXACT_CUMULATIVE_ACTORS, VOTES_BY_BAND
from annals.plans.games.estimates import (
    approx_players_by_grain,
    approx_season_points_quantiles,
)
from annals.plans.games.sql import (
    DECIDED_GAMES,
    EXACT_PLAYERS_BY_GRAIN,
    SEASON_POINTS,
    TEAM_RECORDS,
)
from annals.plans.games.standings import team_strength_ratings
from annals.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    run_sql,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def pair_with_sql_results(result_df, data_dir, sql, key_size):
    """Pair the non-key values of ``result_df`` with those of the reference SQL, by key.

    The first ``key_size`` columns form the key. Both results must have the same keys.
    """
    rows = result_df.collect()
    exact_rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    exact_by_key = {row[:key_size]: row[key_size:] for row in exact_rows}
    assert Counter(row[:key_size] for row in rows) == Counter(list(exact_by_key))
    return [(row[key_size:], exact_by_key[row[:key_size]]) for row in rows]


def assert_counts_are_close(pairs):
    errors = []
    for (row_count, *estimates), (exact_row_count, *counts) in pairs:
        assert row_count == exact_row_count
        errors += [
            (abs(estimate - count), count) for estimate, count in zip(estimates, counts)
        ]
    assert all(
        error <= (max(3, 0.1 * count) if count else 0) for error, count in errors
    )
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def assert_quantiles_are_close(pairs):
    for (count, *estimates), (values,) in pairs:
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )


def test_approx_cumulative_actors(spark, data_dir):
    approx_df = approx_cumulative_actors(spark, data_dir)
    assert_counts_are_close(
        pair_with_sql_results(approx_df, data_dir, EXACT_CUMULATIVE_ACTORS, key_size=1)
    )


def test_loading_new_year_does_not_rewrite_existing_sketches(
    spark, awkward_dir, folder
):
    table = Table(spark, folder, ACTOR_SKETCHES)
    credits_df = read_credits(spark, awkward_dir)
    store_actor_sketches(table, credits_df, 1970, 2020)
    mtimes_before = get_file_mtimes(folder)
    store_actor_sketches(table, credits_df.filter("year = 2021"), 2021, 2021)
    assert mtimes_before.items() < get_file_mtimes(folder).items()
    full_load_df = approx_cumulative_actors(spark, awkward_dir)
    assert_rows_equal(
        estimate_actors_by_horizon(table.read(), 1970, 2021), full_load_df
    )


def test_approx_players_by_grain(spark, data_dir):
    approx_df = approx_players_by_grain(spark, data_dir)
    assert_counts_are_close(
        pair_with_sql_results(approx_df, data_dir, EXACT_PLAYERS_BY_GRAIN, key_size=3)
    )


def test_approx_votes_by_band(spark, data_dir):
    approx_df = approx_votes_by_band(spark, data_dir)
    assert_quantiles_are_close(
        pair_with_sql_results(approx_df, data_dir, VOTES_BY_BAND, key_size=2)
    )


def test_approx_season_points_quantiles(spark, data_dir):
    approx_df = approx_season_points_quantiles(spark, data_dir)
    assert_quantiles_are_close(
        pair_with_sql_results(approx_df, data_dir, SEASON_POINTS, key_size=2)
    )


def test_strength_ratings_reproduce_team_win_totals(spark, data_dir):
    ratings_df = team_strength_ratings(spark, data_dir)
    assert_matches_sql(ratings_df.drop("strength"), data_dir, TEAM_RECORDS)

    teams = {(row.season, row.team_id): row for row in ratings_df.collect()}
    expected = {
        team: 2 * row.strength / (row.strength + 1) for team, row in teams.items()
    }
    for game in run_sql(data_dir, DECIDED_GAMES).to_pylist():
        team_keys = [
            (game["season"], game[col]) for col in ("home_team_id", "visitor_team_id")
        ]
        for team in team_keys:
            expected[team] += teams[team].strength / sum(
                teams[key].strength for key in team_keys
            )
    assert expected == pytest.approx(
        {team: row.wins + 1 for team, row in teams.items()}, abs=1e-7
    )
