"""Test Bradley-Terry ratings and Markov population projections against their defining equations."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.errors import PythonException

from annals.operators.markov import project_population
from annals.operators.ratings import fit_bradley_terry
from tests.support import assert_rows_equal, create_dataframe


def test_expected_wins_equal_actual_wins(spark):
    rng = Random(1)
    games = [("mixed", *rng.sample(range(12), 2)) for _ in range(300)]
    games += (
        [("lopsided", 1, 2)] * 5000 + [("lopsided", 2, 3)] * 5000 + [("lopsided", 8, 9)]
    )
    games += [("even", 1, 2), ("even", 2, 1)]
    outcomes = [(league, winner, loser, 1) for league, winner, loser in games]
    outcomes += [(league, loser, winner, 0) for league, winner, loser in games]
    outcomes_df = create_dataframe(
        spark, "league string, team int, opponent int, won int", outcomes
    )

    ratings = fit_bradley_terry(
        outcomes_df, "league", "team", "opponent", "won"
    ).collect()
    strengths = {(row.league, row.team): row.strength for row in ratings}
    expected_wins = Counter()
    for league, team, opponent, _ in outcomes:
        team_strength = strengths[league, team]
        expected_wins[league, team] += team_strength / (
            team_strength + strengths[league, opponent]
        )
    assert len(ratings) == len(expected_wins)
    for row in ratings:
        expected_prior_wins = 2 * row.strength / (row.strength + 1)
        assert expected_wins[
            row.league, row.team
        ] + expected_prior_wins == pytest.approx(row.wins + 1, abs=1e-7)


def test_fit_raises_when_not_converged(spark):
    outcomes = [("east", 1, 2, 1), ("east", 2, 1, 0)] * 50
    outcomes_df = create_dataframe(
        spark, "league string, team int, opponent int, won int", outcomes
    )
    with pytest.raises(PythonException, match="the strengths of east did not settle"):
        fit_bradley_terry(
            outcomes_df, "league", "team", "opponent", "won", max_steps=2
        ).collect()


def test_projection_follows_probabilities_and_state_without_transitions_is_absorbing(
    spark,
):
    transitions_df = create_dataframe(
        spark,
        "source string, target string, steps int, members int",
        [("a", "a", 1, 6), ("a", "a", 2, 10), ("a", "b", 1, 0), ("b", "b", 0, 1)],
    )
    assert_rows_equal(
        project_population(transitions_df, periods=2),
        [(1, "a", 12.0), (1, "b", 5.0), (2, "a", 9.0), (2, "b", 8.0)],
    )
