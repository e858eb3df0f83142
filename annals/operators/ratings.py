"""Bradley-Terry strength ratings from pairwise results."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

# The fit has converged when every log-strength update is smaller than this.
_TOLERANCE = 1e-10
# Stopping the inner conjugate gradient solve early only makes the Newton step less accurate.
_MAX_INNER_STEPS = 500


def fit_bradley_terry(
    df: DataFrame,
    league_col: str,
    team_col: str,
    opponent_col: str,
    won_col: str,
    max_steps: int = 500,
) -> DataFrame:
    """Fit a model per league and return each team's ``games_played``, ``wins`` and ``strength``.

    ``df`` has two rows per game, one for each team. A team of strength a beats one of strength b
    with probability a / (a + b). As regularization, every team also gets one win and one loss
    against a fixed opponent of strength 1, which makes the solution unique and finite. The job
    fails if a league does not converge within ``max_steps`` iterations.

    Games are first aggregated to one row per team and opponent. Only that table is sent to the
    league's task, so the task's input size depends on the number of teams rather than games.
    """
    matchups = df.groupBy(league_col, team_col, opponent_col).agg(
        count("*").alias("games_played"), F.sum(won_col).alias("wins")
    )
    output_template = matchups.drop(opponent_col).withColumn(
        "strength", lit(None).cast("double")
    )

    # These are nested so they are serialized by value and executors do not need this package.
    def solve_cg(
        matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
    ) -> np.ndarray:
        """Solve a linear system by conjugate gradients, without building a team-by-team matrix."""
        solution = np.zeros_like(rhs)
        residual = rhs
        direction = rhs
        for _ in range(_MAX_INNER_STEPS):
            residual_sq = residual @ residual
            if residual_sq <= _TOLERANCE * (rhs @ rhs):
                break
            product = matvec(direction)
            step_size = residual_sq / (direction @ product)
            solution = solution + step_size * direction
            residual = residual - step_size * product
            direction = residual + (residual @ residual) / residual_sq * direction
        return solution

    def fit_league(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([team_col, opponent_col])
        teams = pdf.groupby([league_col, team_col], as_index=False)[
            ["games_played", "wins"]
        ].sum()
        team_idx, opp_idx = (
            np.searchsorted(teams[team_col], pdf[name])
            for name in (team_col, opponent_col)
        )
        games = pdf["games_played"].to_numpy()
        wins = teams["wins"].to_numpy() + 1

        def newton_step(log_strength: np.ndarray) -> np.ndarray:
            win_prob = 1 / (1 + np.exp(log_strength[opp_idx] - log_strength[team_idx]))
            prior_prob = 1 / (1 + np.exp(-log_strength))
            win_var = games * win_prob * (1 - win_prob)
            prior_var = 2 * prior_prob * (1 - prior_prob)
            return solve_cg(
                lambda v: np.bincount(team_idx, win_var * (v[team_idx] - v[opp_idx]))
                + prior_var * v,
                wins - np.bincount(team_idx, games * win_prob) - 2 * prior_prob,
            )

        log_strength = np.zeros(len(teams))
        for _ in range(max_steps):
            step = newton_step(log_strength)
            max_update = np.abs(step).max()
            # Damp large steps to keep Newton's method from overshooting.
            log_strength += step / max(1.0, 2 * max_update)
            if max_update < _TOLERANCE:
                return teams.assign(strength=np.exp(log_strength))
        raise ArithmeticError(f"the strengths of {teams[league_col][0]} did not settle")

    return matchups.groupBy(league_col).applyInPandas(
        fit_league, output_template.schema
    )
