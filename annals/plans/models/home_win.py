"""Predict the probability of a home win from both teams' form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, log, struct, unix_date

from annals.functions.windows import trailing_sum
from annals.plans.games.model import explode_game_teams, get_decided_games
from annals.plans.models.store import CHANCE, StoredModel
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import read_input

# Lookback windows for team form, in days before the game date.
HORIZONS = {"season_form": 200, "recent_form": 3 * 365, "lasting_form": 30 * 365}
# Pseudocount added to both wins and losses to smooth small samples towards a 50% win rate.
PRIOR_GAMES = 10


def build_form_features(games: DataFrame) -> DataFrame:
    """Compute home minus visitor form per lookback window for each game with a result and a date.

    Form is the log-odds of a team's wins on strictly earlier dates, or 0 with no earlier games.
    Results are aggregated per team and day first, so the number of days bounds the window size.
    """
    dated_games = get_decided_games(games).filter("game_date IS NOT NULL")
    team_days = explode_game_teams(dated_games).groupBy("team_id", "game_date")
    daily_results = team_days.agg(
        expr("sum(won) AS wins"), expr("sum(1 - won) AS losses")
    )
    team_window = Window.partitionBy("team_id").orderBy("day")

    def compute_form(lookback_days: int) -> Column:
        wins = trailing_sum(col("wins"), team_window.rangeBetween, -lookback_days, -1)
        losses = trailing_sum(
            col("losses"), team_window.rangeBetween, -lookback_days, -1
        )
        return log((wins + PRIOR_GAMES) / (losses + PRIOR_GAMES))

    form_struct = struct(
        *[compute_form(days).alias(name) for name, days in HORIZONS.items()]
    )
    team_form = daily_results.withColumn("day", unix_date("game_date")).select(
        "team_id", "game_date", form_struct
    )
    for side in ("home", "visitor"):
        join_keys = [f"{side}_team_id", "game_date"]
        dated_games = dated_games.join(team_form.toDF(*join_keys, side), join_keys)
    form_diffs = [
        (col("home")[name] - col("visitor")[name]).alias(name) for name in HORIZONS
    ]
    return dated_games.select("game_id", "season", "home_team_wins", *form_diffs)


def run_home_win_model(
    games: DataFrame, folder: str, train_through: int = 2017
) -> DataFrame:
    """Train on seasons up to ``train_through``, score later ones, and save the model and metrics."""
    examples = materialize(build_form_features(games), "examples")
    is_training = col("season") <= train_through
    model = StoredModel(games.sparkSession, folder)
    model.train(examples.filter(is_training), list(HORIZONS), "home_team_wins", CHANCE)
    scored = model.score(examples.filter(~is_training))
    model.report_errors(scored, "home_team_wins")
    return scored.selectExpr("game_id", "home_team_wins", "prediction AS probability")


def predict_home_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home-win probability and actual result for each decided game after season 2017."""
    games = read_input(spark, data_dir, "games")
    return run_home_win_model(games, new_scratch_path(spark, "home-win-model"))
