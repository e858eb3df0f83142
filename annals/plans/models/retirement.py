"""Predict which active players will be retired next season."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    when,
)

from annals.functions.conditions import indicator
from annals.plans.models.store import CHANCE, StoredModel
from annals.plans.players.model import FIRST_SEASON, LAST_SEASON
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import read_input

FEATURES = (
    "age",
    "past_prime",
    "age_unknown",
    "seasons_played",
    "seasons_out",
    "just_back",
)
# Imputed debut age when the birth year is missing, peak age, and plausible bounds for clipping.
DEBUT_AGE = 21
PRIME_AGE = 27
YOUNGEST = 15
OLDEST = 50


def build_retirement_features(players: DataFrame) -> DataFrame:
    """Build point-in-time ``FEATURES`` and the ``retired`` label per player name and active season.

    The label is null where the next season's active flag is unknown.
    """
    valid_players = players.filter(
        isnotnull("player_name")
        & col("current_season").between(FIRST_SEASON, LAST_SEASON)
    )
    seasons = valid_players.groupBy(
        "player_name", col("current_season").alias("season")
    ).agg(
        F.max("is_active").alias("active"),
        F.max("birth_year").cast("bigint").alias("born"),
    )
    player_window = Window.partitionBy("player_name").orderBy("season")
    season, active = col("season"), col("active")
    birth_year = last("born", ignorenulls=True).over(player_window)
    age = season - coalesce(birth_year, first(season).over(player_window) - DEBUT_AGE)
    has_next_season = lead(season).over(player_window) == season + 1
    features = seasons.select(
        "player_name",
        season,
        active,
        when(has_next_season, ~lead(active).over(player_window)).alias("retired"),
        least(greatest(age, lit(YOUNGEST)), lit(OLDEST)).alias("age"),
        indicator(birth_year.isNull()).alias("age_unknown"),
        count_if(active).over(player_window).alias("seasons_played"),
        count_if(~active).over(player_window).alias("seasons_out"),
        indicator(~lag(active).over(player_window)).alias("just_back"),
    )
    past_prime = greatest(col("age") - PRIME_AGE, lit(0))
    return features.filter(active).drop("active").withColumn("past_prime", past_prime)


def run_retirement_model(
    players: DataFrame, folder: str, train_through: int = 2015
) -> DataFrame:
    """Train on seasons up to ``train_through`` and score later seasons with a known outcome.

    Saves the model and its ROC AUC on the scored rows.
    """
    examples = materialize(
        build_retirement_features(players).filter(isnotnull("retired")), "examples"
    )
    is_training = col("season") <= train_through
    model = StoredModel(players.sparkSession, folder)
    model.train(examples.filter(is_training), FEATURES, "retired", CHANCE)
    scored = model.score(examples.filter(~is_training)).selectExpr(
        "player_name", "season", "retired", "prediction AS probability"
    )
    labelled = scored.withColumn("label", col("retired").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    model.report(area_under_roc=auc)
    return scored


def predict_player_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retirement probability and outcome per active player and season after 2015."""
    players = read_input(spark, data_dir, "players")
    return run_retirement_model(players, new_scratch_path(spark, "retirement-model"))
