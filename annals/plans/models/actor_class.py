"""Predict an actor's average film rating in their next active year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnotnull, lag, least, lit

from annals.functions.bands import classify_band
from annals.plans.films.model import (
    QUALITY_BANDS,
    filter_credits_in_scope,
    read_credits,
)
from annals.plans.models.store import NUMBER, StoredModel
from annals.runtime.scratch import materialize, new_scratch_path

FEATURES = ("last_rating", "recent_rating", "trust", "trusted_rating")
LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0
# Shrinkage prior: the number of rated films at which the career mean has a weight of 0.5.
PRIOR_FILMS = 2


def build_rating_features(credits: DataFrame) -> DataFrame:
    """Build ``avg_rating`` and lagged ``FEATURES`` per actor and rated year after their first."""
    rated = filter_credits_in_scope(credits).filter(isnotnull("rating"))
    actor_years = rated.groupBy("actorid", "year").agg(
        avg("rating").alias("avg_rating"), count("*").alias("films")
    )
    actor_window = Window.partitionBy("actorid").orderBy("year")
    preceding_window = actor_window.rowsBetween(Window.unboundedPreceding, -1)
    film_count = F.sum("films").over(preceding_window)
    rating_total = F.sum(col("avg_rating") * col("films")).over(preceding_window)
    features = actor_years.withColumns(
        {
            "last_rating": lag("avg_rating").over(actor_window),
            "recent_rating": avg("avg_rating").over(actor_window.rowsBetween(-3, -1)),
            "trust": film_count / (film_count + PRIOR_FILMS),
            "trusted_rating": rating_total / (film_count + PRIOR_FILMS),
        }
    )
    return features.filter(isnotnull("last_rating")).drop("films")


def run_rating_model(
    credits: DataFrame, folder: str, train_through: int = 2014
) -> DataFrame:
    """Train on years up to ``train_through``, score later years, and save the model and metrics."""
    examples = materialize(build_rating_features(credits), "examples")
    is_training = col("year") <= train_through
    model = StoredModel(credits.sparkSession, folder)
    model.train(examples.filter(is_training), FEATURES, "avg_rating", NUMBER)
    clipped_rating = least(
        greatest("prediction", lit(LOWEST_RATING)), lit(HIGHEST_RATING)
    )
    scored = model.score(examples.filter(~is_training)).withColumn(
        "prediction", clipped_rating
    )
    model.report_errors(scored, "avg_rating")
    return scored.select(
        "actorid",
        "year",
        "avg_rating",
        col("prediction").alias("predicted_rating"),
        classify_band(col("prediction"), QUALITY_BANDS).alias("predicted_class"),
    )


def predict_actor_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted mean rating per actor and rated year after 2014."""
    return run_rating_model(
        read_credits(spark, data_dir), new_scratch_path(spark, "rating-model")
    )
