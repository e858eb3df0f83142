"""K-means clustering of each player's per-season rates into playing styles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    isnotnull,
    lit,
    posexplode,
    stddev_pop,
    struct,
)

from annals.errors import ConvergenceError
from annals.functions.conditions import all_not_null
from annals.plans.games.model import join_lines_to_games, read_box_scores
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import with_sized_session
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

# Maps each per-36-minute rate to its source column.
RATES = {"pts_per_36": "pts", "reb_per_36": "reb", "ast_per_36": "ast"}
MIN_MINUTES = 100

# The arrays follow the order of RATES. Centroids are standardized: (rate - mean) / stddev.
STYLES = TableSpec(
    "styles",
    "style int, centre array<double>, means array<double>, deviations array<double>",
)


def compute_season_rates(details: DataFrame, games: DataFrame) -> DataFrame:
    """Compute ``RATES`` per player and season with at least ``MIN_MINUTES`` in complete lines."""
    complete_lines = details.filter(
        all_not_null("player_id", *RATES.values()) & (col("mins") > 0)
    )
    lines = join_lines_to_games(complete_lines, games, "season").filter(
        isnotnull("season")
    )
    season_rates = lines.groupBy("player_id", "season").agg(
        F.sum("mins").alias("minutes"),
        *[
            (36 * F.sum(stat) / F.sum("mins")).alias(rate)
            for rate, stat in RATES.items()
        ],
    )
    return season_rates.filter(col("minutes") >= MIN_MINUTES).drop("minutes")


def fit_style_clusters(
    rates: DataFrame,
    table: Table,
    num_clusters: int = 4,
    seed: int = 1,
    max_steps: int = 500,
) -> None:
    """Cluster the standardized rates and store each centroid with the scaling statistics.

    Raises ``ConvergenceError``, and stores nothing, if k-means does not converge in ``max_steps``.
    """
    stats_df = rates.agg(
        array(*map(avg, RATES)).alias("means"),
        array(*map(stddev_pop, RATES)).alias("deviations"),
    )
    stats = stats_df.first()
    if None in stats.means:
        table.create()
        return
    features = rates.select(
        array_to_vector(array(*_standardize_rates(stats))).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=max_steps + 1, tol=5e-3).fit(
        features
    )
    if model.summary.numIter > max_steps:
        raise ConvergenceError(f"the styles did not settle in {max_steps} steps")
    centroids = array(*[lit(centroid.tolist()) for centroid in model.clusterCenters()])
    table.replace(stats_df.select(posexplode(centroids).alias("style", "centre"), "*"))


def assign_styles(rates: DataFrame, table: Table) -> DataFrame:
    """Add the ``style`` of the nearest stored centroid, even for seasons unseen in training."""
    candidates = []
    for cluster in table.read().collect():
        diffs = [
            rate - coord
            for rate, coord in zip(_standardize_rates(cluster), cluster.centre)
        ]
        squared_distance = sum(diff * diff for diff in diffs)
        candidates.append(
            struct(
                squared_distance.alias("distance"), lit(cluster.style).alias("style")
            )
        )
    nearest_style = array_min(array(*candidates))["style"] if candidates else lit(None)
    return rates.withColumn("style", nearest_style.cast("int"))


def run_style_model(details: DataFrame, games: DataFrame, folder: str) -> DataFrame:
    """Fit and store the style clusters, then assign a style to each season in the training data."""
    rates = materialize(compute_season_rates(details, games), "rates")
    table = Table(details.sparkSession, folder, STYLES)
    fit_style_clusters(rates, table)
    return assign_styles(rates, table)


@with_sized_session("game_details")
def cluster_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player seasons into 4 styles by points, rebounds and assists per 36 minutes."""
    return run_style_model(
        *read_box_scores(spark, data_dir), new_scratch_path(spark, "styles")
    )


def _standardize_rates(stats: Row) -> list[Column]:
    return [
        (col(rate) - mean) / stddev if stddev else lit(0.0)
        for rate, mean, stddev in zip(RATES, stats.means, stats.deviations)
    ]
