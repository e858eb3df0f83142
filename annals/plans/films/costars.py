"""Queries on the co-star graph, where actors are connected by shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from annals.operators.grains import get_top_k
from annals.operators.graph import find_member_components, compute_member_distances
from annals.sources.inputs import read_input


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's connected component with its actor and film counts.

    Each component is identified by its smallest actor ID.
    """
    components = find_member_components(
        _read_cast_credits(spark, data_dir), "actorid", "filmid"
    )
    return components.toDF("actorid", "circle_id", "circle_actors", "circle_films")


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's shortest-path distance and next hop to the actor with the most films.

    Both are null for unreachable actors.
    """
    cast_credits = _read_cast_credits(spark, data_dir)
    film_counts = cast_credits.distinct().groupBy("actorid").count()
    top_actor = get_top_k(film_counts, ["actorid"], "count").first()
    source_id = lit(top_actor.actorid if top_actor else None).cast("string")
    sources = spark.range(1, numPartitions=1).select(source_id.alias("actorid"))
    distances = compute_member_distances(cast_credits, "actorid", "filmid", sources)
    all_actors = (
        cast_credits.select("actorid")
        .distinct()
        .withColumn("source_actorid", source_id)
    )
    return all_actors.join(
        distances.withColumnRenamed("via", "via_actorid"), "actorid", "left"
    )


def _read_cast_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    credits = read_input(spark, data_dir, "actor_films").select("actorid", "filmid")
    return credits.filter("actorid IS NOT NULL AND filmid IS NOT NULL")
