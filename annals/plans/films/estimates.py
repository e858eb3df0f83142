"""Approximate distinct counts and quantiles over credits, using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from annals.functions.bands import classify_band
from annals.functions.sketches import (
    build_hll_sketch,
    estimate_union_count,
    percentiles,
)
from annals.plans.films.model import (
    FIRST_YEAR,
    LAST_YEAR,
    QUALITY_BANDS,
    filter_credits_in_scope,
    read_credits,
)
from annals.runtime.scratch import new_scratch_path
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

ACTOR_SKETCHES = TableSpec(
    "actor_sketches",
    "year int, credit_rows bigint, actors binary",
    upsert_key=("year",),
)
SKETCH_ERROR = 0.01


def store_actor_sketches(
    table: Table, credits: DataFrame, first: int, last: int
) -> None:
    """Upsert yearly row counts and actor HLL sketches. Years outside the range are unchanged."""
    by_year = filter_credits_in_scope(credits, first, last).groupBy("year")
    actor_sketch = build_hll_sketch("actorid", SKETCH_ERROR).alias("actors")
    table.upsert(by_year.agg(expr("count(*) AS credit_rows"), actor_sketch))


def estimate_actors_by_horizon(sketches: DataFrame, first: int, last: int) -> DataFrame:
    """Return yearly credit counts and distinct actor estimates (1-year, 5-year, since ``first``)."""
    year_spine = sketches.sparkSession.range(first, last + 1, numPartitions=1)
    yearly_sketches = year_spine.selectExpr("int(id) AS year").unionByName(
        sketches.filter(col("year").between(first, last)), allowMissingColumns=True
    )
    # Replicate each sketch for its own year and every later year, with age as the year offset.
    exploded_sketches = yearly_sketches.withColumn(
        "age", explode(sequence(lit(0), last - col("year")))
    )

    def estimate_distinct_actors(num_years: int) -> Column:
        return estimate_union_count(when(col("age") < num_years, col("actors")))

    return exploded_sketches.groupBy(expr("year + age AS year")).agg(
        expr("coalesce(sum(credit_rows) FILTER (WHERE age = 0), 0) AS credit_rows"),
        estimate_distinct_actors(1).alias("actors_in_year"),
        estimate_distinct_actors(5).alias("actors_last_5_years"),
        estimate_union_count("actors").alias("actors_so_far"),
    )


def approx_cumulative_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write yearly sketches and use them to estimate yearly, five-year and all-time actor counts.

    Unlike distinct counts, sketches are mergeable, so adding a year needs no rescan of old credits.
    """
    table = Table(spark, new_scratch_path(spark, "sketches"), ACTOR_SKETCHES)
    store_actor_sketches(table, read_credits(spark, data_dir), FIRST_YEAR, LAST_YEAR)
    return estimate_actors_by_horizon(table.read(), FIRST_YEAR, LAST_YEAR)


def approx_votes_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit counts and approximate vote percentiles by release year and rating band.

    Shows the sample sizes of the ratings that determine an actor's quality class.
    """
    credits = read_credits(spark, data_dir).filter(
        "year IS NOT NULL AND votes IS NOT NULL"
    )
    rating_band = classify_band(col("rating"), QUALITY_BANDS).alias("quality_class")
    return credits.groupBy("year", rating_band).agg(
        expr("count(*) AS credit_rows"),
        *[
            estimate.alias(name)
            for name, estimate in percentiles("votes", 50, 90, 99).items()
        ],
    )
