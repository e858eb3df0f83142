"""Trends in quality class and activity across the actor population.

A *state* is a (quality class, activity) pair. There are ten states, including the null class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lag, lead, struct

from annals.operators.markov import project_population
from annals.operators.scd import scd2_expand
from annals.plans.films.model import (
    FIRST_YEAR,
    LAST_YEAR,
    ACTOR_VERSIONING,
    build_actor_spans,
    build_actor_versions,
    read_credits,
)

STATE_COLUMNS = ACTOR_VERSIONING.tracked


def quality_class_census(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return actor, entry and debut counts and the mean years in state, per year and state."""
    versions = build_actor_versions(
        read_credits(spark, data_dir), last_year, first_year
    )
    is_first = lag("start_year").over(ACTOR_VERSIONING.in_order).isNull()
    # Pre-aggregate versions with the same state and bounds before expanding them into years.
    grouped = versions.withColumn("is_first", is_first).groupBy(
        *STATE_COLUMNS, "start_year", "end_year"
    )
    counts = grouped.agg(
        expr("count(*) AS versions"), expr("count_if(is_first) AS firsts")
    )
    yearly_counts = scd2_expand(counts, ACTOR_VERSIONING).selectExpr(
        "*", "current_year - start_year + 1 AS held"
    )
    return yearly_counts.groupBy("current_year", *STATE_COLUMNS).agg(
        expr("sum(versions) AS actors"),
        expr("sum(if(held = 1, versions, 0)) AS entered"),
        expr("sum(if(held = 1, firsts, 0)) AS debuts"),
        expr("sum(held * versions) / sum(versions) AS mean_years_held"),
    )


def quality_class_transitions(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the count, share and years spent in the source state for each state transition."""
    transitions = _aggregate_transitions(
        build_actor_versions(read_credits(spark, data_dir), last_year, first_year)
    )
    return transitions.filter("target IS NOT NULL").selectExpr(
        "source.quality_class AS from_class",
        "source.is_active AS from_active",
        "target.quality_class AS to_class",
        "target.is_active AS to_active",
        "spans AS moves",
        "spans / sum(spans) OVER (PARTITION BY source) AS share",
        "years / spans AS mean_years",
        "max_years",
    )


def quality_class_forecast(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    years_ahead: int = 10,
) -> DataFrame:
    """Forecast yearly actor counts per state with a Markov chain, assuming no new actors."""
    # A span of n years contributes n - 1 self-transitions. It then either transitions to the
    # next span or, if there is none, counts towards the current population.
    chain = _aggregate_transitions(
        build_actor_spans(read_credits(spark, data_dir), last_year, first_year)
    ).selectExpr(
        "source",
        """inline(array(
            (source AS target, years - spans AS steps, if(target IS NULL, spans, 0) AS members),
            (target, spans AS steps, 0 AS members)))""",
    )
    forecast = project_population(chain.filter("target IS NOT NULL"), years_ahead)
    return forecast.selectExpr(
        f"{last_year:d} + ahead AS forecast_year",
        "state.*",
        "expected AS expected_actors",
    )


def _aggregate_transitions(spans: DataFrame) -> DataFrame:
    """Aggregate span counts and durations by ``source`` state and next ``target`` state, if any."""
    state = struct(*STATE_COLUMNS)
    transitions = spans.select(
        state.alias("source"),
        lead(state).over(ACTOR_VERSIONING.in_order).alias("target"),
        expr("end_year - start_year + 1 AS length"),
    )
    return transitions.groupBy("source", "target").agg(
        expr("count(*) AS spans"),
        expr("sum(length) AS years"),
        expr("max(length) AS max_years"),
    )
