"""Bitemporal actor history, recording what was known at the end of each year.

Late-arriving credits change history retroactively, so past reports cannot be reproduced from the
current history. This table stores each version with its system-time interval, ``known_from``
through ``known_to``. An actor's latest version is open-ended to avoid adding a row every year when
nothing has changed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from annals.operators.cumulative import cumulate_spans
from annals.operators.scd import Scd2Spec, merge_adjacent
from annals.plans.films.model import (
    CAREER_SPEC,
    FIRST_YEAR,
    LAST_YEAR,
    ACTOR_VERSIONING,
    filter_credits_in_scope,
    read_credits,
)
from annals.runtime.scratch import new_scratch_path
from annals.runtime.sizes import estimate_task_count
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

BITEMPORAL_HISTORY = TableSpec(
    name="known_actor_history",
    schema="""
        actorid string, start_year int, end_year int, quality_class string, is_active boolean,
        known_from int, known_to int""",
    primary_key=("actorid", "start_year", "known_from"),
)
# Identifies an actor and a system-time interval during which their known data is unchanged.
_KNOWN_INTERVAL_KEY = ("actorid", "known_from", "known_to")
_BITEMPORAL_VERSIONING = Scd2Spec(
    key=("actorid", "start_year"),
    tracked=("end_year", *ACTOR_VERSIONING.tracked),
    period="known_in",
    start="known_from",
    end="known_to",
)


def build_bitemporal_history(
    credits: DataFrame, first: int, last: int, known_through: int
) -> DataFrame:
    """Build ``BITEMPORAL_HISTORY`` rows from credits in the years ``first`` through ``last``.

    History is computed only for years in which it could have changed. Credits are pre-aggregated
    by actor, year and arrival year, so the work per actor is bounded by the number of years.
    """
    credit_ratings = filter_credits_in_scope(credits, first, last).select(
        "actorid", "year", "rating", "loaded_at"
    )
    num_partitions = estimate_task_count(
        credit_ratings, weight=known_through - first + 1
    )
    yearly_ratings = _compute_bitemporal_ratings(
        credit_ratings, known_through, num_partitions
    )
    career_spec = replace(CAREER_SPEC, key=_KNOWN_INTERVAL_KEY, carry=())
    spans = cumulate_spans(
        yearly_ratings,
        career_spec,
        first,
        last,
        ACTOR_VERSIONING.start,
        ACTOR_VERSIONING.end,
    )
    versions = merge_adjacent(
        spans, replace(ACTOR_VERSIONING, key=_KNOWN_INTERVAL_KEY, carry=())
    )
    end_year = when(col("end_year") < least("known_from", lit(last)), col("end_year"))
    started_versions = versions.filter("start_year <= known_from")
    return merge_adjacent(
        started_versions.withColumn("end_year", end_year), _BITEMPORAL_VERSIONING
    )


def get_history_known_in(history: DataFrame, year: int) -> DataFrame:
    """Return the ``BITEMPORAL_HISTORY`` versions as known at the end of ``year``."""
    known_versions = history.filter(
        lit(year).between(col("known_from"), col("known_to"))
    )
    return known_versions.drop("known_from", "known_to")


def actors_bitemporal_history(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    known_through: int = 2023,
) -> DataFrame:
    """Write and return all actor versions with their system-time intervals."""
    table = Table(spark, new_scratch_path(spark, "films"), BITEMPORAL_HISTORY)
    credits = read_credits(spark, data_dir)
    table.replace(
        build_bitemporal_history(credits, first_year, last_year, known_through)
    )
    return table.read()


def _compute_bitemporal_ratings(
    credits: DataFrame, known_through: int, num_partitions: int
) -> DataFrame:
    """Average the ratings known in each system-time interval, by actor and credit year."""
    ratings_by_arrival = (
        credits.withColumn("known", greatest("year", F.year("loaded_at")))
        .filter(col("known") <= known_through)
        .groupBy("actorid", "year", "known")
        .agg(expr("sum(rating) AS total"), expr("count(rating) AS rated"))
    )
    # Rows are exploded after this final shuffle, so Spark must not size partitions by shuffle bytes.
    ratings_by_arrival = ratings_by_arrival.repartition(num_partitions, "actorid")
    # History can change when credits arrive, and a year later, when the actor may become inactive.
    actor_arrivals = ratings_by_arrival.groupBy("actorid").agg(
        expr("collect_list(struct(year, known, total, rated)) AS arrivals"),
        expr(
            "sort_array(array_union(collect_set(known), collect_set(known + 1))) AS turns"
        ),
    )
    known_intervals = (
        actor_arrivals.selectExpr("*", "posexplode(turns) AS (turn, known_from)")
        .filter(col("known_from") <= known_through)
        .withColumn(
            "known_to", least(expr("get(turns, turn + 1) - 1"), lit(known_through))
        )
    )
    known_ratings = known_intervals.selectExpr(
        *_KNOWN_INTERVAL_KEY, "inline(arrivals)"
    ).filter("known <= known_from")
    by_interval_year = known_ratings.groupBy(*_KNOWN_INTERVAL_KEY, "year")
    return by_interval_year.agg(expr("try_divide(sum(total), sum(rated)) AS rating"))
