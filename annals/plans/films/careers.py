"""Reports on actor careers and film casts.

Credits are aggregated to one row per actor and year before applying window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, last

from annals.operators.cumulative import aggregate_by_period
from annals.plans.films.model import (
    CAREER_SPEC,
    FIRST_YEAR,
    LAST_YEAR,
    filter_credits_in_scope,
    read_credits,
)


def actor_career_summary(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Summarize each actor's career span, breaks, best film and vote-weighted rating.

    The best film has the highest rating, with ties broken by most votes, then smallest ID.
    """
    credits = filter_credits_in_scope(
        read_credits(spark, data_dir), first_year, last_year
    ).selectExpr(
        "*",
        "struct(-rating, votes IS NULL, -bigint(votes), film_id) AS rank",
        "if(rating IS NOT NULL AND votes > 0, votes, NULL) AS weight",
    )
    yearly_stats = credits.groupBy("actorid", "year").agg(
        expr("count(*) AS films"),
        expr(
            "min(rank) FILTER (WHERE film_id IS NOT NULL AND rating IS NOT NULL) AS best"
        ),
        expr("sum(double(rating) * weight) AS weighted"),
        expr("sum(weight) AS weight"),
    )
    gap_years = expr("year - lag(year) OVER (PARTITION BY actorid ORDER BY year) - 1")
    by_actor = yearly_stats.withColumn("idle", gap_years).groupBy("actorid")
    return by_actor.agg(
        expr("min(year) AS first_year"),
        expr("max(year) AS last_year"),
        expr("count(*) AS active_years"),
        expr("count_if(idle > 0) AS comebacks"),
        expr("coalesce(max(idle), 0) AS longest_break"),
        expr("sum(films) AS film_count"),
        expr("min(best).film_id AS best_film_id"),
        expr("sum(weighted) / sum(weight) AS weighted_rating"),
    )


def film_cast_prior_class(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count debuts, comebacks and cast members by prior-year quality class, per film and year.

    A film's own rating is excluded, so the counts can be used to predict it without target leakage.
    """
    credits = filter_credits_in_scope(
        read_credits(spark, data_dir), first_year, last_year
    )
    actor_window = Window.partitionBy("actorid").orderBy("year")
    prior_years_window = actor_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_status = aggregate_by_period(credits, CAREER_SPEC.without_items()).select(
        "actorid",
        "year",
        last("quality_class", ignorenulls=True)
        .over(prior_years_window)
        .alias("prior_class"),
        lag("year").over(actor_window).alias("last_worked"),
    )
    cast_credits = credits.selectExpr("film_id AS filmid", "year", "actorid").filter(
        "filmid IS NOT NULL"
    )
    by_film_year = (
        cast_credits.distinct()
        .join(prior_status, ["actorid", "year"])
        .groupBy("filmid", "year")
    )
    return by_film_year.agg(
        expr("count(*) AS cast_size"),
        expr("count_if(prior_class = 'star') AS stars"),
        expr("count_if(prior_class = 'good') AS good"),
        expr("count_if(prior_class = 'average') AS average"),
        expr("count_if(prior_class = 'bad') AS bad"),
        expr("count(last_worked) - count(prior_class) AS unrated"),
        expr("count_if(last_worked IS NULL) AS debuts"),
        expr("count_if(last_worked < year - 1) AS comebacks"),
    )
