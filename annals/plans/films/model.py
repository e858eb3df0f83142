"""Table definitions and shared credit transformations for the film warehouse.

A *credit* is one row of ``actor_films``; duplicates are counted. Actors are keyed by ID, so actors
with the same name stay distinct and a name change affects nothing else. Each actor has a yearly
*snapshot* from their first credit onward, holding all films to date, whether they were active that
year, and the quality class of their latest rated year. A *version* covers consecutive years with
the same quality class and activity status.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from annals.functions.bands import Bands
from annals.functions.lists import join_with_commas, total
from annals.operators.cumulative import (
    CumulativeSpec,
    ItemListSpec,
    cumulate_as_of,
    cumulate_spans,
)
from annals.operators.scd import Scd2Spec, merge_adjacent
from annals.sources.inputs import read_input
from annals.sources.loads import TableSpec

FIRST_YEAR, LAST_YEAR = 1970, 2021

# Quality class thresholds, applied to an actor's average film rating for the year.
QUALITY_BANDS = Bands(above={"star": 8, "good": 7, "average": 6}, lowest="bad")

CAREER_SPEC = CumulativeSpec(
    key=("actorid",),
    period="year",
    measure="rating",
    bands=QUALITY_BANDS,
    band="quality_class",
    as_of="current_year",
    count="film_count",
    carry=("actor",),
    items=ItemListSpec(
        "films", fields=("film", "film_id", "votes", "rating"), order=("film_id",)
    ),
)

ACTOR_VERSIONING = Scd2Spec(
    key=("actorid",),
    tracked=("quality_class", "is_active"),
    period="current_year",
    start="start_year",
    end="end_year",
    carry=("actor",),
)

ACTORS = TableSpec(
    name="actors",
    schema="""
        actorid string, actor string,
        films array<struct<film: string, film_id: string, votes: int, rating: float>>,
        film_count bigint, quality_class string, is_active boolean, current_year int""",
    primary_key=("actorid", "current_year"),
    labels={"quality_class": QUALITY_BANDS.labels},
    period="current_year",
    # This is by far the largest table. Films rarely repeat within a file, so dictionary encoding
    # only adds overhead.
    write_options={"compression": "zstd", "parquet.enable.dictionary": "false"},
)

# Snapshots without film arrays. Rows stay small even when credits are heavily skewed by actor.
LEAN_ACTORS = replace(
    ACTORS,
    name="lean_actors",
    schema="""
        actorid string, actor string, film_count bigint, quality_class string, is_active boolean,
        current_year int""",
    write_options={},
)

ACTOR_HISTORY = TableSpec(
    name="actor_history",
    schema="""
        actorid string, actor string, quality_class string, is_active boolean,
        start_year int, end_year int, current_year int""",
    primary_key=("actorid", "start_year", "current_year"),
    labels={"quality_class": QUALITY_BANDS.labels},
    upsert_key=("actorid", "current_year"),
    period="current_year",
)


def to_credits(actor_films: DataFrame) -> DataFrame:
    """Rename ``filmid`` to ``film_id`` to match the schema of the ``films`` array."""
    return actor_films.withColumnRenamed("filmid", "film_id")


def read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all credits from an input directory."""
    return to_credits(read_input(spark, data_dir, "actor_films"))


def filter_credits_in_scope(
    credits: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> DataFrame:
    """Keep credits with a non-null actor ID and a year from ``first`` through ``last``."""
    return credits.filter(
        f"actorid IS NOT NULL AND year BETWEEN {first:d} AND {last:d}"
    )


def build_actor_snapshot(
    credits: DataFrame, year: int = LAST_YEAR, first: int = FIRST_YEAR
) -> DataFrame:
    """Build the cumulative actor snapshot for ``year`` directly from credits."""
    return cumulate_as_of(credits, CAREER_SPEC, first, year)


def build_actor_spans(
    credits: DataFrame, as_of: int = LAST_YEAR, first: int = FIRST_YEAR
) -> DataFrame:
    """Build one span per actor for each active year or inactive period, with name and class."""
    return cumulate_spans(
        credits, CAREER_SPEC, first, as_of, ACTOR_VERSIONING.start, ACTOR_VERSIONING.end
    )


def build_actor_versions(
    credits: DataFrame, as_of: int = LAST_YEAR, first: int = FIRST_YEAR
) -> DataFrame:
    """Build SCD Type 2 history from credits, without film arrays or a row per inactive year."""
    versions = merge_adjacent(
        build_actor_spans(credits, as_of, first), ACTOR_VERSIONING
    )
    return versions.withColumn(ACTOR_VERSIONING.period, lit(as_of))


def film_summary_columns() -> list[Column]:
    """Return the scalar ``film_ids`` and ``total_votes`` columns that summarize ``films``."""
    return [
        join_with_commas(col("films.film_id")).alias("film_ids"),
        total(col("films.votes")).alias("total_votes"),
    ]


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace the ``films`` array in actor snapshots with ``film_summary_columns``."""
    actor_cols = [
        "actorid",
        "current_year",
        "actor",
        "quality_class",
        "is_active",
        "film_count",
    ]
    return snapshots.select(*actor_cols, *film_summary_columns())
