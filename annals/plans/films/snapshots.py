"""Queries on the cumulative actors table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from annals.operators.cumulative import aggregate_by_period
from annals.plans.films.model import (
    CAREER_SPEC,
    FIRST_YEAR,
    LAST_YEAR,
    film_summary_columns,
    read_credits,
    summarize_snapshots,
)
from annals.plans.films.warehouse import (
    FilmWarehouse,
    filter_restated_rows,
    run_film_warehouse,
)
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import loaded_since, with_sized_session


def actor_year_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits by actor and year into a film summary, average rating and quality class.

    This is the increment that a yearly load adds to the snapshots. No values are carried forward,
    so the quality class is null for unrated years.
    """
    yearly_stats = aggregate_by_period(read_credits(spark, data_dir), CAREER_SPEC)
    rating_cols = [col("mean").alias("avg_rating"), "quality_class"]
    return yearly_stats.select(
        "actorid", "year", "actor", "film_count", *film_summary_columns(), *rating_cols
    )


def actors_seed_load(
    spark: SparkSession, data_dir: str, year: int = FIRST_YEAR
) -> DataFrame:
    """Create the actors table, seed it with its first year, and return that snapshot."""
    warehouse = FilmWarehouse(spark, new_scratch_path(spark, "films"), first_year=year)
    warehouse.seed(read_credits(spark, data_dir))
    return summarize_snapshots(warehouse.actors.read())


def actors_yearly_load(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Write the prior year's snapshot, incrementally load ``year`` and return the new snapshot.

    The incremental load reads no earlier credits. Inactive actors keep their films, name and class.
    """
    credits = read_credits(spark, data_dir)
    warehouse = FilmWarehouse(spark, new_scratch_path(spark, "films"))
    warehouse.rebuild_year(credits, year - 1)
    warehouse.load_year(credits, year)
    return summarize_snapshots(warehouse.actors.read(year))


@with_sized_session("actor_films")
def actors_backfill(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Backfill and return all yearly actor snapshots, including inactive years.

    This single job is equivalent to a seed load followed by an incremental load for each year.
    """
    warehouse = FilmWarehouse(spark, new_scratch_path(spark, "films"), first_year)
    warehouse.backfill(read_credits(spark, data_dir), last_year)
    return summarize_snapshots(warehouse.actors.read())


def actors_films_unnest(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Write a snapshot and explode its film arrays into one row per entry, numbered from 1.

    Apart from ``entry_no``, the rows match the input credits.
    """
    warehouse = FilmWarehouse(spark, new_scratch_path(spark, "films"))
    warehouse.rebuild_year(read_credits(spark, data_dir), year)
    film_entries = warehouse.actors.read(year).select("actorid", posexplode("films"))
    return film_entries.selectExpr("actorid", "pos + 1 AS entry_no", "col.*")


def actors_late_restatement(
    spark: SparkSession, data_dir: str, late_from: str = "2022-01-01"
) -> DataFrame:
    """Build a lean warehouse, then restate it with late credits loaded on or after ``late_from``.

    Returns each snapshot that gained a credit, with its old and new film count, quality class and
    activity status. Old values are null for years added when a late credit moves a debut earlier.
    """
    credits = read_credits(spark, data_dir)
    is_late = loaded_since(late_from)
    on_time_credits = credits.filter(~is_late)
    warehouse = FilmWarehouse(spark, new_scratch_path(spark, "films"), lean=True)
    run_concurrently(
        spark,
        lambda: warehouse.backfill(on_time_credits, LAST_YEAR),
        lambda: warehouse.backfill_history(on_time_credits, LAST_YEAR),
    )
    before_df = warehouse.actors.read()
    affected_actors = warehouse.restate(credits, credits.filter(is_late))
    return build_restatement_report(before_df, warehouse.actors.read(), affected_actors)


def build_restatement_report(
    before_df: DataFrame, after_df: DataFrame, affected_actors: DataFrame
) -> DataFrame:
    """Return restated snapshots for ``affected_actors`` with ``old_*`` and ``new_*`` columns."""
    join_keys = ["actorid", "current_year"]
    compare_cols = ["film_count", "quality_class", "is_active"]

    def select_with_prefix(snapshots: DataFrame, prefix: str) -> DataFrame:
        restated_df = filter_restated_rows(snapshots, affected_actors)
        return restated_df.selectExpr(
            *join_keys, *[f"{name} AS {prefix}_{name}" for name in compare_cols]
        )

    changes = select_with_prefix(after_df, "new").join(
        select_with_prefix(before_df, "old"), join_keys, "left"
    )
    return changes.select(
        *join_keys,
        *[f"{prefix}_{name}" for name in compare_cols for prefix in ("old", "new")],
    )


def film_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill through 2017, then load incrementally through 2021 with a simulated interruption.

    Returns the result of ``compute_yearly_counts`` for 2017 through 2021.
    """
    output_dir = new_scratch_path(spark, "films")
    run_film_warehouse(spark, data_dir, output_dir, target_year=2017)
    # Stop after three steps, when the 2020 snapshot is written but its history is not.
    run_film_warehouse(spark, data_dir, output_dir, target_year=2021, max_steps=3)
    warehouse = run_film_warehouse(spark, data_dir, output_dir, target_year=2021)
    return compute_yearly_counts(warehouse, 2017, 2021)


def compute_yearly_counts(warehouse: FilmWarehouse, first: int, last: int) -> DataFrame:
    """Count actors, active actors, film entries, versions and newly opened versions per year."""
    snapshots = warehouse.actors.read(first, last).select(
        "current_year", "is_active", "film_count"
    )
    versions = warehouse.history.read(first, last).select("current_year", "start_year")
    # The year spine ensures that years with no actors appear with zero counts.
    year_spine = warehouse.spark.range(first, last + 1, numPartitions=1)
    combined_df = (
        year_spine.selectExpr("int(id) AS current_year")
        .unionByName(snapshots, allowMissingColumns=True)
        .unionByName(versions, allowMissingColumns=True)
    )
    return combined_df.groupBy("current_year").agg(
        expr("count(is_active) AS actors"),
        expr("count_if(is_active) AS active_actors"),
        expr("coalesce(sum(film_count), 0) AS film_entries"),
        expr("count(start_year) AS versions"),
        expr("count_if(start_year = current_year) AS opened_versions"),
    )
