"""Queries on the SCD Type 2 history of each actor's quality class and activity status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, when

from annals.operators.joins import union_all
from annals.operators.scd import (
    add_run_ids,
    scd2_change_feed,
    scd2_close_and_open,
    scd2_as_of_periods,
    scd2_expand,
    scd2_extend_unchanged,
    scd2_new_keys,
    scd2_split,
)
from annals.plans.films.model import (
    FIRST_YEAR,
    LAST_YEAR,
    ACTOR_VERSIONING,
    build_actor_spans,
    read_credits,
)
from annals.plans.films.warehouse import FilmWarehouse, rebuild_history
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import with_sized_session


def actors_scd_backfill(
    spark: SparkSession, data_dir: str, as_of: int = LAST_YEAR
) -> DataFrame:
    """Create and backfill the history table, returning all versions as of the given year.

    An actor's versions cover every year since their debut without gaps or overlaps. The open
    version ends in ``as_of``.
    """
    warehouse = FilmWarehouse(spark, new_scratch_path(spark, "films"))
    warehouse.history.create()
    warehouse.backfill_history(read_credits(spark, data_dir), as_of)
    return warehouse.history.read(as_of)


@with_sized_session("actor_films")
def actors_scd_from_snapshots(
    spark: SparkSession, data_dir: str, last_year: int = 2022
) -> DataFrame:
    """Backfill all snapshots, then rebuild history from them as of each of the last two years.

    ``streak_identifier`` is the 0-based version number per actor and as-of year.
    """
    output_dir = new_scratch_path(spark, "films")
    warehouse = FilmWarehouse(spark, output_dir)
    warehouse.backfill(read_credits(spark, data_dir), last_year)
    for as_of in (last_year - 1, last_year):
        rebuild_history(warehouse.actors, output_dir, as_of)
    version_window = Window.partitionBy("actorid", "current_year").orderBy("start_year")
    version_number = (row_number().over(version_window) - 1).cast("bigint")
    return warehouse.history.read().withColumn("streak_identifier", version_number)


def actors_scd_increment(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Incrementally merge a stored snapshot into the previous year's history.

    Returns the updated history, with each version's merge action in ``change_kind``.
    """
    credits = read_credits(spark, data_dir)
    warehouse = FilmWarehouse(spark, new_scratch_path(spark, "films"), lean=True)
    run_concurrently(
        spark,
        lambda: warehouse.backfill_history(credits, year - 1),
        lambda: warehouse.rebuild_year(credits, year),
    )
    warehouse.load_history_year(year)
    return warehouse.history.read_changes(year)


def actors_scd_change_feed(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return actors that are new or changed in ``year``, with their previous version, if any."""
    open_versions, snapshot = _build_merge_inputs(read_credits(spark, data_dir), year)
    return scd2_change_feed(open_versions, snapshot, ACTOR_VERSIONING)


def actors_scd_delta(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Return the versions inserted or updated in ``year``, for syncing a downstream replica.

    ``change_kind`` gives the action: update the end year for 'extended', expire the version for
    'closed', and insert it for 'changed' or 'new'. Older versions do not need to be resent.
    """
    merge_inputs = _build_merge_inputs(read_credits(spark, data_dir), year)
    open_versions, snapshot = (materialize(df, "merge-input") for df in merge_inputs)
    extended_versions = scd2_extend_unchanged(open_versions, snapshot, ACTOR_VERSIONING)
    changed_versions = scd2_close_and_open(open_versions, snapshot, ACTOR_VERSIONING)
    new_versions = scd2_new_keys(open_versions, snapshot, ACTOR_VERSIONING)
    change_kind = when(col("end_year") < year, "closed").otherwise("changed")
    return union_all(
        [
            extended_versions.withColumn("change_kind", lit("extended")),
            changed_versions.withColumn("change_kind", change_kind),
            new_versions.withColumn("change_kind", lit("new")),
        ]
    )


def actor_change_runs(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return each snapshot with its prior-year values, a change flag and a streak identifier."""
    spans = build_actor_spans(read_credits(spark, data_dir), last_year, first_year)
    snapshots = scd2_expand(spans, ACTOR_VERSIONING)
    runs = add_run_ids(
        snapshots.select("actorid", "current_year", *ACTOR_VERSIONING.tracked),
        ACTOR_VERSIONING,
    )
    return runs.withColumnRenamed("run_id", "streak_identifier")


def _build_merge_inputs(credits: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Return the prior year's open versions and the snapshot for ``year`` without film arrays."""
    spans = materialize(build_actor_spans(credits, year), "spans")
    open_versions, _ = scd2_split(
        scd2_as_of_periods(spans, ACTOR_VERSIONING, [year - 1]),
        ACTOR_VERSIONING,
        year - 1,
    )
    latest_spans = spans.filter(col("end_year") == year)
    return open_versions, latest_spans.withColumnRenamed("end_year", "current_year")
