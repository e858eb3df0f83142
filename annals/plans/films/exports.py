"""CSV exports of warehouse tables for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from annals.functions.labels import validate_label
from annals.functions.lists import total
from annals.operators.numbering import sort_with_row_number
from annals.plans.films.model import (
    ACTORS,
    FIRST_YEAR,
    LAST_YEAR,
    QUALITY_BANDS,
    build_actor_snapshot,
    build_actor_versions,
    read_credits,
)
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.csv import read_csv, write_csv

HISTORY_EXPORT_SCHEMA = """
    row_no bigint, actorid string, quality_class string, is_active boolean,
    start_year int, end_year int"""


def export_snapshot(snapshot: DataFrame, export_dir: str) -> None:
    """Write an actor snapshot as gzipped CSV, serializing each film array as one JSON field."""
    write_csv(
        snapshot.select(StructType.fromDDL(ACTORS.schema).names),
        export_dir,
        compression="gzip",
    )


def import_snapshot(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an exported snapshot. Malformed records or unknown quality classes fail the job."""
    snapshot = read_csv(spark, export_dir, ACTORS.schema)
    return snapshot.withColumn(
        "quality_class", validate_label(col("quality_class"), QUALITY_BANDS.labels)
    )


def export_history(versions: DataFrame, export_dir: str) -> None:
    """Write versions as CSV, globally sorted by actor and start year, with 1-based row numbers.

    Sorting scans ``versions`` twice, so pass a materialized table.
    """
    export_df = versions.select(
        "actorid", "quality_class", "is_active", "start_year", "end_year"
    )
    write_csv(
        sort_with_row_number(export_df, ["actorid", "start_year"], "row_no"), export_dir
    )


def actors_compressed_export(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Export the latest snapshot, read it back and summarize each actor.

    Null-title and title-character counts help verify that the film arrays round-trip intact.
    """
    export_dir = new_scratch_path(spark, "actors-export")
    export_snapshot(
        build_actor_snapshot(read_credits(spark, data_dir), last_year, first_year),
        export_dir,
    )
    return import_snapshot(spark, export_dir).select(
        "actorid",
        "actor",
        "quality_class",
        "is_active",
        expr("bigint(size(films)) AS film_count"),
        expr("bigint(size(films) - size(array_compact(films.film))) AS null_titles"),
        expr("bigint(length(array_join(films.film, ''))) AS title_chars"),
        total(col("films.votes")).alias("total_votes"),
    )


def actors_scd_ordered_export(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Export the globally sorted actor history and return the rows read back from CSV."""
    export_dir = new_scratch_path(spark, "history-export")
    versions = build_actor_versions(
        read_credits(spark, data_dir), last_year, first_year
    ).drop("actor")
    export_history(materialize(versions, "versions"), export_dir)
    return read_csv(spark, export_dir, HISTORY_EXPORT_SCHEMA)
