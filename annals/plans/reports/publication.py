"""Publish all film and player history reports for a given year range."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline

from annals.errors import IntegrityError
from annals.operators.joins import union_all
from annals.plans.films import careers, trends
from annals.plans.players import cohorts
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import validate_inputs
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

# Maps each report function to the schema of its output table, which is named after the function.
FILM_REPORTS = {
    careers.actor_career_summary: """
        actorid string, first_year int, last_year int, active_years bigint, comebacks bigint,
        longest_break int, film_count bigint, best_film_id string, weighted_rating double""",
    careers.film_cast_prior_class: """
        filmid string, year int, cast_size bigint, stars bigint, good bigint, average bigint,
        bad bigint, unrated bigint, debuts bigint, comebacks bigint""",
    trends.quality_class_census: """
        current_year int, quality_class string, is_active boolean, actors bigint, entered bigint,
        debuts bigint, mean_years_held double""",
    trends.quality_class_transitions: """
        from_class string, from_active boolean, to_class string, to_active boolean, moves bigint,
        share double, mean_years double, max_years int""",
    trends.quality_class_forecast: """
        forecast_year int, quality_class string, is_active boolean, expected_actors double""",
}
PLAYER_REPORTS = {
    cohorts.player_growth_accounting: """
        year int, new_players bigint, continued bigint, retired bigint, returned bigint,
        stayed_retired bigint, stale bigint, active bigint, retention double""",
    cohorts.player_cohort_retention: """
        cohort_year int, years_since int, cohort_size bigint, active bigint, unbroken bigint,
        retention double""",
    cohorts.player_career_survival: """
        seasons int, at_risk bigint, ended bigint, still_playing bigint, survival double""",
}
REPORT_TABLES = {
    report: TableSpec(report.__name__, schema)
    for report, schema in (FILM_REPORTS | PLAYER_REPORTS).items()
}


def publish_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    film_years: tuple[int, int],
    player_years: tuple[int, int],
) -> DataFrame:
    """Publish all eight reports for the given (first, last) years and return their control totals.

    Each report replaces its previous output. All reports are staged before any is published.
    """
    for first_year, last_year in (film_years, player_years):
        if first_year > last_year:
            raise IntegrityError(
                f"the first year, {first_year}, lies after the last, {last_year}"
            )
    validate_inputs(spark, input_dir, "actor_films", "players")
    tables = {
        report: Table(spark, output_dir, spec) for report, spec in REPORT_TABLES.items()
    }
    staged_loads = {}

    def stage_report(report: Callable[..., DataFrame]) -> None:
        year_range = film_years if report in FILM_REPORTS else player_years
        staged_loads[report] = tables[report].stage(
            report(spark, input_dir, *year_range)
        )

    run_concurrently(spark, *[partial(stage_report, report) for report in tables])
    for report, table in tables.items():
        table.publish(staged_loads[report])
    return union_all(map(_control_totals, tables.values()))


def history_reports_run(
    spark: SparkSession,
    data_dir: str,
    first_film_year: int = 1967,
    first_season: int = 1995,
    last_year: int = 2022,
) -> DataFrame:
    """Publish the eight history reports and return control totals for their numeric columns."""
    year_ranges = (first_film_year, last_year), (first_season, last_year)
    return publish_reports(
        spark, data_dir, new_scratch_path(spark, "reports"), *year_ranges
    )


def _control_totals(table: Table) -> DataFrame:
    df = table.read()
    agg_exprs = [
        expr(f"""struct(
            '{table.spec.name}' AS report, '{name}' AS column_name, count(*) AS row_count,
            count({name}) AS value_count, sum(double({name})) AS total,
            min(double({name})) AS min_value, max(double({name})) AS max_value)""")
        for name, dtype in df.dtypes
        if dtype in ("int", "bigint", "double")
    ]
    return df.agg(array(*agg_exprs).alias("totals")).select(inline("totals"))
