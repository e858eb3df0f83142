"""Import full-table CSV extracts into an input folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, expr, inline, localtimestamp
from pyspark.sql.types import StructType

from annals.errors import IntegrityError
from annals.operators.joins import union_all
from annals.runtime.concurrency import run_concurrently
from annals.sources.csv import LineBreaks, read_csv_by_header
from annals.sources.files import list_child_names
from annals.sources.inputs import SCHEMAS, input_path, read_input

# Columns required by the film warehouse and the league report. All others are optional.
REQUIRED_COLUMNS = {
    "actor_films": ("actor", "actorid", "film", "year", "votes", "filmid", "rating"),
    "teams": ("team_id", "nickname"),
    "games": (
        "game_id",
        "game_date_est",
        "season",
        "home_team_id",
        "visitor_team_id",
        "home_team_wins",
    ),
    "game_details": ("game_id", "team_id", "player_id", "player_name", "pts"),
    "players": ("player_name", "current_season", "is_active"),
    "player_seasons": ("player_name", "season"),
    "players_scd": ("player_name", "start_season", "end_season"),
}
LEAGUE_TABLES = (
    "players",
    "players_scd",
    "player_seasons",
    "games",
    "game_details",
    "teams",
)

# Values are reduced modulo this prime before summing, so the control sum cannot overflow.
CONTROL_MODULUS = 1_000_003
_CONTROL_VALUE_EXPRS = {
    "string": "length({0})",
    "date": "unix_date({0})",
    "timestamp_ntz": "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {0})",
}


def import_csv(
    spark: SparkSession,
    table: str,
    csv_path: str,
    data_dir: str,
    line_breaks: LineBreaks = LineBreaks.NONE,
) -> None:
    """Import CSV files with a header into an input table, which must not exist yet.

    Any malformed record fails the import. A null ``loaded_at`` defaults to the current time.
    """
    df = read_csv_by_header(
        spark, csv_path, SCHEMAS[table], REQUIRED_COLUMNS[table], line_breaks
    )
    if "loaded_at" in df.columns:
        df = df.withColumn("loaded_at", coalesce("loaded_at", localtimestamp()))
    df.write.parquet(input_path(data_dir, table))


def import_league(
    spark: SparkSession,
    csv_dir: str,
    data_dir: str,
    line_breaks: LineBreaks = LineBreaks.NONE,
) -> DataFrame:
    """Import the six basketball tables into an input folder and return their control totals.

    ``csv_dir`` holds each as ``<name>.csv``, one file or a folder of files, with all its declared
    columns. Every header is validated before anything is written. Completed tables are skipped,
    so reruns are idempotent and a restart imports only the remaining tables.
    """
    csv_names = list_child_names(spark, csv_dir)
    if missing_tables := [
        name for name in LEAGUE_TABLES if f"{name}.csv" not in csv_names
    ]:
        raise IntegrityError(f"{csv_dir} lacks the tables {missing_tables}")
    writes = []
    for name in LEAGUE_TABLES:
        columns = StructType.fromDDL(SCHEMAS[name]).names
        path = input_path(data_dir, name)
        csv_path = f"{csv_dir}/{name}.csv"
        df = read_csv_by_header(spark, csv_path, SCHEMAS[name], columns, line_breaks)
        existing_files = list_child_names(spark, path)
        if "_SUCCESS" in existing_files:
            continue
        if any(not child.startswith("_") for child in existing_files):
            raise IntegrityError(
                f"{path} holds files of an unfinished or foreign table"
            )
        writes.append(partial(df.write.parquet, path, mode="append"))
    run_concurrently(spark, *writes)
    return union_all(
        compute_control_totals(read_input(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in LEAGUE_TABLES
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts and ``control_sum`` per column for source reconciliation.

    The sum uses a number's value, a string's length, or days or microseconds since the Unix epoch.
    """

    def build_totals_expr(name: str, dtype: str) -> str:
        numeric_expr = _CONTROL_VALUE_EXPRS.get(dtype, "bigint({0})").format(name)
        return f"""struct(
            '{name}' AS column_name, count(*) AS row_count, count_if({name} IS NULL) AS null_count,
            count(DISTINCT {name}) AS distinct_count,
            coalesce(sum(pmod({numeric_expr}, {CONTROL_MODULUS})), 0) AS control_sum)"""

    column_totals = array(
        *[expr(build_totals_expr(name, dtype)) for name, dtype in df.dtypes]
    )
    return df.agg(column_totals.alias("columns")).select(inline("columns"))
