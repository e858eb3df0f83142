"""Input tables and their declared schemas.

Each table is stored in the input directory as ``<name>.parquet``, either a file or a directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from contextlib import suppress
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from annals.errors import IntegrityError
from annals.runtime.sizes import estimated_bytes, get_sized_session
from annals.sources.files import list_child_names, create_marker

SCHEMAS = {
    "actor_films": """
        actor string, actorid string, film string, year int, votes int, filmid string,
        rating float, loaded_at timestamp_ntz""",
    "actor_film_changes": """
        change_id bigint, changed_at timestamp_ntz, op string, actor string, actorid string,
        film string, year int, votes int, filmid string, rating float""",
    "teams": "team_id bigint, nickname string, city string",
    "games": """
        game_id bigint, game_date_est date, season int, home_team_id bigint,
        visitor_team_id bigint, home_team_wins int""",
    "game_details": """
        game_id bigint, team_id bigint, team_city string, player_id bigint, player_name string,
        pts int, reb int, ast int, mins int, remark string, loaded_at timestamp_ntz""",
    "players": "player_name string, current_season int, is_active boolean, birth_year int",
    "player_seasons": "player_id bigint, player_name string, team_id bigint, season int",
    "players_scd": """
        player_id bigint, player_name string, court_role string, contract_type string,
        start_season int, end_season int""",
    "csv_lines": "line_id bigint, feed string, file_name string, line_no int, line string",
    "customer": "c_custkey bigint, c_name string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint",
}
# (stored, declared) type pairs where Spark can read the stored type as the declared type.
_COMPATIBLE_TYPES = {
    ("int", "bigint"),
    ("float", "double"),
    ("timestamp", "timestamp_ntz"),
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def with_sized_session(*table_names: str) -> Callable[[Callable], Callable]:
    """Decorate a job to run in a session that ``get_sized_session`` tunes for these input tables.

    The job's first two parameters must be the session and the input directory.
    """

    def decorator(job: Callable) -> Callable:
        @wraps(job)
        def wrapper(*args: object, **kwargs: object) -> object:
            bound = inspect.signature(job).bind(*args, **kwargs)
            spark, data_dir, *other_args = bound.args
            input_bytes = 0
            # Let the job itself report a missing table.
            with suppress(AnalysisException):
                input_bytes = sum(
                    estimated_bytes(read_input(spark, data_dir, name))
                    for name in table_names
                )
            return job(
                get_sized_session(spark, input_bytes),
                data_dir,
                *other_args,
                **bound.kwargs,
            )

        return wrapper

    return decorator


def loaded_since(cutoff: str) -> Column:
    """Return a predicate matching rows loaded at or after an ISO date or timestamp."""
    return col("loaded_at") >= lit(cutoff).cast("timestamp_ntz")


def validate_inputs(spark: SparkSession, data_dir: str, *table_names: str) -> None:
    """Raise ``IntegrityError`` unless each table exists with its declared columns and types.

    Spark reads a missing Parquet column as nulls, so jobs should call this before writing anything.
    Extra columns are allowed.
    """
    errors = [
        error
        for name in table_names
        for error in _find_schema_mismatches(spark, data_dir, name)
    ]
    if errors:
        raise IntegrityError("; ".join(errors))


def pin_inputs(
    spark: SparkSession, data_dir: str, output_dir: str, *table_names: str
) -> None:
    """Pin an output directory to a fingerprint of the given tables' current files.

    The fingerprint covers file names, sizes and modification times, so no file is opened. Raises
    ``IntegrityError`` if the directory is already pinned to a different fingerprint.
    """
    files_df = spark.read.format("binaryFile").load(
        [input_path(data_dir, name) for name in table_names]
    )
    file_hash_expr = (
        "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    )
    (fingerprint,) = files_df.selectExpr(
        f"hex(coalesce(bit_xor({file_hash_expr}), 0))"
    ).first()
    pinned_fingerprints = list_child_names(spark, f"{output_dir}/_inputs")
    if not pinned_fingerprints:
        create_marker(spark, f"{output_dir}/_inputs/{fingerprint}")
    elif pinned_fingerprints != [fingerprint]:
        raise IntegrityError(
            f"{output_dir} was built from other input files; use a new folder"
        )


def _find_schema_mismatches(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[str]:
    try:
        actual_types = dict(spark.read.parquet(input_path(data_dir, table_name)).dtypes)
    except AnalysisException as error:
        return [f"{table_name} cannot be read ({error.getCondition()})"]
    expected_types = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(SCHEMAS[table_name])
    }
    return [
        f"{table_name}.{column} should be {expected} but is {actual_types.get(column, 'missing')}"
        for column, expected in expected_types.items()
        if actual_types.get(column) != expected
        and (actual_types.get(column), expected) not in _COMPATIBLE_TYPES
    ]
