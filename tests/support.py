"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from annals.operators.skew import SKEW_THRESHOLD_CONF
from annals.sources.inputs import SCHEMAS

# Treat keys with a few dozen rows as skewed, so small inputs exercise the sliced code path.
SMALL_TASK_CONF = {SKEW_THRESHOLD_CONF: "16"}


class Interrupted(Exception):
    """Raised to simulate a crash or node failure."""


def create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Create an Arrow table from tuples in schema order, or from mappings. Missing values are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from the same schema and row formats as ``create_arrow_table``."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the given tables as Parquet files in an input directory and return its path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert rows match in any order, counting duplicates. Compare floats to ten significant digits."""
    if isinstance(expected, DataFrame):
        expected = expected.select(actual.columns).collect()
    actual_counts = Counter(map(_normalize_value, actual.collect()))
    expected_counts = Counter(map(_normalize_value, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        actual_counts == expected_counts
    ), f"in {actual.columns}: extra {extra[:5]}, missing {missing[:5]}"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert sorted(actual.columns) == sorted(expected.column_names)
    assert_rows_equal(
        actual, zip(*[expected[name].to_pylist() for name in actual.columns])
    )


def executed_plan(rows: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``rows``, this is the final AQE plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _normalize_value(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value
