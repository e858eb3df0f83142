"""Integrity checks for primary key, domain and foreign key constraints.

Each check is an aggregate, so duplicate keys are combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    format_string,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from annals.errors import IntegrityError
from annals.functions.conditions import all_not_null


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return invalid keys with their ``problem`` ('null_key' or 'duplicate') and ``row_count``."""
    problem = when(~all_not_null(*key_cols), "null_key").when(
        expr("row_count > 1"), "duplicate"
    )
    key_counts = df.groupBy(*key_cols).agg(expr("count(*) AS row_count"))
    return key_counts.select(*key_cols, problem.alias("problem"), "row_count").filter(
        "problem IS NOT NULL"
    )


def find_domain_violations(
    df: DataFrame, allowed_values: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Return each disallowed non-null ``bad_value`` with its ``column_name`` and ``row_count``.

    All columns are checked in one scan.
    """
    checks = [
        struct(
            lit(name).alias("column_name"),
            when(~col(name).isin(*allowed), col(name).cast("string")).alias(
                "bad_value"
            ),
        )
        for name, allowed in allowed_values.items()
    ]
    violations = df.select(inline(array(*checks))).filter("bad_value IS NOT NULL")
    return violations.groupBy("column_name", "bad_value").agg(
        expr("count(*) AS row_count")
    )


def find_orphan_keys(df: DataFrame, reference_df: DataFrame, key_col: str) -> DataFrame:
    """Return non-null keys absent from ``reference_df`` as ``missing_id``, with ``row_count``."""
    key_counts = (
        df.filter(isnotnull(key_col))
        .groupBy(key_col)
        .agg(expr("count(*) AS row_count"))
    )
    orphans = key_counts.join(
        reference_df.select(key_col).distinct(), key_col, "left_anti"
    )
    return orphans.withColumnRenamed(key_col, "missing_id")


def diff_rows(actual_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, compared on the columns of ``expected_df``.

    ``surplus`` is the actual count minus the expected count, so it is negative for missing rows.
    """
    columns = expected_df.columns
    signed_df = actual_df.select(*columns, lit(1).alias("surplus")).union(
        expected_df.withColumn("surplus", lit(-1))
    )
    return (
        signed_df.groupBy(columns)
        .agg(expr("sum(surplus) AS surplus"))
        .filter("surplus <> 0")
    )


def find_changed_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the keys whose ``value_cols`` differ between two snapshots, using null-safe equality.

    The result has ``change_kind`` ('inserted', 'deleted' or 'updated') and each value as ``old_*``
    and ``new_*``. The key must be unique on both sides.
    """

    def pack_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            struct(*key_cols).alias("key"), struct(*value_cols).alias(side)
        )

    change_kind = "if(old IS NULL, 'inserted', if(new IS NULL, 'deleted', 'updated'))"
    joined_df = pack_structs(before_df, "old").join(
        pack_structs(after_df, "new"), "key", "full"
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        "key.*",
        f"{change_kind} AS change_kind",
        *[
            f"{side}.{name} AS {side}_{name}"
            for name in value_cols
            for side in ("old", "new")
        ],
    )


def require_labels(
    df: DataFrame, allowed_values: Mapping[str, Sequence[object]], table_name: str
) -> None:
    """Raise ``IntegrityError``, reporting the value, if a column contains a disallowed value."""
    if (
        violation := find_domain_violations(df, allowed_values)
        .orderBy("column_name", "bad_value")
        .first()
    ):
        raise IntegrityError(
            f"{table_name}: unknown label {violation.bad_value!r} in {violation.row_count} rows "
            f"of {violation.column_name}"
        )


def require_primary_key(
    df: DataFrame,
    key_cols: Sequence[str],
    allowed_values: Mapping[str, Sequence[object]],
    table_name: str,
) -> None:
    """Raise ``IntegrityError`` on a null key, duplicate key or disallowed value, in one pass.

    The message reports the smallest offending key.
    """
    checks = [when(~all_not_null(*key_cols), "null key")]
    for name, allowed in allowed_values.items():
        message = format_string(f"unknown label '%s' in {name}", name)
        checks.append(when(~col(name).isin(*allowed), message))
    key_counts = df.groupBy(*key_cols, coalesce(*checks).alias("_fault")).count()
    if (
        violation := key_counts.filter("_fault IS NOT NULL OR count > 1")
        .orderBy(*key_cols)
        .first()
    ):
        formatted_key = ", ".join(f"{name}={violation[name]!r}" for name in key_cols)
        raise IntegrityError(
            f"{table_name}: {violation['_fault'] or 'repeated key'} at {formatted_key}"
        )
