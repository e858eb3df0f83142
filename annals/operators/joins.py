"""Join and union helpers shared across operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, equal_null

from annals.runtime.scratch import materialize
from annals.runtime.sizes import get_broadcast_threshold, estimated_bytes

# Broadcast limits for ``prepare_lookup_table``: maximum row count and Parquet size in bytes.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 32 * 2**20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *extra_conditions: Column,
) -> DataFrame:
    """Join on the ``on`` columns with null-safe equality, keeping the left side's join keys.

    ``extra_conditions`` are additional join conditions on the non-key columns.

    Also use this join next to an aggregation on a potentially skewed key. A regular join would
    share the aggregation's partitioning, which prevents adaptive query execution (AQE) from
    splitting the skewed partition; a null-safe join always has its own shuffles.
    """
    right_aliases = {name: f"_right_{name}" for name in on}
    key_conditions = [equal_null(name, alias) for name, alias in right_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(right_aliases),
        [*key_conditions, *extra_conditions],
        how,
    )
    return joined.drop(*right_aliases.values())


def prepare_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the narrow side of a join to a wide table, and broadcast it if small enough.

    Above the broadcast limits the join shuffles, and AQE handles any skewed keys.
    """
    materialized = materialize(rows, label)
    return broadcast(materialized) if fits_broadcast(materialized) else materialized


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table is within the broadcast size and row count limits."""
    return estimated_bytes(df) <= BROADCAST_BYTES and df.count() <= BROADCAST_ROWS


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a null-safe semi join on all columns of ``keys``. Either side may be skewed."""
    return join_null_safe(rows, keys.distinct(), keys.columns, "left_semi")


def filter_by_keys(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    how: str,
    prefilter_col: str | None,
) -> DataFrame:
    """Filter ``rows`` by ``keys`` with a null-safe 'left_semi' or 'left_anti' join.

    Both inputs should be materialized. ``prefilter_col`` is one column of a composite join key.
    If two large tables share only a few of its values, those values are broadcast and only the
    matching rows are shuffled.
    """
    both_large = min(map(estimated_bytes, (rows, keys))) > get_broadcast_threshold(
        rows.sparkSession
    )
    shared_values = None
    if both_large and prefilter_col in on and len(on) > 1:
        values = semi_join(
            rows.select(prefilter_col).distinct(), keys.select(prefilter_col)
        )
        shared_values = materialize(values, "shared-keys")
    if shared_values is None or not fits_broadcast(shared_values):
        return join_null_safe(rows, keys.distinct(), on, how)

    def prefilter(df: DataFrame, join_type: str = "left_semi") -> DataFrame:
        return join_null_safe(df, broadcast(shared_values), [prefilter_col], join_type)

    joined = join_null_safe(prefilter(rows), prefilter(keys).distinct(), on, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(prefilter(rows, "left_anti"))
    )
