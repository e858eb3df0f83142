"""Helpers for building and reading the array columns of cumulative tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
)

from annals.functions.ordering import sort_key


def collect_sorted(fields: Sequence[str], order: Sequence[str]) -> Column:
    """Collect a group into an array of structs of ``fields``, keeping duplicates.

    The array is sorted by ``order`` and then by the remaining fields, nulls last, so the result
    is deterministic regardless of input order or partitioning.
    """
    entries = sort_array(collect_list(sort_key(*dict.fromkeys([*order, *fields]))))
    return transform(
        entries, lambda e: struct(*[e[name].alias(name) for name in fields])
    )


def concat_arrays(left: Column, right: Column) -> Column:
    """Concatenate two arrays, ignoring a null array. Return null if both are null."""
    return coalesce(concat(left, right), left, right)


def total(numbers: Column) -> Column:
    """Sum an integer array, ignoring nulls. Return null if it has no non-null elements."""
    initial_value = lit(None).cast("bigint")
    return aggregate(numbers, initial_value, lambda acc, x: coalesce(acc + x, acc, x))


def join_with_commas(values: Column) -> Column:
    """Join an array's non-null elements with commas. Return null for a null array."""
    return array_join(values.cast("array<string>"), ",")
