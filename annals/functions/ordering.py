"""Nulls-last sort helpers. Spark's default ascending order puts nulls first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asc_nulls_last, col, isnull, struct


def ascending(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``orderBy``."""
    return [asc_nulls_last(name) for name in columns]


def sort_key(*columns: str) -> Column:
    """Build a struct that sorts like ``ascending(*columns)`` and exposes each column by name.

    Use it where the sort key must be a value, as in ``min``, ``sort_array`` or a comparison.
    """
    fields = []
    for name in columns:
        fields += [isnull(name).alias(f"{name}_missing"), col(name)]
    return struct(*fields)
