"""Deduplicate redelivered and corrected records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``precedence`` values for each key, ranking nulls lowest.

    Ties are broken by the remaining columns, so the result does not depend on input order.
    ``aggregates`` are computed over all rows of the key, and add or replace columns by name. This
    uses an aggregation instead of a window: partial aggregation keeps one candidate per key in
    each task, so a skewed key's rows are never all shuffled to one partition.
    """
    retained_cols = [name for name in rows.columns if name not in aggregates]
    tiebreak_cols = [name for name in retained_cols if name not in (*key, *precedence)]
    latest = rows.groupBy(*key).agg(
        F.max(struct(*precedence, *tiebreak_cols)).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return latest.select(*key, "_winner.*", *aggregates).select(
        *retained_cols, *aggregates
    )
