"""Single-pass aggregation at multiple grains, and top-k ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, grouping_id, when

from annals.functions.conditions import all_not_null


def aggregate_by_grains(
    rows: DataFrame, grains: Mapping[str, Sequence[str]], **aggregates: Column
) -> DataFrame:
    """Aggregate at every named grain at once, returning ``grain``, all keys, then the aggregates.

    Keys outside a row's grain are null. The ``grain`` label is derived from the grouping ID, so a
    key that is null in the data is never mistaken for a rolled-up one. Spark copies each row once
    per grain, so pre-aggregate a large input to its finest useful grain first.
    """
    keys = list(dict.fromkeys(name for grain in grains.values() for name in grain))

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(keys)) if name not in grain
        )

    labels = [
        when(grouping_id() == get_grouping_id(grain), name)
        for name, grain in grains.items()
    ]
    totals = rows.groupingSets([list(grain) for grain in grains.values()], *keys).agg(
        coalesce(*labels).alias("grain"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return totals.select("grain", *keys, *aggregates)


def get_top_k(
    totals: DataFrame, keys: Sequence[str], measure: str, k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, breaking ties by ascending keys.

    Rows with a null key or measure are excluded. Each task emits only its local top ``k``.
    """
    return (
        totals.filter(all_not_null(*keys, measure))
        .orderBy(desc(measure), *keys)
        .limit(k)
    )


def get_top_k_per_group(
    totals: DataFrame, group_cols: Sequence[str], measure: str, places: int
) -> DataFrame:
    """Return each group's rows with a rank (``standing``) of at most ``places``. Ties share a rank.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(desc(measure)))
    return totals.withColumn("standing", rank).filter(col("standing") <= places)
