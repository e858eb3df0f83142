"""Markov chain population projection over a small, fixed state space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    explode,
    expr,
    lit,
    map_from_arrays,
    sequence,
    transform,
    transform_values,
    try_divide,
)


def project_population(transitions: DataFrame, periods: int) -> DataFrame:
    """Project the ``expected`` population of each ``state``, 1 to ``periods`` periods ``ahead``.

    Each row of ``transitions`` holds the observed transition count (``steps``) from ``source`` to
    ``target``, and contributes ``members`` to the initial population of ``source``. Every state
    needs one self-transition row. A state with no observed transitions is treated as absorbing.

    The transition matrix is collected into a single row, so the input must already be aggregated
    and have only a few states.
    """
    source_total = F.sum("steps").over(Window.partitionBy("source"))
    probability = coalesce(
        try_divide("steps", source_total), expr("double(source = target)")
    )
    matrix = transitions.withColumn("share", probability).agg(
        expr(
            "sort_array(collect_list(struct(source, target, share, members))) AS moves"
        )
    )

    def sum_edges(
        endpoint: str, state: Column, value_fn: Callable[[Column], Column]
    ) -> Column:
        edges = F.filter("moves", lambda edge: edge[endpoint] == state)
        return aggregate(edges, lit(0.0), lambda acc, edge: acc + value_fn(edge))

    def advance_period(population: Column, _period: Column) -> Column:
        def flow(edge: Column) -> Column:
            return population[edge["source"]] * edge["share"]

        return transform_values(
            population, lambda state, _: sum_edges("target", state, flow)
        )

    states = array_distinct("moves.source")
    initial_counts = transform(
        states, lambda state: sum_edges("source", state, lambda edge: edge["members"])
    )
    population = aggregate(
        expr("sequence(1, ahead)"),
        map_from_arrays(states, initial_counts),
        advance_period,
    )
    horizons = matrix.withColumn("ahead", explode(sequence(lit(1), lit(periods))))
    return horizons.select("ahead", explode(population).alias("state", "expected"))
