"""Mergeable, bounded-size sketches for approximate distinct counts and percentiles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def build_hll_sketch(column: Column | str, standard_error: float) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch for distinct counting.

    The sketch takes about ``1 / standard_error**2`` bytes.
    """
    num_buckets = (1.04 / standard_error) ** 2
    return hll_sketch_agg(column, math.ceil(math.log2(num_buckets)))


def estimate_union_count(sketch: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union; 0 if all are null."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def percentiles(column: str, *ranks: int) -> dict[str, Column]:
    """Return approximate percentile aggregates keyed by name, such as ``p50``.

    All are computed from one sketch, and each result is a value present in the data.
    """
    estimates = percentile_approx(column, [rank / 100 for rank in ranks], RANK_ACCURACY)
    return {f"p{rank}": estimates[index] for index, rank in enumerate(ranks)}
