"""Sums over sliding window frames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from annals.functions.conditions import null_to_zero


def trailing_sum(
    value: Column, frame_between: Callable[[int, int], WindowSpec], start: int, end: int
) -> Column:
    """Sum ``value`` from window offset ``start`` to ``end``; 0 for an empty or all-null frame.

    ``frame_between`` is the window's ``rowsBetween`` or ``rangeBetween`` method. Spark recomputes
    a sliding frame for every row. Subtracting two cumulative sums instead makes the cost
    independent of the frame size. The result is exact for integers and decimals.
    """

    def cumulative_sum(offset: int) -> Column:
        return null_to_zero(
            F.sum(value).over(frame_between(Window.unboundedPreceding, offset))
        )

    return cumulative_sum(end) - cumulative_sum(start - 1)
