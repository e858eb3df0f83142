"""Column helpers for boolean conditions and null handling."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true if all the given columns are non-null. The result is never null."""
    return all_of(map(isnotnull, columns))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
