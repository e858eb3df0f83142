"""Validation and parsing of string columns that encode enums and booleans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, raise_error, when

# Accepted boolean strings (ASCII case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def validate_label(value: Column, labels: Sequence[str]) -> Column:
    """Return ``value`` unchanged, failing the job if a non-null value is not in ``labels``."""
    message = concat(
        lit("unknown label '"), value, lit(f"', expected one of {list(labels)}")
    )
    return when(~value.isin(*labels), raise_error(message)).otherwise(value)


def parse_boolean(text: Column) -> Column:
    """Parse ``text`` as a boolean, ignoring surrounding spaces. Return null if unrecognized."""

    def matches_any(values: Sequence[str]) -> Column:
        return text.rlike(rf"(?i)\A *(?:{'|'.join(values)}) *\z")

    return when(matches_any(TRUE_VALUES), True).when(matches_any(FALSE_VALUES), False)
