"""Bucketing of numeric measures into labelled bands."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Bands:
    """Band labels with exclusive lower bounds; ``lowest`` applies when no bound is exceeded."""

    above: Mapping[str, float]
    lowest: str

    @property
    def labels(self) -> tuple[str, ...]:
        """All labels, ordered from the highest band to the lowest."""
        return (*sorted(self.above, key=self.above.get, reverse=True), self.lowest)


def classify_band(measure: Column, bands: Bands, count: Column | int = 1) -> Column:
    """Return the band label for ``measure / count``, or null if the measure is null.

    Multiplies the bounds by ``count`` instead of dividing the measure, so a mean of integers or
    decimals is classified without loss of precision.
    """
    band = when(measure.isNull(), lit(None))
    for label in bands.labels[:-1]:
        band = band.when(measure > count * bands.above[label], label)
    return band.otherwise(bands.lowest)
