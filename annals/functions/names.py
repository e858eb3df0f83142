"""Normalization of personal names for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, lower, regexp_replace, trim, when

# Spark has no Unicode normalization function, but it bundles ICU for collation support.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_name(name: Column) -> Column:
    """Normalize a name to lowercase Unicode NFC, collapsing repeated spaces and trimming.

    Non-breaking spaces are treated as spaces. Accents and punctuation are preserved.
    """
    compatibility = lit(False)
    composed = java_method(lit(_ICU_NORMALIZER), lit("compose"), name, compatibility)
    normalized = regexp_replace(lower(composed), "[ \N{NO-BREAK SPACE}]+", " ")
    return when(name.isNotNull(), trim(normalized))
