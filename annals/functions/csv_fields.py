"""Strict parsing of individual CSV lines.

``from_csv`` silently repairs malformed quoting and accepts ``+7`` or ``2023-1-5``, so it cannot
identify the lines to quarantine. These expressions enforce a strict format for each type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DateType, IntegralType, StringType

from annals.functions.labels import parse_boolean

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Return null for a null line or malformed quoting.

    A field must either contain no quotes or be fully quoted, with inner quotes doubled.
    """
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, transform(raw_fields, _unquote)
    )


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is empty or invalid for that type."""
    if isinstance(data_type, StringType):
        return when(text != "", text)
    if isinstance(data_type, BooleanType):
        return parse_boolean(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DateType):
        return when(text.rlike(_DATE_PATTERN), text.try_cast(data_type))
    raise TypeError(f"no strict CSV spelling is defined for {data_type.simpleString()}")


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
