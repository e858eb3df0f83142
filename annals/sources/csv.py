"""Lossless CSV round trips and typed parsing of external CSV files.

Nested columns are serialized as JSON in a single field. Quotes are escaped by doubling, and leading
and trailing whitespace and line breaks are preserved. An empty field is null, while ``""`` is the
empty string.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    col,
    flatten,
    format_string,
    from_json,
    isnull,
    lit,
    map_keys,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    split,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from annals.errors import IntegrityError
from annals.sources.files import list_child_names

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is the NUL character, which the reader would then strip from string values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LINE_BREAK_ESCAPES = {"\n": r"\n", "\r": r"\r"}
# A cast alone would accept a bare year or a date with trailing characters.
_TYPE_PATTERNS = {
    "date": r"\A *\d{4}-\d\d-\d\d([ T]00:00:00(\.0+)?)? *\z",
    "timestamp_ntz": r"\A *\d{4}-\d\d-\d\d",
}


class LineBreaks(Enum):
    """How a CSV file encodes line breaks in string values."""

    # No embedded line breaks, so the file is splittable across tasks.
    NONE = "none"
    # Line breaks are escaped as \n and \r, and backslashes are doubled. Also splittable.
    ESCAPED = "escaped"
    # Line breaks appear in quoted fields. Records can span lines, so each file is read by one task.
    QUOTED = "quoted"


def write_csv(
    df: DataFrame, path: str, compression: str = "none", escape_breaks: bool = False
) -> None:
    """Write one CSV file per partition, each with a header, under ``path``, which must not exist.

    File names sort in partition order. Line breaks in strings use ``LineBreaks.QUOTED``, or
    ``LineBreaks.ESCAPED`` if ``escape_breaks`` is set.
    """
    flat_df = df.withColumns(
        {f.name: to_json(f.name) for f in df.schema if _is_nested(f)}
    )
    if escape_breaks:
        string_cols = [name for name, dtype in flat_df.dtypes if dtype == "string"]
        flat_df = flat_df.withColumns(
            {name: _escape_line_breaks(_quoted_col(name)) for name in string_cols}
        )
    flat_df.write.options(**_CSV_OPTIONS, lineSep="\n", compression=compression).csv(
        path
    )


def export_once(df: DataFrame, output_dir: str, name: str) -> str:
    """Export to a new ``<name>-...`` directory in ``output_dir`` unless a completed export exists.

    Returns the path of the completed export. Partial exports (no ``_SUCCESS`` marker) are ignored.
    """
    spark = df.sparkSession
    for child in list_child_names(spark, output_dir):
        export_path = f"{output_dir}/{child}"
        if child.rpartition("-")[0] == name and "_SUCCESS" in list_child_names(
            spark, export_path
        ):
            return export_path
    export_path = f"{output_dir}/{name}-{uuid.uuid4().hex[:8]}"
    write_csv(df, export_path)
    return export_path


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the default output of ``write_csv``, failing on a mismatched header or malformed record.

    Every field is validated, including those the caller does not select. Records may span lines,
    so each file (the output of one write task) is read by a single task.
    """
    target_schema = StructType.fromDDL(schema)
    nested_fields = [field for field in target_schema if _is_nested(field)]
    flat_schema = StructType(
        [
            StructField(f.name, StringType()) if f in nested_fields else f
            for f in target_schema
        ]
    )
    df = _build_strict_reader(spark, LineBreaks.QUOTED).csv(
        path, flat_schema, lineSep="\n"
    )
    return _force_full_parse(
        df.withColumns({field.name: _from_json(field) for field in nested_fields})
    )


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: str,
    required: Sequence[str] = (),
    line_breaks: LineBreaks = LineBreaks.NONE,
) -> DataFrame:
    """Read external CSV files into a flat schema, matching header names case-insensitively.

    Extra columns are dropped and missing optional columns are null. Raises ``IntegrityError``
    eagerly if a ``required`` column is missing or the headers differ between files. A record with
    a value of the wrong type or the wrong number of fields fails the job.
    """
    if len(headers := _read_header_lines(spark, path).limit(2).collect()) != 1:
        raise IntegrityError(
            f"{path} has {'different headers' if headers else 'no header'}"
        )
    raw_df = _force_full_parse(_build_strict_reader(spark, line_breaks).csv(path))
    cols_by_name = {name.lower(): _quoted_col(name) for name in raw_df.columns}
    if missing_cols := [name for name in required if name not in cols_by_name]:
        raise IntegrityError(f"{path} lacks the columns {missing_cols}")
    null_col = lit(None).cast("string")
    target_schema = StructType.fromDDL(schema)
    typed_cols = [
        _parse_field(cols_by_name.get(f.name, null_col), f, line_breaks).alias(f.name)
        for f in target_schema
    ]
    return raw_df.select(typed_cols)


def _build_strict_reader(
    spark: SparkSession, line_breaks: LineBreaks
) -> DataFrameReader:
    return spark.read.options(
        **_CSV_OPTIONS,
        multiLine=line_breaks is LineBreaks.QUOTED,
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
        mode="FAILFAST",
        # Use a random null sentinel, since the default would also read "" as null.
        nullValue=uuid.uuid4().hex,
    )


def _force_full_parse(df: DataFrame) -> DataFrame:
    """Add an always-true filter on every column so that column pruning cannot skip parsing any."""
    null_count = sum(_quoted_col(name).isNull().cast("int") for name in df.columns)
    return df.filter(null_count >= 0)


def _read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the distinct header lines, reading only the first block of each file."""
    lines_df = spark.read.text(path).filter("_metadata.file_block_start = 0")
    line_order = monotonically_increasing_id().alias("place")
    lines_by_file = lines_df.select("_metadata.file_path", "value", line_order).groupBy(
        "file_path"
    )
    return lines_by_file.agg(min_by("value", "place")).drop("file_path").distinct()


def _from_json(field: StructField) -> Column:
    """Parse a nested JSON column, failing on unknown struct keys that Spark would ignore."""
    parsed = from_json(field.name, field.dataType, {"mode": "FAILFAST"})
    entry_type = (
        field.dataType.elementType
        if isinstance(field.dataType, ArrayType)
        else field.dataType
    )
    if not isinstance(entry_type, StructType):
        return parsed
    entries = from_json(field.name, "array<map<string, string>>")
    if entry_type is field.dataType:
        entries = array(from_json(field.name, "map<string, string>"))
    keys = flatten(transform(array_compact(entries), lambda entry: map_keys(entry)))
    matches_schema = isnull(field.name) | (
        size(array_except(keys, lit(entry_type.names))) == 0
    )
    return when(matches_schema, parsed).otherwise(
        raise_error(f"{field.name} does not fit its schema")
    )


def _parse_field(
    raw_col: Column, field: StructField, line_breaks: LineBreaks
) -> Column:
    dtype = field.dataType
    if isinstance(dtype, StringType):
        return (
            _unescape_line_breaks(raw_col)
            if line_breaks is LineBreaks.ESCAPED
            else raw_col
        )
    if isinstance(dtype, IntegralType):
        # Many tools write integers as floats (e.g. 12.0) when the column contains nulls.
        parsed = regexp_replace(raw_col, r"\.0+$", "").try_cast(dtype)
    else:
        parsed = raw_col.try_cast(dtype)
    if pattern := _TYPE_PATTERNS.get(dtype.simpleString()):
        parsed = when(raw_col.rlike(pattern), parsed)
    parse_error = raise_error(
        format_string(f"{field.name} '%s' is no {dtype.simpleString()}", raw_col)
    )
    return when((raw_col != "") & parsed.isNull(), parse_error).otherwise(parsed)


def _escape_line_breaks(text: Column) -> Column:
    for char, escaped in {"\\": "\\\\", **_LINE_BREAK_ESCAPES}.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def _unescape_line_breaks(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for char, escaped in _LINE_BREAK_ESCAPES.items():
            segment = replace(segment, lit(escaped), lit(char))
        return segment

    segments = transform(split(text, r"\\\\"), unescape_segment)
    return when(text.contains("\\"), array_join(segments, "\\")).otherwise(text)


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


def _is_nested(field: StructField) -> bool:
    return not isinstance(field.dataType, AtomicType)
