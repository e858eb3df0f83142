"""Tests for strict CSV field splitting and type parsing. The malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DateType, DoubleType, IntegerType, StringType

from annals.functions.csv_fields import parse_field, split_fields
from tests.support import assert_rows_equal, create_dataframe


def assert_splits(spark, cases):
    lines_df = create_dataframe(spark, "line string", cases)
    assert_rows_equal(lines_df.withColumn("fields", split_fields(col("line"))), cases)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_fields_round_trips_csv_writer_output(spark, quoting):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    texts = ["", " a ", ",", '"', '",', '""', "\\", 'é\\"']
    assert_splits(
        spark, [(to_csv_line(fields), fields) for fields in product(texts, repeat=3)]
    )


def test_malformed_quoting_returns_null(spark):
    malformed = [
        '"open',
        'a,"open,b',
        'in"side',
        '"a"b',
        ' "a"',
        '"a" ',
        '"a\\"b"',
        '"""',
        None,
    ]
    assert_splits(spark, [(line, None) for line in malformed])


def test_splits_long_line_without_truncation(spark):
    assert_splits(spark, [('"' + 'a""' * 200_000 + '",b', ['a"' * 200_000, "b"])])


@pytest.mark.parametrize(
    "data_type, valid, invalid",
    [
        (StringType(), {" a ": " a "}, [""]),
        (
            IntegerType(),
            {" -07 ": -7, "2147483647": 2**31 - 1},
            ["+7", "7.0", "\t7", "2147483648"],
        ),
        (
            BooleanType(),
            {" YES ": True, "t": True, "0": False},
            ["", "on", "yeſ", "true\n"],
        ),
        (
            DateType(),
            {" 2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2023-1-5", "2023"],
        ),
    ],
)
def test_parse_field_enforces_strict_format_per_type(spark, data_type, valid, invalid):
    cases = [*valid.items(), *[(text, None) for text in invalid]]
    df = create_dataframe(spark, "text string", cases)
    assert_rows_equal(
        df.withColumn("value", parse_field(col("text"), data_type)), cases
    )


def test_parse_field_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="double"):
        parse_field(col("text"), DoubleType())
