"""Tests for CSV round trips and imports. The malformed files are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from annals.errors import IntegrityError
from annals.runtime.session import settings
from annals.sources.csv import (
    LineBreaks,
    export_once,
    read_csv,
    read_csv_by_header,
    write_csv,
)
from tests.support import assert_rows_equal, create_dataframe

JOB_EXCEPTIONS = (PySparkException, Py4JJavaError)
STRING_FRAGMENTS = [
    "",
    "n",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    "NULL",
    "\U0001f3c0",
]
EDGE_CASE_STRINGS = [
    None,
    *{"".join(parts) for parts in product(STRING_FRAGMENTS, repeat=3)},
]


def write_csv_file(tmp_path: Path, content: str) -> str:
    (tmp_path / "rows.csv").write_bytes(content.encode())
    return str(tmp_path / "rows.csv")


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_flat_and_nested_strings_round_trip(spark, folder, compression):
    schema = "first string, list array<struct<text: string>>, last string"
    rows = [(text, [(text,)], text) for text in EDGE_CASE_STRINGS] + [
        ("a", None, "b"),
        ("a", [], "b"),
    ]
    write_csv(create_dataframe(spark, schema, rows), folder, compression)
    assert_rows_equal(read_csv(spark, folder, schema), rows)


def test_numeric_and_datetime_types_round_trip(spark, folder):
    schema = (
        "n bigint, x float, flag boolean, day date, at timestamp_ntz, xs array<float>"
    )
    timestamp = datetime(2024, 2, 29, 1, 2, 3, 456_789)
    df = create_dataframe(
        spark,
        schema,
        [(-(2**63), 7.1, False, timestamp.date(), timestamp, [8.1, None]), ()],
    )
    write_csv(df, folder)
    assert_rows_equal(read_csv(spark, folder, schema), df)


@pytest.mark.parametrize(
    "content",
    [
        "n,list\nseven,[]\n",
        "n,list\n7\n",
        "n,list\n7,[],8\n",
        "n,list\n7,[x\n",
        "a,b\n",
    ],
)
def test_malformed_record_or_mismatched_header_fails_job(spark, tmp_path, content):
    with pytest.raises(JOB_EXCEPTIONS):
        read_csv(
            spark, write_csv_file(tmp_path, content), "n int, list array<int>"
        ).collect()


@pytest.mark.parametrize(
    "record",
    [
        'a,"[{""wrong"":1}]",1',
        'a,"[{""n"":""x""}]",1',
        "a,[1],1",
        "a,[],many",
        "a,[],1,2",
    ],
)
def test_malformed_field_fails_even_when_not_selected(spark, tmp_path, record):
    path = write_csv_file(tmp_path, f"name,entries,count\n{record}\n")
    df = read_csv(spark, path, "name string, entries array<struct<n: int>>, count int")
    with pytest.raises(JOB_EXCEPTIONS):
        df.select("name").collect()


def test_file_with_escaped_line_breaks_is_splittable(spark, folder):
    schema = "first string, last string"
    rows = [(text, text) for text in EDGE_CASE_STRINGS]
    write_csv(
        create_dataframe(spark, schema, rows).coalesce(1), folder, escape_breaks=True
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual = read_csv_by_header(
            spark, folder, schema, line_breaks=LineBreaks.ESCAPED
        )
        assert actual.rdd.getNumPartitions() > 4
        assert_rows_equal(actual, rows)


def test_multiline_records_require_quoted_mode(spark, tmp_path):
    path = write_csv_file(tmp_path, 'n,note\n1,"two\nlines"\n')
    with pytest.raises(JOB_EXCEPTIONS):
        read_csv_by_header(spark, path, "note string").collect()
    actual = read_csv_by_header(
        spark, path, "note string", line_breaks=LineBreaks.QUOTED
    )
    assert_rows_equal(actual, [("two\nlines",)])


def test_export_skips_partial_output_and_reuses_completed_output(spark, folder):
    partial_path = Path(folder, "report-0000")
    partial_path.mkdir(parents=True)
    completed_path = export_once(
        create_dataframe(spark, "n int", [(1,)]), folder, "report"
    )
    assert completed_path != str(partial_path)
    assert (
        export_once(create_dataframe(spark, "n int", [(2,)]), folder, "report")
        == completed_path
    )
    assert_rows_equal(read_csv(spark, completed_path, "n int"), [(1,)])


def test_external_files_are_read_by_header(spark, tmp_path):
    lines = ["Extra,DAY,Flag,Name,PTS", 'x,2020-01-02,t,"Ley, ""Jr.""",12.0', "y,,f,,"]
    path = write_csv_file(tmp_path, "\r\n".join(lines))
    assert_rows_equal(
        read_csv_by_header(
            spark, path, "name string, flag boolean, day date, pts int, absent int"
        ),
        [
            ('Ley, "Jr."', True, date(2020, 1, 2), 12, None),
            (None, False, None, None, None),
        ],
    )
    with pytest.raises(IntegrityError, match="lacks the columns"):
        read_csv_by_header(spark, path, "absent int", required=("absent",))
    with pytest.raises(JOB_EXCEPTIONS, match="extra 'x' is no int"):
        read_csv_by_header(spark, path, "extra int").collect()
