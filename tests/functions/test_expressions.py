"""Tests for banding, label validation, array helpers, name normalization and trailing sums."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from annals.functions.bands import Bands, classify_band
from annals.functions.labels import validate_label
from annals.functions.lists import (
    collect_sorted,
    join_with_commas,
    concat_arrays,
    total,
)
from annals.functions.names import normalize_name
from annals.functions.windows import trailing_sum
from tests.support import assert_rows_equal, create_dataframe

BANDS = Bands(above={"good": 7, "star": 8, "average": 6}, lowest="bad")


def test_boundary_value_falls_in_lower_band(spark):
    cases = [
        (8.01, "star"),
        (8.0, "good"),
        (7.0, "average"),
        (6.0, "bad"),
        (None, None),
    ]
    df = create_dataframe(spark, "value double", cases)
    assert_rows_equal(df.withColumn("band", classify_band(col("value"), BANDS)), cases)


def test_mean_of_integers_is_classified_without_rounding(spark):
    count = 10**17
    sums_df = create_dataframe(spark, "total bigint", [(8 * count,), (8 * count + 1,)])
    bands_df = sums_df.select(classify_band(col("total"), BANDS, lit(count)))
    assert_rows_equal(bands_df, [("good",), ("star",)])


def test_validate_label_accepts_known_or_null_and_raises_on_unknown(spark):
    validated = validate_label(col("label"), BANDS.labels)
    valid_rows = [("star",), (None,)]
    assert_rows_equal(
        create_dataframe(spark, "label string", valid_rows).select(validated),
        valid_rows,
    )
    with pytest.raises(SparkRuntimeException, match="unknown label 'Star'"):
        create_dataframe(spark, "label string", [("Star",)]).select(validated).collect()


def test_collect_sorted_keeps_duplicates_and_sorts_nulls_last(spark):
    sorted_rows = [("z", 1), ("a", 2), ("a", 2), (None, 2), ("b", None), (None, None)]
    df = create_dataframe(spark, "title string, id int", reversed(sorted_rows))
    assert_rows_equal(
        df.agg(collect_sorted(["title", "id"], order=["id"])), [(sorted_rows,)]
    )


def test_array_helpers_skip_nulls(spark):
    arrays_df = create_dataframe(
        spark,
        "a array<int>, b array<int>",
        [([2**31 - 1, None], [1]), (None, [5]), ([None], None), (None, None)],
    )
    concatenated = concat_arrays(col("a"), col("b"))
    assert_rows_equal(
        arrays_df.select(total(concatenated), join_with_commas(concatenated)),
        [(2**31, "2147483647,1"), (5, "5"), (None, ""), (None, None)],
    )


def test_normalizes_name_case_whitespace_and_unicode_form_but_keeps_accents(spark):
    variants = [
        " ZOE\N{COMBINING DIAERESIS} \N{NO-BREAK SPACE}Arn ",
        "Zoë Arn",
        "Zoe Arn",
        None,
    ]
    names_df = create_dataframe(spark, "name string", zip(variants))
    assert_rows_equal(
        names_df.select(normalize_name(col("name"))),
        zip(["zoë arn", "zoë arn", "zoe arn", None]),
    )


@pytest.mark.parametrize("kind", ["rowsBetween", "rangeBetween"])
def test_trailing_sum_matches_sliding_window_sum(spark, kind):
    df = create_dataframe(
        spark, "day int, n int", [(1, 5), (2, None), (3, -2), (9, 4), (10, 1), (12, 7)]
    )
    frame_between = getattr(Window.orderBy("day"), kind)
    sliding_sum = coalesce(F.sum("n").over(frame_between(-2, -1)), lit(0))
    assert_rows_equal(
        df.withColumn("sum", trailing_sum(col("n"), frame_between, -2, -1)),
        df.withColumn("sum", sliding_sum),
    )
