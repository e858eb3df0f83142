"""Test latest-row selection, null-safe joins and row numbering."""

from __future__ import annotations

from random import Random

from pyspark.sql.functions import count, spark_partition_id

from annals.operators.joins import join_null_safe, semi_join
from annals.operators.latest import get_latest_per_key
from annals.operators.numbering import sort_with_row_number
from annals.runtime.session import settings
from tests.support import assert_rows_equal, create_dataframe


def test_latest_per_key_returns_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        (1, 1, "full"),
        (1, 2, None),
        (1, None, "undated"),
        (2, 1, "a"),
        (2, 1, "b"),
    ]
    df = create_dataframe(spark, "id int, at int, text string", rows)
    assert_rows_equal(
        get_latest_per_key(df, ["id"], ["at"], copies=count("*")),
        [(1, 2, None, 3), (2, 1, "b", 2)],
    )


def test_joins_match_null_keys(spark):
    left_df = create_dataframe(spark, "id int", zip([0, 1, 1, None]))
    right_df = create_dataframe(
        spark, "id int, text string", [(1, "one"), (None, "none"), (None, "none")]
    )
    assert_rows_equal(semi_join(left_df, right_df.select("id")), zip([1, 1, None]))
    assert_rows_equal(
        join_null_safe(left_df, right_df.distinct(), ["id"], "left"),
        [(0, None), (1, "one"), (1, "one"), (None, "none")],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    sorted_values = [*range(500), None]
    df = create_dataframe(
        spark, "n int", zip(Random(1).sample(sorted_values, len(sorted_values)))
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = sort_with_row_number(df, ["n"], "row_no")
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.collect() == list(enumerate(sorted_values, 1))
