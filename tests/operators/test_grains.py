"""Test aggregation at multiple grains and top-k selection."""

from __future__ import annotations

from pyspark.sql import functions as F

from annals.operators.grains import get_top_k_per_group, get_top_k, aggregate_by_grains
from tests.support import assert_rows_equal, create_dataframe


def test_null_key_is_distinct_from_rolled_up_key(spark):
    df = create_dataframe(
        spark, "a int, b int, n int", [(1, 1, 1), (1, None, 10), (None, None, 100)]
    )
    assert_rows_equal(
        aggregate_by_grains(
            df, {"ab": ["a", "b"], "a": ["a"], "all": []}, total=F.sum("n")
        ),
        [
            ("ab", 1, 1, 1),
            ("ab", 1, None, 10),
            ("ab", None, None, 100),
            ("a", 1, None, 11),
            ("a", None, None, 100),
            ("all", None, None, 111),
        ],
    )


def test_top_k_skips_nulls_and_breaks_ties_by_key(spark):
    totals_df = create_dataframe(
        spark, "id int, n int", [(None, 9), (3, 5), (2, 5), (1, None), (4, 1)]
    )
    assert_rows_equal(get_top_k(totals_df, ["id"], "n"), [(2, 5)])
    assert_rows_equal(get_top_k(totals_df, ["id"], "n", k=9), [(2, 5), (3, 5), (4, 1)])


def test_top_k_per_group_includes_ties(spark):
    totals_df = create_dataframe(
        spark, "board string, n int", [("x", 9), ("x", 5), ("x", 5), ("x", 4), ("y", 1)]
    )
    assert_rows_equal(
        get_top_k_per_group(totals_df, ["board"], "n", places=2),
        [("x", 9, 1), ("x", 5, 2), ("x", 5, 2), ("y", 1, 1)],
    )
