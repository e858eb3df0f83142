"""Test cumulative table merge rules and consistency across build strategies."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from annals.functions.bands import Bands
from annals.operators.cumulative import (
    CumulativeSpec,
    ItemListSpec,
    cumulate_as_of,
    cumulate_backfill,
    cumulate_seed,
    cumulate_spans,
    cumulate_step,
    aggregate_by_period,
)
from annals.runtime.scratch import materialize
from annals.runtime.session import settings
from tests.support import SMALL_TASK_CONF, assert_rows_equal, create_dataframe

SCHEMA = "shop string, till int, week int, name string, item string, score int"
SPEC = CumulativeSpec(
    key=("shop", "till"),
    period="week",
    measure="score",
    bands=Bands(above={"high": 5}, lowest="low"),
    band="level",
    as_of="as_of",
    carry=("name",),
    items=ItemListSpec("items", fields=("item", "score"), order=("item",)),
)


def make_random_facts(spark, seed):
    rng = Random(seed)
    column_values = (
        ["a", "b", None],
        [1, 2, 3],
        [0, 1, 2, 4, 5, None],
        ["X", "Y", None],
        ["p", "q", None],
    )
    rows = [
        (*map(rng.choice, column_values), rng.choice([2, 5, 9, None]))
        for _ in range(45)
    ]
    return create_dataframe(spark, SCHEMA, rows)


def test_aggregate_by_period_keeps_duplicates_and_leaves_band_null_without_scores(
    spark,
):
    facts = [
        ("a", 1, 1, "X", "q", 9),
        ("a", 1, 1, "Y", "p", 3),
        ("a", 1, 1, None, "p", 3),
    ]
    facts += [
        ("a", 1, 2, None, None, None),
        (None, 1, 1, "X", "p", 9),
        ("a", 1, None, "X", "p", 9),
    ]
    assert_rows_equal(
        aggregate_by_period(create_dataframe(spark, SCHEMA, facts), SPEC),
        [
            ("a", 1, 1, "Y", 5.0, "low", 3, [("p", 3), ("p", 3), ("q", 9)]),
            ("a", 1, 2, None, None, None, 1, [(None, None)]),
        ],
    )


def test_snapshots_forward_fill_missing_values(spark):
    facts = [
        ("a", 1, 0, "Too early", "x", 1),
        ("a", 1, 1, "Zed", "q", 9),
        ("a", 1, 3, None, "p", None),
        ("a", 1, 4, "Abe", "a", 1),
        ("b", 1, 4, None, "p", None),
        ("c", 1, 5, "Too late", "x", 1),
    ]
    assert_rows_equal(
        cumulate_backfill(create_dataframe(spark, SCHEMA, facts), SPEC, 1, 4),
        [
            ("a", 1, "Zed", "high", 1, [("q", 9)], True, 1),
            ("a", 1, "Zed", "high", 1, [("q", 9)], False, 2),
            ("a", 1, "Zed", "high", 2, [("q", 9), ("p", None)], True, 3),
            ("a", 1, "Abe", "low", 3, [("q", 9), ("p", None), ("a", 1)], True, 4),
            ("b", 1, None, None, 1, [("p", None)], True, 4),
        ],
    )


@pytest.mark.parametrize(
    "seed, spec", [(1, SPEC), (2, SPEC), (2, SPEC.without_items())]
)
def test_incremental_build_matches_backfill_and_as_of_snapshot(spark, seed, spec):
    facts_df = make_random_facts(spark, seed)
    backfill_df = materialize(cumulate_backfill(facts_df, spec, 1, 4), "test")
    snapshot_df = cumulate_seed(facts_df, spec, 1)
    assert_rows_equal(snapshot_df, backfill_df.filter("as_of = 1"))
    for week in (2, 3, 4):
        snapshot_df = cumulate_step(snapshot_df, facts_df, spec, week)
        assert_rows_equal(snapshot_df, backfill_df.filter(f"as_of = {week}"))
    assert_rows_equal(cumulate_as_of(facts_df, spec, 1, 4), snapshot_df)


def test_expanded_spans_match_backfill_without_item_lists(spark):
    facts_df = make_random_facts(spark, 3)
    spans_df = cumulate_spans(facts_df, SPEC, 1, 7, "since", "until")
    assert_rows_equal(
        cumulate_backfill(facts_df, SPEC.without_items(), 1, 7).drop("fact_count"),
        spans_df.selectExpr("*", "explode(sequence(since, until)) AS as_of"),
    )


def test_splitting_skewed_key_across_partitions_preserves_results(spark):
    skewed_df = make_random_facts(spark, 4).withColumns(
        {"shop": lit("a"), "till": lit(1)}
    )
    facts_df = skewed_df.union(make_random_facts(spark, 5))
    with settings(spark, SMALL_TASK_CONF):
        result_df = cumulate_backfill(facts_df, SPEC, 1, 7)
    assert_rows_equal(
        result_df, cumulate_backfill(facts_df, SPEC, 1, 7, spread_busy=False)
    )
    rows_with_partition_id = result_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert (
        len(
            {
                row.task
                for row in rows_with_partition_id
                if (row.shop, row.till) == ("a", 1)
            }
        )
        > 1
    )
