"""Test building SCD Type 2 histories from irregular snapshots."""

from __future__ import annotations

from random import Random

import pytest

from annals.operators.scd import (
    Scd2Spec,
    add_run_ids,
    scd2_backfill,
    scd2_change_feed,
    scd2_change_kinds,
    scd2_close_and_open,
    scd2_expand,
    scd2_extend_unchanged,
    scd2_new_keys,
    scd2_rewind,
    scd2_split,
    scd2_step,
)
from annals.runtime.scratch import materialize
from tests.support import assert_rows_equal, create_dataframe

SCHEMA = "id string, period int, name string, value string"
SPEC = Scd2Spec(
    key=("id",),
    tracked=("value",),
    period="period",
    start="since",
    end="until",
    carry=("name",),
)
SNAPSHOTS = [
    *[("gap", 1, "G", "x"), ("gap", 3, "G", "x")],
    *[("gone", 1, "G", "x"), ("gone", 2, "G", "x")],
    *[("hole", 1, "H", "x"), ("hole", 2, "H", None), ("hole", 3, "H", "x")],
    *[("blank", 2, None, None), ("blank", 3, "B", None)],
    *[
        ("renamed", 1, "Zed", "x"),
        ("renamed", 2, "Abe", "x"),
        ("renamed", 3, "Abe", "y"),
    ],
    ("future", 4, "F", "x"),
]


@pytest.fixture
def snapshots(spark):
    return create_dataframe(spark, SCHEMA, SNAPSHOTS)


@pytest.fixture
def merge_inputs(snapshots):
    open_versions_df, _ = scd2_split(scd2_backfill(snapshots, SPEC, 2), SPEC, 2)
    return open_versions_df, snapshots.filter("period = 3"), SPEC


def test_gaps_and_nulls_open_versions_but_untracked_changes_do_not(snapshots):
    history_df = scd2_change_kinds(scd2_backfill(snapshots, SPEC, 3), SPEC, 3)
    assert_rows_equal(
        history_df.drop("period"),
        [
            ("gap", "G", "x", 1, 1, "historical"),
            ("gap", "G", "x", 3, 3, "new"),
            ("gone", "G", "x", 1, 2, "vanished"),
            ("hole", "H", "x", 1, 1, "historical"),
            ("hole", "H", None, 2, 2, "closed"),
            ("hole", "H", "x", 3, 3, "changed"),
            ("blank", "B", None, 2, 3, "extended"),
            ("renamed", "Zed", "x", 1, 2, "closed"),
            ("renamed", "Abe", "y", 3, 3, "changed"),
        ],
    )


def test_reverting_to_earlier_value_starts_new_run(snapshots):
    runs_df = add_run_ids(snapshots, SPEC).filter("id = 'hole'")
    assert_rows_equal(
        runs_df.select("period", "previous_value", "change_indicator", "run_id"),
        [(1, None, 0, 0), (2, "x", 1, 1), (3, None, 1, 2)],
    )


def test_split_separates_open_from_closed_versions(snapshots):
    combined_history_df = scd2_backfill(snapshots, SPEC, 2).union(
        scd2_backfill(snapshots, SPEC, 3)
    )
    open_versions_df, closed_versions_df = scd2_split(combined_history_df, SPEC, 2)
    assert_rows_equal(
        open_versions_df.select("id"), zip(["gone", "hole", "blank", "renamed"])
    )
    assert_rows_equal(
        closed_versions_df.select("id", "until"), [("gap", 1), ("hole", 1)]
    )


def test_merge_steps_handle_unchanged_new_and_changed_keys(merge_inputs):
    assert_rows_equal(
        scd2_extend_unchanged(*merge_inputs), [("blank", "B", None, 2, 3)]
    )
    assert_rows_equal(scd2_new_keys(*merge_inputs), [("gap", "G", "x", 3, 3)])
    assert_rows_equal(
        scd2_close_and_open(*merge_inputs),
        [
            ("hole", "H", None, 2, 2),
            ("hole", "H", "x", 3, 3),
            ("renamed", "Zed", "x", 1, 2),
            ("renamed", "Abe", "y", 3, 3),
        ],
    )


def test_change_feed_includes_previous_version(merge_inputs):
    assert_rows_equal(
        scd2_change_feed(*merge_inputs),
        [
            ("gap", "G", "x", 3, None, None),
            ("hole", "H", "x", 3, 2, None),
            ("renamed", "Abe", "y", 3, 1, "x"),
        ],
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_incremental_history_matches_backfill_and_supports_expand_and_rewind(
    spark, seed
):
    rng = Random(seed)
    rows = [
        (
            str(key),
            period,
            rng.choice(["A", "B", None]),
            rng.choice(["x", "x", "y", None]),
        )
        for key in range(25)
        for period in range(1, 6)
        if rng.random() < 0.8
    ]
    snapshots = create_dataframe(spark, SCHEMA, rows)
    history_df = scd2_backfill(snapshots, SPEC, 1)
    for period in range(2, 6):
        history_df = materialize(scd2_step(history_df, snapshots, SPEC, period), "test")

    assert_rows_equal(history_df, scd2_backfill(snapshots, SPEC, 5))
    assert_rows_equal(snapshots.drop("name"), scd2_expand(history_df, SPEC))
    assert_rows_equal(
        scd2_rewind(history_df, SPEC, 3).drop("name"), scd2_backfill(snapshots, SPEC, 3)
    )
