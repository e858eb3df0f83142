"""Tests for lifecycle state tracking."""

from __future__ import annotations

from itertools import product

from annals.operators.states import (
    LifecycleSpec,
    StateLabels,
    backfill_states,
    advance_states,
)
from tests.support import assert_rows_equal, create_dataframe

SCHEMA = "id string, period int, flag boolean"
SPEC = LifecycleSpec(
    key=("id",),
    period="period",
    flag="flag",
    labels=StateLabels(*StateLabels._fields),
    as_of="as_of",
    first_listed="first_listed",
    last_active="last_active",
    state="state",
    active_periods="active_periods",
)
UNLISTED = "unlisted"


def make_activity(spark, flags_by_key):
    rows = [
        (key, period, flag)
        for key, flags in flags_by_key.items()
        for period, flag in enumerate(flags, 1)
        if flag != UNLISTED
    ]
    return create_dataframe(spark, SCHEMA, rows)


def test_backfill_assigns_all_lifecycle_states(spark):
    flags = {
        "regular": [True, True, False, False, True],
        "skips": [True, UNLISTED, True, True, False],
        "starts idle": [UNLISTED, False, True, True, None],
    }
    assert_rows_equal(
        backfill_states(make_activity(spark, flags), SPEC, 1, 5),
        [
            ("regular", 1, 1, 1, "new", [1]),
            ("regular", 2, 1, 2, "continued", [1, 2]),
            ("regular", 3, 1, 2, "lapsed", [1, 2]),
            ("regular", 4, 1, 2, "stayed_lapsed", [1, 2]),
            ("regular", 5, 1, 5, "returned", [1, 2, 5]),
            ("skips", 1, 1, 1, "new", [1]),
            ("skips", 2, 1, 1, "unknown", [1]),
            ("skips", 3, 1, 3, "returned", [1, 3]),
            ("skips", 4, 1, 4, "continued", [1, 3, 4]),
            ("skips", 5, 1, 4, "lapsed", [1, 3, 4]),
            ("starts idle", 2, 2, None, "unknown", None),
            ("starts idle", 3, 2, 3, "unknown", [3]),
            ("starts idle", 4, 2, 4, "continued", [3, 4]),
            ("starts idle", 5, 2, 4, "unknown", [3, 4]),
        ],
    )


def test_duplicate_flags_prefer_true_then_false_then_null(spark):
    rows = [
        ("a", 1, False),
        ("a", 1, True),
        ("a", 2, None),
        ("a", 2, False),
        (None, 1, True),
    ]
    states_df = backfill_states(create_dataframe(spark, SCHEMA, rows), SPEC, 1, 2)
    assert_rows_equal(states_df.select("as_of", "state"), [(1, "new"), (2, "lapsed")])


def test_incremental_states_match_backfill_for_all_four_period_histories(spark):
    histories = product([True, False, None, UNLISTED], repeat=4)
    activity_df = make_activity(spark, {str(history): history for history in histories})
    backfill_df = backfill_states(activity_df, SPEC, 1, 4)
    states_df = None
    for period in range(1, 5):
        states_df = advance_states(states_df, activity_df, SPEC, period)
        assert_rows_equal(states_df, backfill_df.filter(f"as_of = {period}"))
