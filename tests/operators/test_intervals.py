"""Test auditing and repair of externally maintained SCD Type 2 histories."""

from __future__ import annotations

from random import Random

from annals.operators.intervals import audit_spans, join_point_in_time, resolve_overlaps
from annals.operators.scd import Scd2Spec, scd2_expand
from tests.awkward import INT_MAX, INT_MIN
from tests.support import assert_rows_equal, create_dataframe

SCHEMA = "id int, value string, since int, until int"
SPEC = Scd2Spec(
    key=("id",), tracked=("value",), period="period", start="since", end="until"
)


def repair_intervals(spark, rows):
    return resolve_overlaps(
        create_dataframe(spark, SCHEMA, rows), SPEC, precedence=["value"]
    )


def test_audit_detects_each_violation_type(spark):
    bounds = [(1, 10), (3, 4), (3, 4), (9, 12), (13, 13), (17, 18), (30, 20), (None, 5)]
    history_df = create_dataframe(spark, SCHEMA, [(1, "x", *span) for span in bounds])
    assert_rows_equal(
        audit_spans(history_df, SPEC).drop("id"),
        [
            (3, 4, "repeated", 2),
            (3, 4, "overlap", 2),
            (9, 12, "overlap", 2),
            (17, 18, "gap", 3),
            (30, 20, "inverted", None),
            (None, 5, "null_bound", None),
        ],
    )


def test_unbounded_interval_is_split_around_nested_interval(spark):
    assert_rows_equal(
        repair_intervals(spark, [(1, "long", INT_MIN, INT_MAX), (1, "short", 5, 6)]),
        [(1, "long", INT_MIN, 4), (1, "short", 5, 6), (1, "long", 7, INT_MAX)],
    )


def test_repair_matches_per_period_reference_and_is_idempotent(spark):
    rng = Random(1)
    column_values = range(12), ["a", "b", None], range(12), range(12)
    rows = [tuple(map(rng.choice, column_values)) for _ in range(90)]
    expected = {}
    for key, value, since, until in sorted(
        rows, key=lambda r: (r[2], r[3], r[1] or "")
    ):
        expected.update({(key, period): value for period in range(since, until + 1)})

    history_df = repair_intervals(spark, rows)
    expanded_df = scd2_expand(history_df, SPEC).select("id", "period", "value")
    assert_rows_equal(
        expanded_df, [(*key_period, value) for key_period, value in expected.items()]
    )
    assert_rows_equal(repair_intervals(spark, history_df.collect()), history_df)


def test_point_in_time_join_keeps_unmatched_facts(spark):
    history_df = create_dataframe(spark, SCHEMA, [(1, "a", 1, 2), (1, "b", 4, 4)])
    expected = [
        (1, 2, "a"),
        (1, 3, None),
        (1, 4, "b"),
        (1, None, None),
        (None, 1, None),
    ]
    facts_df = create_dataframe(spark, "id int, period int", expected)
    assert_rows_equal(
        join_point_in_time(facts_df, history_df, SPEC).drop("since", "until"), expected
    )
