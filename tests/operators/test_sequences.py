"""Test timeline operators against pure Python reference implementations, with and without slicing."""

from __future__ import annotations

from itertools import groupby
from random import Random
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from annals.operators.sequences import (
    find_max_rolling_sums,
    add_first_row_measure,
    get_longest_streak,
    add_rolling_sums,
    running_totals,
    add_streak_ids,
    get_streak_history,
    collapse_value_runs,
)
from annals.operators.timeline import Timeline
from annals.runtime.session import settings
from tests.support import SMALL_TASK_CONF, assert_rows_equal, create_dataframe

SCHEMA = "key string, day int, id int, value int"


class Event(NamedTuple):
    key: str | None
    day: int | None
    id: int
    value: int | None


def generate_events() -> dict[str | None, list[Event]]:
    """Generate ordered events for each key. Values repeat in runs, some much longer than a slice."""
    rng, events_by_key = Random(5), {}
    for key, size in {"hot": 260, None: 150, "a": 12, "b": 1}.items():
        days = rng.choices([1, 2, 2, 2, 3, 8, None], k=size)
        sort_keys = sorted(
            zip(days, range(size)),
            key=lambda sort_key: (sort_key[0] or 99, sort_key[1]),
        )
        values = []
        while len(values) < size:
            values += [rng.choice([-1, 0, 1, 1, 2, None])] * rng.choice(
                [1, 1, 1, 2, 3, 45]
            )
        events_by_key[key] = [
            Event(key, *sort_key, value) for sort_key, value in zip(sort_keys, values)
        ]
    return events_by_key


EVENTS = generate_events()


@pytest.fixture(scope="module", params=["plain", "sliced"])
def timeline(request, spark):
    rows = [event for events in EVENTS.values() for event in events]
    unordered_df = create_dataframe(spark, SCHEMA, Random(6).sample(rows, len(rows)))
    with settings(spark, SMALL_TASK_CONF if request.param == "sliced" else {}):
        event_timeline = Timeline.of(unordered_df, ["key"], ["day", "id"])
        assert event_timeline.is_sliced == (request.param == "sliced")
        yield event_timeline


def so_far():
    """Pair each event with all events for its key up to and including that event."""
    return [
        (e, events[: n + 1]) for events in EVENTS.values() for n, e in enumerate(events)
    ]


def total(events):
    return sum(event.value or 0 for event in events)


def filter_non_null_events(events):
    return [event for event in events if event.value is not None]


def find_streaks(events):
    return [
        list(run)
        for is_positive, run in groupby(
            filter_non_null_events(events), lambda e: e.value > 0
        )
        if is_positive
    ]


def current_streak(events):
    return (
        len(find_streaks(events)[-1])
        if filter_non_null_events(events)[-1].value > 0
        else 0
    )


def test_running_totals(timeline):
    assert_rows_equal(
        running_totals(timeline, rows=lit(1), total=col("value")),
        [(*event, len(history), total(history)) for event, history in so_far()],
    )


def test_first_row_measure(timeline):
    assert_rows_equal(
        add_first_row_measure(timeline, "once", lit(5)),
        [(*event, 5 if len(history) == 1 else 0) for event, history in so_far()],
    )


@pytest.mark.parametrize("length", [1, 2, 90])
def test_rolling_sum(timeline, length):
    assert_rows_equal(
        add_rolling_sums(timeline, length, total=col("value")),
        [
            (*e, len(history), total(history[-length:]), history[-length:][0].id)
            for e, history in so_far()
        ],
    )


def test_rolling_sum_rejects_zero_length_window(timeline):
    with pytest.raises(ValueError, match="at least one row"):
        add_rolling_sums(timeline, 0, total=col("value"))


def test_max_rolling_sums(timeline):
    expected = []
    for key, events in EVENTS.items():
        max_window = max((events[: n + 1][-20:] for n in range(len(events))), key=total)
        expected.append(
            (
                key,
                total(max_window),
                len(max_window),
                max_window[0].id,
                max_window[-1].day,
                max_window[-1].id,
            )
        )
    assert_rows_equal(find_max_rolling_sums(timeline, 20, col("value")), expected)


def test_streak_ids(timeline):
    expected = [
        (
            *event,
            event.value > 0,
            sum(e.value <= 0 for e in filter_non_null_events(history)),
            current_streak(history),
        )
        for event, history in so_far()
        if event.value is not None
    ]
    assert_rows_equal(add_streak_ids(timeline, col("value") > 0), expected)


def test_longest_streak(timeline):
    expected = []
    for key, events in EVENTS.items():
        if non_null_events := filter_non_null_events(events):
            longest_streak = max(find_streaks(events), key=len, default=[])
            first_id = longest_streak[0].id if longest_streak else None
            final_state = (
                len(non_null_events),
                non_null_events[-1].id,
                current_streak(events),
            )
            expected.append((key, len(longest_streak), first_id, *final_state))
    columns = [
        "key",
        "streak_length",
        "first_id",
        "events",
        "latest_event",
        "current_streak",
    ]
    assert_rows_equal(
        get_longest_streak(timeline, col("value") > 0).select(columns), expected
    )


def test_streak_history(timeline):
    expected = []
    for key, events in EVENTS.items():
        max_length = 0
        for streak in find_streaks(events):
            flags = (
                streak[-1] == filter_non_null_events(events)[-1],
                len(streak) > max_length,
            )
            expected.append((key, streak[0].id, streak[-1].id, len(streak), *flags))
            max_length = max(max_length, len(streak))
    columns = ["key", "first_id", "last_id", "streak_length", "is_current", "is_record"]
    assert_rows_equal(
        get_streak_history(timeline, col("value") > 0).select(columns), expected
    )


def test_value_runs(timeline):
    expected = []
    for key, events in EVENTS.items():
        runs = [list(run) for _, run in groupby(events, lambda event: event.value)]
        next_runs = [*[(run[0].day, (run[0].value,)) for run in runs[1:]], None]
        for run_no, (run, next_run) in enumerate(zip(runs, next_runs), 1):
            expected.append((key, run_no, run[0].value, len(run), next_run))
    runs = collapse_value_runs(timeline, ["value"])
    assert_rows_equal(
        runs.select("key", "run_no", "value", "run_rows", "next"), expected
    )


def test_slicing_limits_window_size_for_skewed_keys(timeline):
    window_sizes_df = timeline.rows.select(
        count("*").over(timeline.so_far).alias("size")
    )
    max_size = window_sizes_df.agg(F.max("size")).first()[0]
    assert max_size <= 30 if timeline.is_sliced else max_size == len(EVENTS["hot"])
