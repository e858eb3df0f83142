"""Tests for conversation snapshot deduplication and rendering. All turns are synthetic."""

from __future__ import annotations

from random import Random

import pytest

from annals.llm.chats import (
    ChatTemplate,
    deduplicate_conversations,
    render_conversations,
)
from annals.runtime.session import settings
from tests.llm.support import with_conflicting_columns
from tests.support import SMALL_TASK_CONF, assert_rows_equal, create_dataframe

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("", ":", ";")


@pytest.mark.parametrize("task_size", [{}, SMALL_TASK_CONF], ids=["whole", "sliced"])
def test_deduplication_matches_brute_force_prefix_comparison(spark, task_size):
    random = Random(1)
    messages = [("user", "Hi"), ("assistant", "Hi"), ("user", "Bye")]
    conversations = [
        random.choices(messages, k=random.randint(1, 6)) for _ in range(300)
    ]
    long_conversation = random.choices(messages, k=900)
    conversations += [long_conversation[:-1], long_conversation, long_conversation[:30]]
    rows = [
        (conv_id, (conv_id % 3 + 1) * position - 2, *turn)
        for conv_id, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    expected = {
        (conversations.index(turns), len(turns), conversations.count(turns))
        for turns in conversations
        if not any(other[: len(turns)] == turns != other for other in conversations)
    }
    turns_df = create_dataframe(
        spark, TURN_SCHEMA, random.sample(rows, len(rows)) + rows[:50]
    )
    with settings(spark, task_size):
        assert_rows_equal(deduplicate_conversations(turns_df), expected)


def test_renders_only_final_snapshot(spark):
    chat = [(0, "system", "Be brief."), (1, "user", "2 + 2?"), (2, "assistant", "4")]
    rows = [(conv_id, *turn) for conv_id in (1, 2, 3, 4) for turn in chat[:conv_id]]
    expected_text = (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user\n2 + 2?<|im_end|>\n"
        "<|im_start|>assistant\n4<|im_end|>\n"
    )
    assert_rows_equal(
        render_conversations(create_dataframe(spark, TURN_SCHEMA, rows)),
        [(3, 0, 3, 2, expected_text)],
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 2_000_000
    rows = [
        *[
            (1, 0, "user", None),
            (1, 1, None, "b"),
            (1, 1, "assistant", "a"),
            (1, 1, None, "b"),
        ],
        *[(1, None, "user", "last"), (2, None, None, None), (3, 5, "user", long_text)],
        (None, 0, "user", "lost"),
    ]
    turns_df = with_conflicting_columns(
        create_dataframe(spark, TURN_SCHEMA, rows), "part digest position n_turns"
    )
    assert_rows_equal(
        render_conversations(turns_df, MINIMAL_TEMPLATE),
        [
            (1, 0, 4, 1, "user:;assistant:a;unknown:b;user:last;"),
            (2, 0, 1, 1, "unknown:;"),
            (3, 0, 1, 1, f"user:{long_text};"),
        ],
    )
    assert render_conversations(turns_df.limit(0)).isEmpty()


def test_renders_long_conversation_in_parts(spark):
    rows = [
        (conv_id, 10 * n, "user", str(n))
        for conv_id in (1, 2)
        for n in range(2499 + conv_id)
    ]
    parts = sorted(
        render_conversations(
            create_dataframe(spark, TURN_SCHEMA, rows), MINIMAL_TEMPLATE
        ).collect()
    )
    assert [row[:4] for row in parts] == [(2, part, 2501, 1) for part in range(3)]
    assert "".join(row.text for row in parts) == "".join(
        f"user:{n};" for n in range(2501)
    )
