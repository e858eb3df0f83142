"""Tests for rule-based and context-based PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col

from annals.llm.pii import (
    BootstrapConfig,
    detect_pii,
    redact,
    rule_spans,
    find_trusted_patterns,
)
from tests.llm import plain
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, executed_plan, create_dataframe

TEXT_FRAGMENTS = [
    *[
        "ann@mail.example",
        "a@b.c",
        "_d@e.f",
        "@",
        "10.0.0.255",
        "1.2.3.256",
        "0001.2.3.4",
        ".",
    ],
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (202) 555-0100",
        "+",
        "7",
        "99999999999",
    ],
    *[" ", " ", "-", "x", "é", "😀", "\n", "("],
]
# Bootstrapping learns one context from the email addresses, then a second from the handles it finds.
HANDLES = ["ann_1984", "bob_1985", "cyd_1986", "dee_1987", "eve_1988"]
CORPUS = [
    *[f"Do write to user{n}@mail.example" for n in range(30)],
    *[f"Do write to {handle}" for handle in HANDLES],
    *[f"My login: {handle}" for handle in HANDLES],
    "My login: zed_2001",
    "Ask ann_1984",
    *[f"the user{n}@mail.example" for n in range(30)],
    *["the cat and the dog and the bird"] * 100,
    "the ISO9001",
]


def test_rule_spans_match_reference(spark):
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.choices(TEXT_FRAGMENTS, k=n % 14)) for n in range(3000)),
    ]
    result_df = make_documents(spark, texts).select("doc_id", rule_spans(col("text")))
    assert_rows_equal(
        result_df, [(n, plain.find_pii_spans(text)) for n, text in enumerate(texts)]
    )


def test_long_runs_and_many_spans_do_not_overflow_stack_or_hang(spark):
    runs = [
        "7" * 300_000 + ".1",
        "a" * 300_000 + " @",
        "1 " * 100_000 + "1a",
        "+1" + "(" * 100_000,
    ]
    texts = [*runs, "x@y" + ".z" * 100_000, "é a@b.co " * 30_000]
    expected = [*runs, "[EMAIL]", "é [EMAIL] " * 30_000]
    assert_rows_equal(redact(make_documents(spark, texts)), enumerate(expected))


@pytest.mark.parametrize("rounds, late_finds", [(1, []), (3, ["zed_2001"])])
def test_confidence_propagates_from_seeds_but_not_through_common_words(
    spark, rounds, late_finds
):
    result_df = detect_pii(
        make_documents(spark, CORPUS), BootstrapConfig(rounds=rounds)
    )
    assert "Python" not in executed_plan(result_df)
    spans = [(row.text, *span) for row in result_df.collect() for span in row.spans]
    identifiers = [
        text[start:end] for text, start, end, kind in spans if kind == "identifier"
    ]
    assert sorted(identifiers) == sorted([*HANDLES, *HANDLES, "ann_1984", *late_finds])
    assert len(spans) - len(identifiers) == 60


def test_confidence_propagates_through_long_context_chain(spark):
    # Synthetic handles. Each context is trusted only after the previous one has gained confidence.
    known = [f"user{n}@mail.example" for n in range(64)]
    texts, expected, placeholder = [], [], "[EMAIL]"
    for context in ("contact", "login", "alias", "account"):
        handles = [f"{context}_{n}" for n in range(len(known) // 2)]
        texts += [f"{context} {instance}" for instance in known + handles]
        expected += [f"{context} {placeholder}"] * len(known)
        expected += [f"{context} [IDENTIFIER]"] * len(handles)
        known, placeholder = handles, "[IDENTIFIER]"
    assert_rows_equal(redact(make_documents(spark, texts)), enumerate(expected))


def test_first_round_pattern_confidence_reflects_seed_ratio(spark):
    assert_rows_equal(
        find_trusted_patterns(
            make_documents(spark, CORPUS * 2), BootstrapConfig(rounds=1)
        ),
        [("before", "to", 30, 30 / 36), ("before", "write to", 30, 30 / 36)],
    )


def test_redaction_preserves_non_pii_text_and_other_columns(spark):
    cases = {
        "﻿😀 a@b.co﻿, 10.0.0.1": "﻿😀 [EMAIL]﻿, [IP]",
        "root@10.0.0.1 or +1 (202) 555-0100.": "[EMAIL] or [PHONE].",
        "4111 1111 1111 1111": "[CARD]",
        "version 2.0": "version 2.0",
        "": "",
        None: None,
    }
    docs_df = create_dataframe(spark, DOC_SCHEMA, [(None, text) for text in cases] * 2)
    docs_df = with_conflicting_columns(docs_df, "spans text_key instance")
    assert_rows_equal(
        redact(docs_df), [(None, text, *["clash"] * 5) for text in cases.values()] * 2
    )
    assert redact(docs_df.limit(0)).isEmpty()
