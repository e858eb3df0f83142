"""Tests that compare winnowing-based decontamination with an exhaustive n-gram lookup."""

from __future__ import annotations

from random import Random

import pytest

from annals.llm import decontamination
from annals.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import plain
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe

ITEM_SCHEMA = "item_id bigint, text string"


def assert_matches_reference(spark, docs, items, window=13):
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOC_SCHEMA, docs).repartition(3),
        "row m marks item_id n_words",
    )
    result_df = find_contamination(
        docs_df,
        with_conflicting_columns(
            create_dataframe(spark, ITEM_SCHEMA, items), "needed m"
        ),
        window,
    )
    assert_rows_equal(result_df.drop("runs"), plain.find_overlaps(docs, items, window))


@pytest.mark.parametrize(
    "window, filter_bits", [(13, 2**27), (13, 64), (5, 2**10), (1, 2**10)]
)
def test_finds_all_shared_ngrams_with_small_vocabulary(
    spark, monkeypatch, window, filter_bits
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    random = Random(window)

    def make_text(n_words):
        return " ".join(random.choices(["a", "B", "é"], [12, 4, 1], k=n_words))

    items = [(n, make_text(n)) for n in range(2, 40)] + [(1, "é")]
    assert_matches_reference(
        spark, [(n, make_text(n % 70)) for n in range(140)], items, window
    )


def test_matches_reference_across_passage_lengths_and_offsets(spark):
    random = Random(1)
    item_words = prose(random, 40).split()
    docs = [
        (
            length,
            f"{prose(random, start)}, {' - '.join(item_words[start : start + length])}!",
        )
        for length in range(11, 16)
        for start in range(20)
    ]
    docs += [(1, " ".join(item_words[:7])), (2, " ".join(item_words[7:19]))]
    docs += [
        (3, f"{prose(random, 200_000)} {' '.join(item_words)}"),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    assert_matches_reference(spark, docs, [(7, " ".join(item_words))])


def test_handles_edge_case_items_and_hash_collisions(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "two WORDS"),
        (3, "two words"),
        (None, "x"),
        (10, "words"),
    ]
    items.append((4, "beginning1ending-of-it".replace("-", "")))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (50, "beginning2endingofit"),
    ]
    assert_matches_reference(spark, docs, items)
    assert_matches_reference(spark, docs, [])
    assert_matches_reference(spark, [], items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = prose(Random(2), 13)
    rows = [
        (1, item + " w" * 247),
        (2, item + " w" * 248),
        (None, item),
        (None, None),
        (1, "w"),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOC_SCHEMA, rows), "contaminated"
    )
    clean_df = drop_contaminated(
        docs_df, create_dataframe(spark, ITEM_SCHEMA, [(1, item)])
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id", "text"), [rows[1], *rows[3:]])
