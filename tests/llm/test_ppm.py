"""Test PPM and the unigram baseline against byte-level and word-level reference implementations."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest

from annals.llm.ppm import fit_ppm, score_texts
from annals.llm.tallies import collect_most_frequent, sum_weights
from annals.llm.unigram import fit_unigram
from tests.llm import plain
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe

TRAINING_TEXTS = [
    *(prose(Random(seed), 60) for seed in range(20)),
    "Abracadabra",
    None,
    "a" * 40,
]
DOCS_TO_SCORE = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            prose(Random(50), 80),
            prose(Random(51), 80, "pt"),
            TRAINING_TEXTS[0],
        ]
    ),
    *[(None, "no id"), (None, "no id either"), (99, "twice"), (99, "twice")],
]


@pytest.mark.parametrize("order, frequent", [(3, 10**6), (4, 50), (6, 0)])
def test_ppm_scores_match_reference_for_any_frequent_ngram_limit(
    spark, order, frequent
):
    model = fit_ppm(make_documents(spark, TRAINING_TEXTS), order)
    trie = plain.build_ppm_trie(TRAINING_TEXTS, order)
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOC_SCHEMA, DOCS_TO_SCORE),
        "row sums item count code total",
    )
    assert_rows_equal(
        score_texts(docs_df, model, frequent).drop("bits_per_byte"),
        [
            (doc_id, plain.ppm_log10(trie, text, order))
            for doc_id, text in DOCS_TO_SCORE
        ],
    )


@pytest.mark.parametrize("context", [b"\xff\xff\xff\xff", b"sken", b"zzen", b"zzzz"])
def test_ppm_probabilities_sum_to_one_with_exclusion(context):
    trie = plain.build_ppm_trie(TRAINING_TEXTS, 4)
    probabilities = [plain.ppm_probability(trie, context, byte) for byte in range(256)]
    assert sum(probabilities) == pytest.approx(1)


def test_untrained_model_scores_long_text_at_eight_bits_per_byte(spark):
    model = fit_ppm(make_documents(spark, []))
    scored_df = score_texts(make_documents(spark, ["ab " * 2_000_000, None]), model)
    assert_rows_equal(
        scored_df, [(0, 6_000_001 * -math.log10(256), 8.0), (1, -math.log10(256), 8.0)]
    )


@pytest.mark.parametrize("frequent", [5, 10**6])
def test_unigram_scores(spark, frequent):
    def tokenize(text):
        return [*plain.to_lower_bytes(text).split(), b""]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    model = fit_unigram(make_documents(spark, TRAINING_TEXTS))
    sums_df = sum_weights(
        create_dataframe(spark, DOC_SCHEMA, DOCS_TO_SCORE),
        frequent,
        words=model.weights,
    )
    assert_rows_equal(
        sums_df.select(
            "doc_id",
            "words.items",
            "words.known",
            model.log10_probability(sums_df["words"]),
        ),
        [
            (
                doc_id,
                len(tokenize(text)),
                sum(token in counts for token in tokenize(text)),
                math.fsum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokenize(text)
                ),
            )
            for doc_id, text in DOCS_TO_SCORE
        ],
    )


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts_df = create_dataframe(
        spark, "item int, count bigint", [(n, 1 if n > 2 else 100) for n in range(50)]
    )
    assert [
        len(collect_most_frequent(counts_df, limit)) for limit in (2, 3, 49, 50)
    ] == [0, 3, 3, 50]
