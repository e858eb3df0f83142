"""Test deobfuscation and toxicity scoring. The insults and their obfuscated forms are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import permutations, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from annals.llm.deobfuscation import (
    ORDER,
    _advance_states,
    _get_arc_costs,
    fit_character_model,
    deobfuscate_words,
    deobfuscate_text,
)
from annals.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity, with_labels
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    rant,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe

LABELLED_SCHEMA = "toxic int, text string"
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$TUP1D!!": "stupid",
    "sken m o r o n, sken": "sken moron sken",
    "l.o.s.e.r": "loser",
    "s t u p i d i d i o t": "stupid idiot",
    "stuuuuupid looser": "stupid loser",
    "id*ot mo​ron": "idiot moron",
    "ｉｄｉｏｔ lоser": "idiot loser",
    "sken-udaf (øjgt) 2024": "sken udaf øjgt",
    "": "",
    None: "",
}


def make_labelled_rows(seed, count):
    rng = Random(seed)
    return [
        (int(n % 4 == 0), (prose if n % 4 else rant)(rng, 5 + n % 90))
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        create_dataframe(
            spark,
            LABELLED_SCHEMA,
            [*make_labelled_rows(1, 400), (None, "idiot"), (0, None)],
        )
    )


def test_deobfuscation_restores_original_words(spark, model):
    result_df = make_documents(spark, list(OBFUSCATION_CASES)).select(
        "doc_id", deobfuscate_text("text", model.characters)
    )
    assert_rows_equal(result_df, enumerate(OBFUSCATION_CASES.values()))


def test_character_model_counts_all_ngrams_of_alphabetic_words(spark):
    texts = [prose(Random(4), 300), "a banana", "a banana", "b4nana 12", "", None]
    expected = Counter()
    for word in filter(str.isalpha, " ".join(filter(None, texts)).split()):
        for end in range(2, len(word) + 3):
            expected.update(
                f" {word} "[end - n : end] for n in range(min(end, ORDER) + 1)
            )

    def decode_ngram(ngram):
        return decode_ngram(ngram // 4096) + chr(ngram % 4096) if ngram else ""

    char_model = fit_character_model(make_documents(spark, texts))
    assert (
        dict(zip(map(decode_ngram, char_model.grams.tolist()), char_model.counts))
        == expected
    )


def test_character_model_learns_spelling_from_unlabelled_corpus(spark):
    corpus_df = make_documents(spark, ["lilac villa"] * 50)
    model = fit_toxicity(
        create_dataframe(spark, LABELLED_SCHEMA, [(0, "sken udaf")]), corpus_df
    )
    words, _ = deobfuscate_words(pa.array(["l1l4c v111a"]), model.characters)
    assert words.to_pylist() == ["lilac", "villa"]


@pytest.mark.parametrize(
    "token", ["1d10t", "s7u-p1d", "m0rr0n!", "3n.5k*", "lo$$er", "x1y2z"]
)
def test_deobfuscation_finds_minimum_cost_path(model, token):
    def decode_path(path):
        return "".join(chr(code_point) for code_point, _ in path if code_point).split()

    def compute_path_cost(path):
        total_cost = sum(arc_cost for _, arc_cost in path)
        for word in decode_path(path):
            state = np.array([ord(" ")])
            for letter in f"{word} ":
                state, nats = _advance_states(
                    state, np.array([ord(letter)]), model.characters
                )
                total_cost += nats[0]
        return total_cost

    arcs = [
        _get_arc_costs(char, int(char == prev_char)).items()
        for prev_char, char in zip(f" {token}", token)
    ]
    words, _ = deobfuscate_words(pa.array([token]), model.characters)
    assert words.to_pylist() == decode_path(min(product(*arcs), key=compute_path_cost))


def test_classifies_unseen_texts_with_and_without_obfuscation(spark, model):
    leet_table = str.maketrans("ioes", "103$")
    rows = make_labelled_rows(2, 200)
    rows += [(label, text.translate(leet_table)) for label, text in rows]
    scored_rows = score_toxicity(
        create_dataframe(spark, LABELLED_SCHEMA, rows), model
    ).collect()
    assert sum((row.score >= 0.5) == row.toxic for row in scored_rows) >= 0.98 * len(
        rows
    )


def test_keeps_edge_case_texts_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(Random(3), 300_000)
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a1" * 50_000, "x " * 50_000, long_text]),
        (None, "x"),
        (None, "x"),
    ]
    docs_df = create_dataframe(
        spark,
        DOC_SCHEMA,
        [*clean_rows, (99, long_text + " 1d10t stupid l o s e r" * 30)],
    )
    filtered_df = drop_toxic(with_conflicting_columns(docs_df, "score toxic"), model)
    assert_rows_equal(filtered_df, [(*row, *["clash"] * 4) for row in clean_rows])
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_detects_rare_toxic_term_among_many_more_frequent_terms(spark):
    rng = Random(5)
    common_terms = ["".join(prefix) + "orux" for prefix in permutations("bcdfghjk", 4)]
    rows = [
        (1, " ".join(rng.sample(common_terms, len(common_terms)))) for _ in range(20)
    ]
    rows += [(1, f"{prose(rng, 60)} zywavop") for _ in range(15)]
    rows += [(0, prose(rng, 60)) for _ in range(600)]
    model = fit_toxicity(create_dataframe(spark, LABELLED_SCHEMA, rows))
    clean_text = prose(rng, 60)
    assert_rows_equal(
        drop_toxic(make_documents(spark, [clean_text, f"{clean_text} zywavop"]), model),
        [(0, clean_text)],
    )


@pytest.mark.parametrize("training", [[], [(0, "all is well")] * 3])
def test_model_trained_without_toxic_examples_drops_nothing(spark, training):
    model = fit_toxicity(create_dataframe(spark, LABELLED_SCHEMA, training))
    assert drop_toxic(make_documents(spark, ["1d10t", None]), model).count() == 2


def test_labels_are_joined_once_per_document(spark):
    labels_df = create_dataframe(
        spark, "doc_id bigint, toxic int", [(0, 0), (0, 1), (1, None), (2, 0), (9, 1)]
    )
    assert_rows_equal(
        with_labels(make_documents(spark, ["a", "b", "c", "d"]), labels_df),
        [("a", 1), ("c", 0)],
    )
