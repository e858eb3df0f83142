"""Tests for language identification accuracy on held-out texts."""

from __future__ import annotations

from random import Random

import pytest

from annals.llm.language_id import fit_language_model, identify_languages
from annals.llm.sampling import sample_per_class
from tests.llm.support import SYLLABLES, make_documents, prose, with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe

LABELLED_SCHEMA = "lang string, text string"


def make_labelled_rows(seed, count):
    random = Random(seed)
    return [
        (lang, prose(random, 5 + n % 40, lang))
        for lang in SYLLABLES
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "no label"), ("xx", None), ("yy", "123")]
    return fit_language_model(
        create_dataframe(
            spark, LABELLED_SCHEMA, make_labelled_rows(1, 80) + invalid_rows
        ),
        texts_per_language=50,
    )


def test_distinguishes_languages_within_a_family(spark, model):
    langs_by_family = {
        family: classifier.rivals for family, classifier in model.languages.items()
    }
    assert langs_by_family == {"germanic": ("da", "sv"), "romance": ("es", "pt")}
    predictions = identify_languages(
        create_dataframe(spark, LABELLED_SCHEMA, make_labelled_rows(2, 100)), model
    ).collect()
    assert all(
        row.lang in langs_by_family[row.family] and 0 <= row.score <= 1
        for row in predictions
    )
    assert sum(row.lang == row.lang_pred for row in predictions) >= 0.99 * len(
        predictions
    )


def test_classifies_each_document_independently_on_full_text(spark, model):
    random = Random(3)
    long_text = f"{prose(random, 2000, 'da')} {prose(random, 200_000, 'pt')}"
    short_text = "ñue llación"
    texts = [long_text, short_text, "a", short_text, None, "", "12 + 3 !"]
    docs_df = with_conflicting_columns(
        make_documents(spark, texts), "score lang_pred lang"
    )
    predictions = (
        identify_languages(docs_df, model)
        .orderBy("doc_id")
        .select("lang_pred", "score")
        .collect()
    )
    assert (
        predictions[0].lang_pred == "pt"
        and predictions[1].lang_pred == "es"
        and predictions[1] == predictions[3]
    )
    assert predictions[2].lang_pred in SYLLABLES
    assert set(predictions[4:]) == {("und", 0.0)}


@pytest.mark.parametrize(
    "training, expected",
    [
        ([], (None, "und", 0.0)),
        ([("xx", "word")], ("xx", "xx", 1.0)),
    ],
)
def test_handles_empty_or_single_row_training_set(spark, training, expected):
    model = fit_language_model(create_dataframe(spark, LABELLED_SCHEMA, training))
    assert_rows_equal(
        identify_languages(make_documents(spark, ["word"]), model),
        [(0, "word", *expected)],
    )


def test_trains_on_unlisted_languages_and_conflicting_labels(spark):
    training = [(lang.upper(), text) for lang, text in make_labelled_rows(4, 20)]
    model = fit_language_model(
        create_dataframe(
            spark, LABELLED_SCHEMA, [*training, ("DA", "same"), ("ES", "same")]
        )
    )
    predictions_df = identify_languages(
        create_dataframe(spark, LABELLED_SCHEMA, make_labelled_rows(5, 25)), model
    )
    assert predictions_df.filter("upper(lang) = lang_pred").count() >= 97


def test_sample_per_class_is_capped_and_invariant_to_duplicates_and_order(spark):
    rows = [*make_labelled_rows(6, 300), ("rare", "only one")]
    sample_df = sample_per_class(
        create_dataframe(spark, LABELLED_SCHEMA, rows), "lang", 10
    )
    assert_rows_equal(
        sample_df.groupBy("lang").count(),
        [*[(lang, 10) for lang in SYLLABLES], ("rare", 1)],
    )
    duplicated_df = create_dataframe(
        spark, LABELLED_SCHEMA, rows[:1] * 1000 + rows[::-1]
    )
    assert_rows_equal(sample_per_class(duplicated_df, "lang", 10), sample_df)
