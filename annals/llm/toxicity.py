"""Toxicity classification of deobfuscated text.

A character model is fitted on the whole corpus and used to deobfuscate the labelled texts. Words
and stems that are much more frequent in toxic texts become the features of a sparse logistic
regression. Term weights are non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, left, lit, log1p, when

from annals.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    map_text_batches,
    build_struct_array,
    words_of,
)
from annals.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    deobfuscate_words,
    deobfuscate_text,
)
from annals.llm.rows import get_unused_column_name
from annals.llm.sampling import sample_per_class
from annals.llm.tallies import count_items
from annals.operators.joins import prepare_lookup_table
from annals.runtime.scratch import materialize

THRESHOLD = 0.5
# Inflected forms share a prefix, which serves as their stem. Stems have a trailing hyphen.
STEM_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 64
# Minimum ratio of a term's frequency in toxic texts to its frequency in clean texts.
_MIN_LIFT = 8.0
# With few labels the model can overfit to rare words, so terms with less evidence are regularised
# more. A term's feature scale reaches half its maximum at about ten occurrences in toxic texts.
_FAIR_EVIDENCE, _FULL_LEEWAY = 30.0, 3.0
_RIDGE = 0.05
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscation model plus the ``weights`` for ``terms``, text length and the intercept."""

    characters: CharacterModel
    terms: pa.Array
    weights: np.ndarray


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``toxic`` for labelled documents. Conflicting labels resolve to toxic."""
    resolved_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", "text")
    return texts.join(prepare_lookup_table(resolved_labels, "labels"), "doc_id").drop(
        "doc_id"
    )


def fit_toxicity(
    labelled_df: DataFrame,
    corpus: DataFrame | None = None,
    texts_per_class: int = 10_000,
    l1_penalty: float = 0.01,
) -> ToxicityModel:
    """Fit a model that predicts ``toxic`` (0 or 1) from ``text``, ignoring other or null labels.

    The character model is unsupervised and fitted on every ``text`` in ``corpus``, which defaults
    to the labelled rows. Terms are counted over all labelled rows. The regression is fitted on at
    most ``texts_per_class`` distinct texts per class, with ``l1_penalty`` on the term weights.
    Every predictive term in the sampled toxic texts is used; any other would get zero weight.
    With no toxic examples, every text scores below the threshold.
    """
    valid_df = labelled_df.filter("toxic IN (0, 1)")
    character_model = fit_character_model(valid_df if corpus is None else corpus)
    deobfuscated_df = valid_df.select(
        "toxic", deobfuscate_text("text", character_model).alias("text")
    )
    deobfuscated_df = materialize(deobfuscated_df, "restored-texts")
    sample_df = materialize(
        sample_per_class(deobfuscated_df, "toxic", texts_per_class), "training-texts"
    )
    terms, evidence = _select_predictive_terms(deobfuscated_df, sample_df)

    def featurize_batch(texts: pa.Array) -> pa.ListArray:
        words = words_of(texts)
        return _extract_features(
            pc.dictionary_encode(words.values), words.offsets.to_numpy(), terms
        )

    features = map_text_batches(
        featurize_batch, "text", "array<struct<slot bigint, value double>>"
    )
    examples = sample_df.select("toxic", "rank", features.alias("features")).toArrow()
    examples = examples.sort_by([("toxic", "ascending"), ("rank", "ascending")])
    term_scales = _FULL_LEEWAY / (1 + (_FAIR_EVIDENCE / evidence) ** 2)
    weights = _fit_weights(
        examples["features"].combine_chunks(),
        examples["toxic"].to_numpy(),
        term_scales,
        l1_penalty,
    )
    is_selected = weights[: len(terms)] > 0
    selected_weights = weights[np.append(is_selected, [True, True])]
    return ToxicityModel(character_model, terms.filter(is_selected), selected_weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that each full ``text`` is toxic.

    Null and empty texts are scored like any text with no predictive terms. Each row is scored
    independently, including duplicates.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _extract_features(
            *deobfuscate_words(texts, model.characters), model.terms
        )
        return pa.array(_sigmoid(_SparseMatrix(features).times(model.weights)))

    return docs.withColumn(output_col, map_text_batches(score_batch, "text", "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns and texts unchanged."""
    score_col = get_unused_column_name(docs)
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _select_predictive_terms(
    deobfuscated_df: DataFrame, sample_df: DataFrame
) -> tuple[pa.Array, np.ndarray]:
    """Return the words and stems that predict toxicity, with an evidence score for each.

    Weights are non-negative, so a term absent from the toxic texts in ``sample_df`` would keep a
    zero weight. Such terms are not collected, which bounds the result size by the sample without
    affecting the model.
    """
    counts_by_class = [
        count_items(
            deobfuscated_df.filter(col("toxic") == label), words_of, "string"
        ).select(
            "item",
            (col("count") * label).alias("in_toxic"),
            (col("count") * (1 - label)).alias("in_clean"),
        )
        for label in (0, 1)
    ]
    word_counts = materialize(
        counts_by_class[0].unionByName(counts_by_class[1]), "labelled-words"
    )
    sums = F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    toxic_total, clean_total = word_counts.agg(*sums).first()

    sampled_words = count_items(sample_df.filter("toxic = 1"), words_of, "string")
    expected_count = (
        (col("in_clean") + 0.5) * ((toxic_total or 0) + 1) / ((clean_total or 0) + 1)
    )
    lift = col("in_toxic") / expected_count
    terms = (
        word_counts.withColumn("term", _explode_terms("item"))
        .filter(F.length("term") <= _MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(*sums)
        .filter((col("in_toxic") >= 2) & ((lift >= _MIN_LIFT) | (col("in_clean") == 0)))
        .join(
            sampled_words.select(_explode_terms("item").alias("term")).distinct(),
            "term",
            "left_semi",
        )
        .withColumn("evidence", col("in_toxic") * log1p(lift))
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    return terms["term"].combine_chunks(), terms["evidence"].to_numpy()


def _explode_terms(word_col: str) -> Column:
    """Explode a word into itself and its stems. A stem is null if the word is too short for it."""
    stems = [
        when(
            F.length(word_col) >= length, concat(left(word_col, lit(length)), lit("-"))
        )
        for length in STEM_LENGTHS
    ]
    return explode(array(word_col, *stems))


def _extract_features(
    words: pa.DictionaryArray, offsets: np.ndarray, terms: pa.Array
) -> pa.ListArray:
    """Build a sparse feature vector per text: log term counts, log length, then a constant 1."""
    vocabulary = words.dictionary
    word_indices = words.indices.to_numpy()
    stems = [
        pc.if_else(
            pc.greater_equal(pc.utf8_length(vocabulary), length),
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(vocabulary, 0, length), "", "-"
            ),
            None,
        )
        for length in STEM_LENGTHS
    ]
    num_features = len(terms) + 2
    rows = np.arange(len(offsets) - 1)
    flat_indices = [
        rows * num_features + len(terms),
        rows * num_features + len(terms) + 1,
    ]
    for forms in (vocabulary, *stems):
        term_indices = pc.index_in(forms, value_set=terms).fill_null(-1).to_numpy()
        matches = np.flatnonzero((term_indices >= 0)[word_indices])
        flat_indices.append(
            (np.searchsorted(offsets, matches, "right") - 1) * num_features
            + term_indices[word_indices[matches]]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_indices, feature_indices = np.divmod(flat_indices, num_features)
    values = np.log2(1 + counts)
    values[feature_indices == len(terms)] = np.log10(1 + np.diff(offsets) / 100)
    return build_list_array(
        build_struct_array(slot=feature_indices, value=values),
        lengths_to_offsets(np.bincount(row_indices)),
    )


class _SparseMatrix:
    """The output of ``_extract_features`` as a sparse matrix in coordinate (COO) format."""

    def __init__(self, features: pa.ListArray) -> None:
        self.rows = np.repeat(np.arange(len(features)), features.value_lengths())
        self.slots, self.values = (
            field.to_numpy() for field in features.flatten().flatten()
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.slots])

    def transposed_times(self, vector: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(self.slots, self.values * vector[self.rows], num_features)


def _fit_weights(
    features: pa.ListArray,
    labels: np.ndarray,
    term_scales: np.ndarray,
    l1_penalty: float,
) -> np.ndarray:
    """Fit a regularised logistic regression with non-negative term weights by coordinate descent.

    Each update takes a Newton step, halving it until the loss decreases. A weak L2 prior shrinks
    the weights towards zero and the intercept towards -2, so an optimum always exists.
    The prior and the L1 penalty apply to the term weights divided by ``term_scales``.
    """
    matrix = _SparseMatrix(features)
    num_terms = len(term_scales)
    scales = np.append(term_scales, [1, 1])
    matrix.values = matrix.values * scales[matrix.slots]
    column_order = np.argsort(matrix.slots, kind="stable")
    bounds = lengths_to_offsets(np.bincount(matrix.slots, minlength=num_terms + 2))[
        1:-1
    ]
    signed_values = matrix.values * (2 * labels - 1)[matrix.rows]
    columns = list(
        zip(
            np.split(matrix.rows[column_order], bounds),
            np.split(signed_values[column_order], bounds),
        )
    )
    prior_mean = np.append(np.zeros(num_terms + 1), -2.0)
    weights = prior_mean.copy()
    margins = (2 * labels - 1) * prior_mean[-1]

    def update_coordinate(index: int) -> float:
        rows, values = columns[index]
        penalty_gradient, min_step = (
            (l1_penalty, -weights[index]) if index < num_terms else (0.0, -np.inf)
        )
        penalty_gradient += _RIDGE * (weights[index] - prior_mean[index])
        row_margins = margins[rows]
        error_probs = _sigmoid(-row_margins)
        step = max(
            min_step,
            (values @ error_probs - penalty_gradient)
            / (values**2 @ (error_probs * (1 - error_probs)) + _RIDGE),
        )
        while abs(step) > _TOLERANCE:
            gain = (
                np.logaddexp(0, -row_margins)
                - np.logaddexp(0, -row_margins - step * values)
            ).sum()
            if (gain := gain - step * (penalty_gradient + _RIDGE * step / 2)) > 0:
                weights[index] += step
                margins[rows] += step * values
                return gain
            step /= 2
        return 0.0

    while True:
        negative_gradient = matrix.transposed_times(
            (2 * labels - 1) * _sigmoid(-margins), num_terms + 2
        )
        is_active = (
            (weights != 0)
            | (negative_gradient > l1_penalty)
            | (np.arange(num_terms + 2) >= num_terms)
        )
        loss = (
            1 + np.logaddexp(0, -margins).sum() + l1_penalty * weights[:num_terms].sum()
        )
        if (
            sum(map(update_coordinate, np.roll(np.flatnonzero(is_active), 2)))
            < _TOLERANCE * loss
        ):
            return weights * scales


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
