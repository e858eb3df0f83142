"""Two-stage language identification: predict the family, then the language within it.

Each stage is a one-vs-one classifier with a linear support vector machine (SVM) per class pair.
A family's SVMs are trained only on its own languages, so their weights focus on distinguishing
closely related languages. Features are hashed byte n-grams of the full text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from annals.llm.batches import (
    flatten_to_bytes,
    map_text_batches,
    build_struct_array,
    slices,
)
from annals.llm.rows import with_struct_fields
from annals.llm.sampling import sample_per_class
from annals.runtime.scratch import materialize

UNDETERMINED = "und"
# ISO 639-1 codes of easily confused languages, grouped by family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}
NUM_FEATURES = 2**13
MAX_NGRAM_LENGTH = 4
_LETTER_PATTERN = r"\p{L}"
_SLICE_OPTIONS = {"slice_bytes": 2**19, "slice_rows": 128}
_TOLERANCE = 1e-2
# Maps the target training margin of 1 to a score of 0.98.
_MARGIN_SCALE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Sorted class labels (``rivals``) and one row of ``weights`` per class pair.

    A positive margin favours the first class of the pair.
    """

    rivals: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's most-voted class and a confidence based on its smallest margin."""
        num_classes = len(self.rivals)
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(features), num_classes, num_classes), np.inf)
        margins[:, first, second] = np.einsum("tf,pf->tp", features, self.weights)
        margins[:, second, first] = -margins[:, first, second]
        confidence = 0.5 + 0.5 * np.tanh(_MARGIN_SCALE / 2 * margins.min(axis=2))
        predicted = (2 * (margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return (
            np.array(self.rivals, object)[predicted],
            confidence[np.arange(len(predicted)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier (``families``) and one language classifier per family (``languages``)."""

    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]


def fit_language_model(
    labelled_docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = 500,
    cost: float = 1.0,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Training uses at most ``texts_per_language`` distinct texts per language and ignores rows with
    no label or no letters. A language missing from ``families`` forms its own family. Each SVM is
    fitted in a separate task, with ``cost`` as the penalty for margin violations.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    sample = materialize(
        sample_per_class(valid_docs, "lang", texts_per_language), "language-sample"
    )
    family_by_lang = {
        lang: family for family, langs in families.items() for lang in langs
    }
    langs_by_family = defaultdict(list)
    for (lang,) in sorted(sample.select("lang").distinct().collect()):
        langs_by_family[family_by_lang.get(lang, lang)].append(lang)

    # One mapping per classifier, from each class label to the languages it covers.
    class_maps = [dict(sorted(langs_by_family.items()))]
    class_maps += [
        {lang: [lang] for lang in langs} for langs in langs_by_family.values()
    ]
    family_classifier, *lang_classifiers = _fit_classifiers(
        sample, class_maps, texts_per_language, cost
    )
    return LanguageModel(
        family_classifier, dict(zip(langs_by_family, lang_classifiers))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family``, ``lang_pred`` and ``score`` columns predicted from the full ``text``.

    The score ranges from 0 to 1 and increases with the margins; it is not a calibrated probability.
    Texts that are null or have no letters get a null family, ``und`` and 0, as do all texts if the
    model is empty. Ties go to the label that sorts first. Existing columns with these names are
    replaced, and every row, including duplicates, is classified independently.
    """

    def predict(texts: pa.Array) -> pa.StructArray:
        family = np.full(len(texts), None)
        lang = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER_PATTERN))
        if model.languages and len(rows):
            features = _extract_features(texts.take(rows))
            family[rows], score[rows] = model.families.decide(features)
            for name in set(family[rows]):
                in_family = family[rows] == name
                lang[rows[in_family]], confidence = model.languages[name].decide(
                    features[in_family]
                )
                score[rows[in_family]] *= confidence
        return build_struct_array(
            family=pa.array(family, pa.string()), lang_pred=lang, score=score
        )

    fields = "family string, lang_pred string, score double"
    return with_struct_fields(
        docs, map_text_batches(predict, "text", fields, **_SLICE_OPTIONS)
    )


def _fit_classifiers(
    sample: DataFrame,
    class_maps: list[dict[str, list[str]]],
    texts_per_class: int,
    cost: float,
) -> list[OneVsOneClassifier]:
    def fit_pair(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("lang", "ascending"), ("rank", "ascending")])
        texts = examples["text"].combine_chunks()
        weights = _fit_linear_svm(
            pa.concat_arrays([texts, _extract_excerpts(texts)]),
            np.tile(examples["sign"], 2),
            cost,
        )
        return examples.select(["contest", "pair"])[:1].append_column(
            "weights", [[weights]]
        )

    # Split each class's sample quota evenly across its languages.
    assignments = [
        (
            classifier_id,
            pair_id,
            lang,
            sign,
            math.ceil(texts_per_class / len(class_langs)),
        )
        for classifier_id, class_map in enumerate(class_maps)
        for pair_id, class_pair in enumerate(combinations(class_map.values(), 2))
        for sign, class_langs in zip((1, -1), class_pair)
        for lang in class_langs
    ]
    fitted_weights = defaultdict(list)
    if assignments:
        table = pa.table(
            list(map(list, zip(*assignments))),
            ["contest", "pair", "lang", "sign", "share"],
        )
        svm_weights = (
            sample.join(sample.sparkSession.createDataFrame(table), "lang")
            .filter("rank <= share")
            .groupBy("contest", "pair")
            .applyInArrow(fit_pair, "contest bigint, pair bigint, weights array<float>")
        )
        sorted_weights = svm_weights.toArrow().sort_by("pair")
        for classifier_id, weights in zip(
            sorted_weights["contest"].to_pylist(), sorted_weights["weights"].to_numpy()
        ):
            fitted_weights[classifier_id].append(weights)
    return [
        OneVsOneClassifier(
            tuple(class_map),
            np.array(fitted_weights[classifier_id], np.float32).reshape(
                -1, NUM_FEATURES
            ),
        )
        for classifier_id, class_map in enumerate(class_maps)
    ]


def _fit_linear_svm(texts: pa.Array, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent and return its weights.

    The dual is strictly convex, so greedily updating the coordinate with the largest violation
    converges to within the tolerance
    (Hsieh et al., "A dual coordinate descent method for large-scale linear SVM", 2008).
    """
    signed_features = np.concatenate(
        [_extract_features(batch) for batch in slices(texts, **_SLICE_OPTIONS)]
    )
    signed_features *= labels[:, None]
    hessian = (signed_features @ signed_features.T).astype(float)
    hessian[np.diag_indices(len(labels))] += 0.5 / cost
    alphas = np.zeros(len(labels))
    gradient = -np.ones(len(labels))
    while True:
        violations = np.where(alphas > 0, np.abs(gradient), -gradient)
        coord = violations.argmax()
        if violations[coord] < _TOLERANCE:
            return alphas.astype(np.float32) @ signed_features
        step = max(-alphas[coord], -gradient[coord] / hessian[coord, coord])
        alphas[coord] += step
        gradient += step * hessian[coord]


def _extract_excerpts(texts: pa.Array) -> pa.Array:
    """Take one to eight words from the middle of each text to augment training with short texts."""
    excerpts = []
    for i, text in enumerate(texts.to_pylist()):
        words = text.split()
        excerpts.append(" ".join(words[len(words) // 2 :][: 1 + i % 8]))
    return pa.array(excerpts, texts.type)


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its relative hashed n-gram frequencies.

    Non-letter ASCII characters are treated as spaces, and consecutive spaces are collapsed.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = flatten_to_bytes(pc.binary_join_element_wise("", lowered, "", " "))
    translation_table = bytes(
        b if b > 0x7F or chr(b).isalpha() else ord(" ") for b in range(256)
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= data[:-1] != ord(" ")
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    data, ends = data[keep_mask], np.cumsum(lengths)

    size = len(texts) * NUM_FEATURES
    row_starts = np.repeat(np.arange(0, size, NUM_FEATURES, dtype=np.uint32), lengths)
    counts = np.zeros(size, np.float32)
    ngrams = np.zeros(len(data), np.uint32)
    in_bounds = np.ones(len(data), np.float32)
    for shift in range(MAX_NGRAM_LENGTH):
        ngrams <<= 8
        ngrams[: len(data[shift:])] |= data[shift:]
        buckets = (ngrams * np.uint32(0x9E3779B1)) // np.uint32(2**32 // NUM_FEATURES)
        np.add.at(counts, row_starts + buckets, in_bounds)
        in_bounds[np.maximum(ends - shift - 1, ends - lengths)] = 0
    counts = counts.reshape(-1, NUM_FEATURES)
    counts /= counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts, out=counts)
