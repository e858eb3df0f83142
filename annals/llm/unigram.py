"""A word unigram model with add-0.5 smoothing, used as a baseline for richer models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log10

from annals.llm.tallies import Weights, count_items
from annals.runtime.scratch import materialize

PSEUDOCOUNT = 0.5


@dataclass(frozen=True)
class UnigramModel:
    """Per-token weights, the training token count (``tokens``) and vocabulary size (``types``).

    A weight is the log10 ratio of the token's probability to that of an out-of-vocabulary token.
    """

    weights: Weights
    tokens: int
    types: int

    def log10_probability(self, sums: Column) -> Column:
        """Compute a text's log10 probability from its ``sum_weights`` struct for ``weights``."""
        oov_probability = PSEUDOCOUNT / (self.tokens + PSEUDOCOUNT * (self.types + 1))
        return sums["total"] + sums["items"] * math.log10(oov_probability)


def fit_unigram(training_df: DataFrame) -> UnigramModel:
    """Fit a unigram model on ``text``, tokenized into ASCII-lowercased words plus an end token."""
    counts = materialize(count_items(training_df, _tokenize, "string"), "word-counts")
    num_tokens, vocabulary_size = counts.agg(F.sum("count"), count("*")).first()
    weight_table = counts.withColumn("weight", log10(1 + col("count") / PSEUDOCOUNT))
    return UnigramModel(
        Weights(_tokenize, weight_table), num_tokens or 0, vocabulary_size
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    # The appended space yields one empty end-of-text token, which cannot collide with a word.
    padded_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded_texts))
