"""Text scoring with prediction by partial matching (PPM) over a pretrained byte-context trie.

Each byte is predicted from its longest context. If the byte is unseen there, an escape is coded
and the model backs off to the next shorter context, excluding the symbols of the longer one.
Below the empty context, the remaining bytes are uniformly distributed. Escapes use method D:
each distinct symbol contributes half a count to the escape (Cleary and Witten 1984; Howard 1993).

An *n-gram* is a context plus its next byte, packed into an integer with the oldest byte least
significant. The model is static during scoring, so a byte's code length depends only on its n-gram.
Each distinct n-gram is therefore scored once, by the task that holds its trie branch, and a text's
code length is the sum over its n-grams. The trie is never pruned or collected in full on one node.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, pmod, shiftright, xxhash64

from annals.llm.batches import (
    read_uint64_windows,
    flatten_to_bytes,
    build_list_array,
    lookup_sorted,
    concat_ranges,
    sum_by_key,
)
from annals.llm.tallies import MAX_FREQUENT_ITEMS, Weights, count_items, sum_weights
from annals.runtime.scratch import materialize
from annals.runtime.sizes import get_parallelism

# Sentinel that pads the start of a text and marks its end. This byte never occurs in UTF-8.
BOUNDARY = 0xFF
ALPHABET_SIZE = 256


@dataclass(frozen=True)
class PpmModel:
    """A PPM model stored as trie leaves: each n-gram (``item``) with its training ``count``.

    Shorter contexts are aggregated from the leaves. ``leaves`` can be persisted like any table.
    """

    order: int
    leaves: DataFrame


def fit_ppm(train_docs: DataFrame, order: int = 4) -> PpmModel:
    """Fit a model by counting each byte of ASCII-lowercased ``text`` per ``order``-byte context."""
    if not 3 <= order <= 6:
        raise ValueError("order must be between 3 and 6")
    leaves = count_items(train_docs, partial(_extract_ngrams, order=order), "bigint")
    return PpmModel(order, materialize(leaves, "trie"))


def score_texts(
    docs: DataFrame,
    model: PpmModel,
    max_frequent_items: int = MAX_FREQUENT_ITEMS,
    **extra_weights: Weights,
) -> DataFrame:
    """Score each row's ``text``, returning ``doc_id``, ``log10_probability`` and ``bits_per_byte``.

    The end-of-text marker is coded and counts as a byte, so a null or empty text is scored on that
    marker alone. An untrained model is uniform over bytes. Duplicate rows and null ids are scored
    normally, and extra columns are ignored. ``extra_weights`` are summed in the same pass and
    returned in ``sum_weights`` format. ``max_frequent_items`` affects performance, not the result.
    """
    sums = sum_weights(
        docs,
        max_frequent_items,
        code=_compute_code_lengths(docs, model),
        **extra_weights,
    )
    return sums.select(
        "doc_id",
        (-log10(lit(2.0)) * col("code.total")).alias("log10_probability"),
        (col("code.total") / col("code.items")).alias("bits_per_byte"),
        *extra_weights,
    )


def _compute_code_lengths(docs: DataFrame, model: PpmModel) -> Weights:
    """Compute the code length in bits of each distinct n-gram in the texts."""
    order = model.order
    tokenize = partial(_extract_ngrams, order=order)
    # A branch is the set of contexts that share a three-byte suffix. It holds only distinct
    # n-grams, so its size is bounded by the alphabet regardless of how frequent the suffix is.
    branch = shiftright("item", 8 * (order - 3)).bitwiseAND(0xFFFFFF)
    bucket = pmod(xxhash64(branch), lit(8 * get_parallelism(docs.sparkSession)))
    doc_ngrams = materialize(count_items(docs, tokenize, "bigint"), "grams").withColumn(
        "bundle", bucket
    )

    # Replicate each two-byte context to every bucket that holds one of its child branches.
    bucket_contexts = doc_ngrams.select(
        "bundle", shiftright(branch, 8).alias("context")
    ).distinct()
    order2_nodes = _aggregate_nodes(model, 2).withColumn(
        "context", col("item").bitwiseAND(0xFFFF)
    )
    nodes = model.leaves.withColumns(
        {"bundle": bucket, "is_leaf": lit(True)}
    ).unionByName(
        order2_nodes.join(bucket_contexts, "context")
        .drop("context")
        .withColumn("is_leaf", lit(False))
    )
    # All branches share the order-0 and order-1 contexts, which have at most 256 * 256 counts.
    order1_level = _TrieLevel.of_table(1, _aggregate_nodes(model, 1).toArrow())

    def score_bucket(ngrams: pa.Table, bucket_nodes: pa.Table) -> pa.Table:
        levels = [
            _TrieLevel.of_table(order, bucket_nodes.filter(bucket_nodes["is_leaf"]))
        ]
        while levels[-1].order > 3:
            levels.append(levels[-1].shortened())
        levels.append(
            _TrieLevel.of_table(
                2, bucket_nodes.filter(pc.invert(bucket_nodes["is_leaf"]))
            )
        )
        bits = _compute_ngram_bits(
            ngrams["item"].to_numpy(), [*levels, order1_level, order1_level.shortened()]
        )
        return ngrams.select(["item", "count"]).append_column("weight", pa.array(bits))

    cogrouped = doc_ngrams.groupBy("bundle").cogroup(
        materialize(nodes, "nodes").groupBy("bundle")
    )
    code_lengths = cogrouped.applyInArrow(
        score_bucket, "item bigint, count bigint, weight double"
    )
    return Weights(tokenize, materialize(code_lengths, "code-lengths"))


def _aggregate_nodes(model: PpmModel, order: int) -> DataFrame:
    """Aggregate the model's leaves into n-gram counts for a lower ``order``."""
    ngram = shiftright("item", 8 * (model.order - order)).alias("item")
    return model.leaves.groupBy(ngram).agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes with ``order``-byte contexts, stored as sorted n-grams and their counts."""

    order: int
    grams: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of_table(order: int, nodes: pa.Table) -> _TrieLevel:
        return _TrieLevel(
            order, *sum_by_key(nodes["item"].to_numpy(), nodes["count"].to_numpy())
        )

    def shortened(self) -> _TrieLevel:
        """Return the next lower-order level by dropping the oldest context byte."""
        return _TrieLevel(self.order - 1, *sum_by_key(self.grams >> 8, self.counts))

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return lookup_sorted(self.grams, self.counts, ngrams, 0)

    def context_sum(self, values: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """For each n-gram, sum ``values`` over the symbols observed in its context."""
        context_mask = (1 << 8 * self.order) - 1
        return lookup_sorted(
            *sum_by_key(self.grams & context_mask, values), ngrams & context_mask, 0
        )


def _compute_ngram_bits(ngrams: np.ndarray, levels: list[_TrieLevel]) -> np.ndarray:
    """Accumulate n-gram code lengths, backing off from the longest context to the empty one."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    excluded_count = excluded_symbols = np.zeros(len(ngrams))
    for level, backoff_level in zip(levels, [*levels[1:], None]):
        num_symbols = level.context_sum(np.ones(len(level.grams)), ngrams)
        total = level.context_sum(level.counts, ngrams) - excluded_count
        count = level.count(ngrams)
        adjusted_count = np.where(
            count > 0, count - 0.5, 0.5 * (num_symbols - excluded_symbols)
        )
        # Escaping from a context with no symbols left after exclusion costs zero bits.
        has_symbols = total > 0
        bits[pending[has_symbols]] -= np.log2(
            adjusted_count[has_symbols] / total[has_symbols]
        )

        # This context's symbols include those of all longer contexts, so excluding them is enough.
        escaped = count == 0
        pending = pending[escaped]
        ngrams = ngrams[escaped]
        excluded_symbols = num_symbols[escaped]
        if backoff_level:
            excluded_count = level.context_sum(
                backoff_level.count(level.grams >> 8), ngrams
            )
        ngrams = ngrams >> 8
    bits[pending] += np.log2(ALPHABET_SIZE - excluded_symbols)
    return bits


def _extract_ngrams(texts: pa.Array, order: int) -> pa.ListArray:
    """Return one n-gram per byte of each text, plus one for the end-of-text marker."""
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts))
    # The padding after one text also serves as the initial context of the next.
    padded = np.insert(data, np.repeat(offsets, order), BOUNDARY)
    row_indices = np.arange(len(offsets))
    is_ngram = np.ones(len(padded) - order, bool)
    past_end = offsets[1:] + order * row_indices[:-1] + 1
    is_ngram[concat_ranges(past_end, np.full(len(texts), order - 1))] = False
    ngrams = read_uint64_windows(padded)[: len(is_ngram)][is_ngram].view(np.int64)
    ngrams &= (1 << 8 * (order + 1)) - 1
    return build_list_array(ngrams, offsets + row_indices)
