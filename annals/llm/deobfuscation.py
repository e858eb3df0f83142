"""Deobfuscate words such as "1d10t", "i d i o t" or "idiooot" with a noisy channel model.

Each input character has weighted arcs to its candidate labels: a letter, a word boundary or a
deletion. These form a lattice per token, and Viterbi decoding finds the path that minimizes the sum
of its arc costs and its negative log-likelihood under a character language model. The distinct
tokens in a batch of texts are decoded together, one character position at a time.

Arc costs and negative log-likelihoods (code lengths) are in nats.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode

from annals.llm.batches import (
    flatten_to_bytes,
    build_list_array,
    lookup_sorted,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    slices,
    words_of,
)
from annals.llm.rows import as_text
from annals.llm.tallies import collect_most_frequent
from annals.runtime.scratch import materialize

# Leetspeak digits and symbols mapped to their candidate letters.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("асеіјорѕхуαιο", "aceijopsxyaio"))
# Punctuation that never substitutes for a letter, so it can be trimmed from both ends of a token.
EDGE_PUNCTUATION = "\"#%&'),-./:;<=>?[\\]^_`{}~"

SUBSTITUTION_COST = 2.0
SEPARATOR_COST = 1.5
DIGIT_AS_BOUNDARY_COST = 5.0
DOUBLING_COST = 5.0
ELONGATION_COST = 0.2
SPELLING_OUT_COST = 0.2

ORDER = 5
_SYMBOL_BITS = 12
_STATE_BITS = _SYMBOL_BITS * (ORDER - 1)
_NOTHING, _BOUNDARY = 0, ord(" ")
_PRIOR_STRENGTH = 8.0
# Longer tokens are split into segments of this many characters, each decoded as a separate word.
_SEGMENT_LENGTH = 64
# Limit the batch size so that a segment index and a state can be packed into one int64.
_SEGMENTS_PER_BATCH = 2 ** (63 - _STATE_BITS)
# Prune paths that exceed the best cost at their position by this much; they are unlikely to win.
_BEAM_THRESHOLD = 14.0


@dataclass(frozen=True)
class CharacterModel:
    """Within-word character n-gram counts up to ``ORDER``, keyed by sorted, packed ``grams``."""

    grams: np.ndarray
    counts: np.ndarray

    def code_lengths(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return -log P(symbol | context), smoothing each order with the next lower as a prior."""
        grams, indices = np.unique(
            contexts << _SYMBOL_BITS | symbols, return_inverse=True
        )
        probability = np.full(len(grams), 0.5**_SYMBOL_BITS)
        for length in range(1, ORDER + 1):
            eligible = np.flatnonzero(grams >> _SYMBOL_BITS * (length - 1))
            suffixes = grams[eligible] & (1 << _SYMBOL_BITS * length) - 1
            gram_counts = lookup_sorted(self.grams, self.counts, suffixes, 0)
            context_counts = lookup_sorted(
                self.grams, self.counts, suffixes >> _SYMBOL_BITS, 0
            )
            prior = _PRIOR_STRENGTH * probability[eligible]
            probability[eligible] = (gram_counts + prior) / (
                context_counts + _PRIOR_STRENGTH
            )
        return -np.log(probability)[indices]


def fit_character_model(docs: DataFrame, max_grams: int = 500_000) -> CharacterModel:
    """Count character n-grams in the alphabetic words of ``text`` and keep the most frequent.

    Tasks count only the longest n-gram ending at each character; lower-order counts are aggregated
    from those. ``max_grams`` bounds the model sent to every task, and rarer n-grams back off to
    their suffixes. Null and empty texts are ignored, and duplicate texts are counted each time.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch[0]):
                yield from _count_ngrams(
                    pc.value_counts(_tokenize(texts)[0])
                ).to_batches()

    partial_counts = docs.select(as_text("text")).mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    total = F.sum("count").alias("count")
    # The empty suffix (gram 0) holds the total symbol count.
    suffixes = [
        col("gram").bitwiseAND((1 << _SYMBOL_BITS * n) - 1) for n in range(ORDER + 1)
    ]
    counts = (
        partial_counts.groupBy("gram")
        .agg(total)
        .withColumn("gram", explode(array_distinct(array(*suffixes))))
        .groupBy("gram")
        .agg(total)
    )
    top_grams = collect_most_frequent(
        materialize(counts, "character-grams"), max_grams
    ).sort_by("gram")
    return CharacterModel(top_grams["gram"].to_numpy(), top_grams["count"].to_numpy())


def deobfuscate_text(text: Column | str, model: CharacterModel) -> Column:
    """Return the most likely deobfuscated words of a text, lowercased and joined by single spaces.

    Numbers and punctuation are dropped. A null or empty text produces an empty string.
    """

    def deobfuscate_batch(texts: pa.Array) -> pa.Array:
        words, offsets = deobfuscate_words(texts, model)
        return pc.binary_join(build_list_array(words.dictionary_decode(), offsets), " ")

    return map_text_batches(deobfuscate_batch, text, "string")


def deobfuscate_words(
    texts: pa.Array, model: CharacterModel
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened words that ``deobfuscate_text`` joins, and each text's offsets."""
    tokens, text_offsets = _tokenize(texts)
    tokens = pc.dictionary_encode(tokens)
    decoded = _decode_tokens(tokens.dictionary, model)
    indices = tokens.indices.to_numpy()
    token_offsets = decoded.offsets.to_numpy()
    counts = np.diff(token_offsets)[indices]
    words = pa.DictionaryArray.from_arrays(
        concat_ranges(token_offsets[indices], counts), decoded.values
    )
    return words, lengths_to_offsets(counts)[text_offsets]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace, keeping runs of three or more single characters as one token."""
    token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.string())))
    tokens = pc.ascii_trim(token_lists.flatten(), EDGE_PUNCTUATION)
    offsets = token_lists.offsets.to_numpy()
    is_single = pc.utf8_length(tokens).to_numpy() == 1
    # same_run[i] is true if tokens i - 1 and i are both single characters in the same text.
    same_run = np.zeros(len(tokens) + 1, bool)
    same_run[1:-1] = is_single[1:] & is_single[:-1]
    same_run[offsets] = False
    starts = np.flatnonzero(
        ~(same_run & (np.roll(same_run, 1) | np.roll(same_run, -1)))
    )
    return pc.binary_join(build_list_array(tokens, starts), " "), np.searchsorted(
        starts, offsets
    )


def _decode_tokens(tokens: pa.Array, model: CharacterModel) -> pa.ListArray:
    """Decode each token into its most likely sequence of zero or more words."""
    code_points, offsets = _to_code_points(_normalize_tokens(tokens))
    lattice = _Lattice(code_points, offsets)
    labels = lattice.readings[lattice.first_arcs]

    # Only ambiguous tokens that contain a letter need a search. Tokens with no letter are dropped.
    lengths = np.diff(offsets)
    has_letter, is_ambiguous = (
        np.diff(lengths_to_offsets(flags)[offsets]) > 0
        for flags in (lattice.is_letter, lattice.arcs > 1)
    )
    labels[np.repeat(~has_letter, lengths)] = _NOTHING
    n_segments = np.where(has_letter & is_ambiguous, -(-lengths // _SEGMENT_LENGTH), 0)
    starts = np.repeat(offsets[:-1], n_segments) + _SEGMENT_LENGTH * concat_ranges(
        np.zeros_like(n_segments), n_segments
    )
    ends = np.minimum(starts + _SEGMENT_LENGTH, np.repeat(offsets[1:], n_segments))
    for batch_start in range(0, len(starts), _SEGMENTS_PER_BATCH):
        batch = slice(batch_start, batch_start + _SEGMENTS_PER_BATCH)
        for positions, best_labels in _viterbi(
            lattice, starts[batch], ends[batch], model
        ):
            labels[positions] = best_labels
    return _symbols_to_words(labels, offsets)


class _Lattice:
    """Candidate labels (``readings``) and their costs (``prices``) for each character position.

    Position i has ``arcs[i]`` arcs, starting at index ``first_arcs[i]`` in both arrays.
    """

    def __init__(self, code_points: np.ndarray, offsets: np.ndarray) -> None:
        is_repeat = np.zeros(len(code_points) + 1, bool)
        is_repeat[1:-1] = code_points[1:] == code_points[:-1]
        is_repeat[offsets] = False
        is_elongated = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
        keys = pc.dictionary_encode(
            pa.array(3 * code_points + is_repeat[:-1] + is_elongated[:-1])
        )
        distinct_keys = [
            (chr(key // 3), key % 3) for key in keys.dictionary.to_pylist()
        ]
        arcs = [
            _get_arc_costs(character, repetition)
            for character, repetition in distinct_keys
        ]
        indices = keys.indices.to_numpy()
        arc_offsets = lengths_to_offsets(list(map(len, arcs)))
        self.is_letter = np.array([_is_letter(c) for c, _ in distinct_keys], bool)[
            indices
        ]
        self.first_arcs = arc_offsets[:-1][indices]
        self.arcs = np.diff(arc_offsets)[indices]
        self.readings = np.array(
            [label for arc_costs in arcs for label in arc_costs], np.int64
        )
        self.prices = np.array(
            [cost for arc_costs in arcs for cost in arc_costs.values()]
        )


def _get_arc_costs(character: str, repetition: int) -> dict[int, float]:
    """Return the channel model's cost for each candidate label of a character.

    ``repetition`` is 1 if it repeats the previous character in a run of two, and 2 in a longer run.
    """
    letters = LEET.get(character) or HOMOGLYPHS.get(character, "")
    arcs = dict.fromkeys(map(ord, letters), SUBSTITUTION_COST)
    if _is_letter(character):
        arcs[ord(character)] = 0.0
        if repetition:
            arcs[_NOTHING] = DOUBLING_COST if repetition == 1 else ELONGATION_COST
    elif unicodedata.category(character) == "Cf":
        arcs[_NOTHING] = 0.0
    else:
        arcs[_BOUNDARY] = (
            DIGIT_AS_BOUNDARY_COST if character.isdigit() else SEPARATOR_COST
        )
        if repetition or character == " ":
            arcs[_NOTHING] = ELONGATION_COST if repetition else SPELLING_OUT_COST
        elif not character.isdigit():
            arcs[_NOTHING] = SEPARATOR_COST
    return arcs


def _viterbi(
    lattice: _Lattice, starts: np.ndarray, ends: np.ndarray, model: CharacterModel
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and labels on the lowest-cost path through each lattice segment.

    A path's state is its most recent symbols since a boundary. One path is kept per state.
    """
    segment = np.arange(len(starts))
    state = np.full(len(starts), _BOUNDARY)
    cost = np.zeros(len(starts))
    backpointers = []
    while len(segment):
        position = starts[segment] + len(backpointers)
        finished = np.flatnonzero(position == ends[segment])
        final_cost = (
            cost[finished]
            + _advance_states(
                state[finished], np.full(len(finished), _BOUNDARY), model
            )[1]
        )
        best_paths = finished[_argmin_by_key(final_cost, segment[finished])]

        active = np.flatnonzero(position < ends[segment])
        counts = lattice.arcs[position[active]]
        parent = np.repeat(active, counts)
        arc = concat_ranges(lattice.first_arcs[position[active]], counts)
        state, lm_cost = _advance_states(state[parent], lattice.readings[arc], model)
        segment = segment[parent]
        cost = cost[parent] + lattice.prices[arc] + lm_cost
        beam = np.flatnonzero(cost <= _min_by_group(segment, cost) + _BEAM_THRESHOLD)
        beam = beam[
            _argmin_by_key(cost[beam], segment[beam] << _STATE_BITS | state[beam])
        ]
        segment = segment[beam]
        state = state[beam]
        cost = cost[beam]
        backpointers.append(
            (
                best_paths,
                parent[beam],
                position[parent[beam]],
                lattice.readings[arc[beam]],
            )
        )

    paths = np.empty(0, np.int64)
    for best_paths, parent, position, label in reversed(backpointers):
        yield position[paths], label[paths]
        paths = np.concatenate([parent[paths], best_paths])


def _advance_states(
    states: np.ndarray, labels: np.ndarray, model: CharacterModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's next state and language model cost. A repeated boundary is a no-op."""
    symbols = _to_symbols(labels)
    is_transition = (labels != _NOTHING) & (
        (labels != _BOUNDARY) | (states != _BOUNDARY)
    )
    lm_cost = np.zeros(len(states))
    lm_cost[is_transition] = model.code_lengths(
        states[is_transition], symbols[is_transition]
    )
    next_states = np.where(labels == _BOUNDARY, 0, states) << _SYMBOL_BITS | symbols
    return (
        np.where(is_transition, next_states & (1 << _STATE_BITS) - 1, states),
        lm_cost,
    )


def _argmin_by_key(costs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost for each distinct non-negative key."""
    order = np.argsort(keys, kind="stable")
    costs = costs[order]
    group = np.cumsum(np.diff(keys[order], prepend=-1) != 0) - 1
    min_idx = np.flatnonzero(costs == _min_by_group(group, costs))
    return order[min_idx[np.diff(group[min_idx], prepend=-1) != 0]]


def _min_by_group(groups: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the minimum cost in each element's group. Group ids must be small integers."""
    min_costs = np.full(groups.max(initial=0) + 1, np.inf)
    np.minimum.at(min_costs, groups, costs)
    return min_costs[groups]


def _count_ngrams(token_counts: pa.StructArray) -> pa.Table:
    """Count the longest n-gram ending at each letter and final boundary of alphabetic tokens."""
    words, counts = token_counts.filter(
        pc.utf8_is_alpha(token_counts.field(0))
    ).flatten()
    code_points, offsets = _to_code_points(
        pc.binary_join_element_wise("", words, "", " ")
    )
    symbols = _to_symbols(code_points)
    lengths = np.diff(offsets)
    weights = np.repeat(counts.to_numpy(), lengths)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    grams = np.zeros(len(symbols), np.int64)
    for lag in range(ORDER):
        grams |= (
            np.where(positions >= lag, np.roll(symbols, lag), 0) << _SYMBOL_BITS * lag
        )
    gram_counts = pa.table(
        {"gram": grams[positions > 0], "count": weights[positions > 0]}
    )
    grouped = gram_counts.group_by("gram", use_threads=False)
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map code points below U+0800 to unique symbols and hash the rest into shared buckets."""
    half = 1 << _SYMBOL_BITS - 1
    return np.where(code_points < half, code_points, half + code_points % half).astype(
        np.int64
    )


def _is_letter(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Apply NFKC to compose accents and fold wide, bold or circled letters, then lowercase."""
    lines = str(
        flatten_to_bytes(pc.binary_join_element_wise(tokens, "", "\n"))[0], "utf-8"
    )
    return _split_lines(unicodedata.normalize("NFKC", lines).lower())


def _split_lines(text: str) -> pa.Array:
    return pc.split_pattern(pa.array([text]), "\n").flatten()[:-1]


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    utf32_bytes = str(flatten_to_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_offsets(pc.utf8_length(texts))


def _symbols_to_words(labels: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert each token's decoded labels into a list of words."""
    lines = np.insert(labels.astype("<i4"), offsets[1:], ord("\n"))
    return words_of(_split_lines(str(lines[lines != _NOTHING].data, "utf-32-le")))
