"""Detect overlap between training texts and benchmark items using winnowing.

Both sides hash their word k-grams and keep the minimum hash of every sliding window. Identical runs
of words that fill a window select the same k-gram, so a join on these fingerprints finds every such
run (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Each match is then extended word by word in
both directions, which also eliminates false positives from hash collisions.

A fixed-size bit filter of the benchmark's fingerprints prunes non-matching fingerprints map-side.
The rest are joined with only a few words of context, so full texts are never shuffled and the
benchmark can be any size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sort_array,
    struct,
    zip_with,
)

from annals.llm.batches import (
    read_uint64_windows,
    flatten_to_bytes,
    build_list_array,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
    build_struct_array,
    build_string_array,
)
from annals.llm.rows import filter_by_document_keys, select_keyed_texts
from annals.runtime.scratch import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FILTER_BITS = 2**27
_SLICE_BYTES = 2**20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MARKED = """
    n_words bigint,
    marks array<struct<fingerprint bigint, position bigint, before array<string>,
                       onward array<string>>>"""


@dataclass(frozen=True)
class _WinnowingScheme:
    """Winnowing parameters to detect shared runs of ``span`` words and verify up to ``longest``."""

    span: int
    longest: int

    @staticmethod
    def for_run(words: int, window: int) -> _WinnowingScheme:
        """Return the scheme for a run length, bucketed by power of two below ``window``."""
        span = window if words == window else 2 ** (words.bit_length() - 1)
        return _WinnowingScheme(
            span, span if words == window else min(2 * span, window) - 1
        )

    @property
    def gram(self) -> int:
        return self.span // 2 + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Measure how much of each document's ``text`` occurs in the ``text`` of benchmark items.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Matching is
    case-insensitive for A-Z. Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by matching
    windows), the sorted ``item_ids`` of those windows, the ``runs`` of matched words (0-based
    ``start`` and exclusive ``end``; they may overlap), and ``contaminated``, which is true if the
    fraction of matched words is at least ``1 / threshold_denominator``.

    Null and empty texts have no words on either side. Duplicate items count once. An item with a
    null id still matches but is omitted from ``item_ids``. Duplicate rows and null ids in ``docs``
    are processed like any other row. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    item_fingerprints, schemes = _fingerprint_benchmark(benchmark, window)
    bit_filter = _build_bit_filter(item_fingerprints)
    fingerprinted = map_text_batches(
        lambda texts: _fingerprint_texts(texts, schemes, bit_filter),
        "text",
        _MARKED,
        _SLICE_BYTES,
    )
    # doc_id may be null or duplicated, so use a surrogate key, which is stable once materialized.
    row_id = monotonically_increasing_id().alias("row")
    fingerprinted = docs.select("doc_id", row_id, fingerprinted.alias("m")).select(
        "doc_id", "row", "m.*"
    )
    fingerprinted = materialize(fingerprinted, "text-fingerprints")

    matches = (
        _extend_matches(fingerprinted.select("row", inline("marks")), item_fingerprints)
        .groupBy("row")
        .agg(collect_set("item_id").alias("item_ids"), collect_set("run").alias("runs"))
    )
    report = fingerprinted.drop("marks").join(matches, "row", "left")
    report = report.withColumns(
        {name: sort_array(coalesce(name, array())) for name in ("item_ids", "runs")}
    )
    report = report.select(
        "doc_id",
        "n_words",
        _count_covered_positions("runs").alias("n_hit"),
        "item_ids",
        "runs",
    )
    is_contaminated = (col("n_hit") > 0) & (
        threshold_denominator * col("n_hit") >= col("n_words")
    )
    return report.withColumn("contaminated", is_contaminated)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_denominator: int = 20,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    report = find_contamination(
        select_keyed_texts(docs), benchmark, window, threshold_denominator
    )
    return filter_by_document_keys(docs, report.filter("contaminated"), "left_anti")


def _fingerprint_benchmark(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, list[_WinnowingScheme]]:
    """Return item fingerprints with their minimum run length (``needed``), and the schemes used."""
    min_run_length = least(regexp_count("text", lit(WORD)), lit(window)).alias("needed")
    items = benchmark.filter(col("text").rlike(WORD)).select(
        "item_id", "text", min_run_length
    )
    lengths = [row.needed for row in items.select("needed").distinct().collect()]
    schemes = sorted(
        {_WinnowingScheme.for_run(words, window) for words in lengths},
        key=lambda s: s.span,
    )
    fingerprinted = map_text_batches(
        lambda texts: _fingerprint_texts(texts, schemes), "text", _MARKED, _SLICE_BYTES
    )
    fingerprints = items.withColumn("m", fingerprinted).select(
        "item_id", "needed", inline("m.marks")
    )
    return (
        materialize(fingerprints.drop("position").distinct(), "item-fingerprints"),
        schemes,
    )


def _build_bit_filter(marks: DataFrame) -> np.ndarray:
    """Build a bitset of ``FILTER_BITS`` bits, indexed by the low bits of each fingerprint."""
    bit = col("fingerprint").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")
    blocks = marks.select(bit).groupBy(expr("bit DIV 64 AS cell"))
    blocks = blocks.agg(expr("bit_or(shiftleft(1L, bit % 64)) AS bits")).toArrow()
    bit_filter = np.zeros(FILTER_BITS // 64, np.int64)
    bit_filter[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
    return bit_filter


def _extend_matches(
    text_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Extend each fingerprint match into a ``run``, keeping those long enough to hold a window."""

    def count_matching_words(side: str) -> Column:
        is_equal = zip_with(
            f"text.{side}", f"item.{side}", lambda a, b: a.eqNullSafe(b)
        )
        return array_position(array_append(is_equal, False), False) - 1

    run = struct(
        (col("position") - count_matching_words("before")).alias("start"),
        (col("position") + count_matching_words("onward")).alias("end"),
    )
    candidates = text_fingerprints.alias("text").join(
        item_fingerprints.alias("item"), "fingerprint"
    )
    runs = candidates.select("row", "item_id", "needed", run.alias("run"))
    return runs.filter("run.end - run.start >= needed")


def _count_covered_positions(sorted_runs: str) -> Column:
    """Count the positions in the union of the runs."""

    def add_run(acc: Column, run: Column) -> Column:
        end = greatest(acc["end"], run["end"])
        count = acc["count"] + end - greatest(acc["end"], run["start"])
        return struct(count.alias("count"), end.alias("end"))

    return aggregate(sorted_runs, expr("struct(0L AS count, 0L AS end)"), add_run)[
        "count"
    ]


def _fingerprint_texts(
    texts: pa.Array,
    schemes: list[_WinnowingScheme],
    bit_filter: np.ndarray | None = None,
) -> pa.StructArray:
    """Return each text's word count and fingerprints, with the context words around each one.

    With a filter, apply every scheme and keep the fingerprints that pass it. Without one, treat the
    texts as benchmark items and winnow each with the widest scheme that fits its length.
    """
    words, offsets = _split_words(texts)
    word_counts = np.diff(offsets)
    hashes = _hash_words(words)
    results = [(np.empty(0, np.int64),) * 4]
    for scheme, next_scheme in zip(schemes, [*schemes[1:], None]):
        window_counts = np.maximum(word_counts - scheme.span + 1, 0)
        if bit_filter is None and next_scheme:
            window_counts[word_counts >= next_scheme.span] = 0
        pos, fingerprints = _winnow(
            hashes, concat_ranges(offsets[:-1], window_counts), scheme
        )
        if bit_filter is not None:
            in_filter = (
                bit_filter[(fingerprints >> 6) & (len(bit_filter) - 1)]
                >> (fingerprints & 63)
                & 1
                == 1
            )
            pos = pos[in_filter]
            fingerprints = fingerprints[in_filter]
        results.append(
            (
                pos,
                fingerprints,
                pos - (scheme.longest - scheme.gram),
                pos + scheme.longest,
            )
        )

    columns = list(map(np.concatenate, zip(*results)))
    order = np.argsort(columns[0], kind="stable")
    pos, fingerprints, starts, ends = (column[order] for column in columns)
    text_idx = np.searchsorted(offsets, pos, "right") - 1
    n_left = pos - np.maximum(starts, offsets[text_idx])
    n_right = np.minimum(ends, offsets[text_idx + 1]) - pos
    records = build_struct_array(
        fingerprint=fingerprints,
        position=pos - offsets[text_idx],
        before=build_list_array(
            words.take(-concat_ranges(1 - pos, n_left)), lengths_to_offsets(n_left)
        ),
        onward=build_list_array(
            words.take(concat_ranges(pos, n_right)), lengths_to_offsets(n_right)
        ),
    )
    return build_struct_array(
        n_words=word_counts,
        marks=build_list_array(records, np.searchsorted(pos, offsets)),
    )


def _winnow(
    word_hashes: np.ndarray, window_starts: np.ndarray, scheme: _WinnowingScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the windows' minimum-hash k-grams, leftmost on ties."""
    if not len(window_starts):
        return window_starts, window_starts
    gram_count = len(word_hashes) - scheme.gram + 1
    gram_hashes = np.full(gram_count, scheme.span, np.uint64)
    for offset in range(scheme.gram):
        gram_hashes += word_hashes[offset : offset + gram_count]
        gram_hashes *= _ODD_MULTIPLIER
    gram_hashes = _mix_bits(gram_hashes).view(np.int64)

    windows = np.lib.stride_tricks.sliding_window_view(
        gram_hashes, scheme.span - scheme.gram + 1
    )
    positions = window_starts + windows.argmin(axis=1)[window_starts]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, gram_hashes[positions]


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words, with A-Z lowercased, and each text's offsets into them."""
    data, offsets = flatten_to_bytes(texts)
    translation_table = bytes(
        b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)
    ).lower()
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    in_word = data != 0
    # same_word[i] is true if bytes i - 1 and i belong to the same word.
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[offsets] = False
    starts = np.flatnonzero(in_word & ~same_word[:-1])
    ends = np.flatnonzero(in_word & ~same_word[1:])
    words = build_string_array(data[in_word], lengths_to_offsets(ends - starts + 1))
    return words, np.searchsorted(starts, offsets)


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes."""
    data, offsets = flatten_to_bytes(words)
    lengths = np.diff(offsets)
    byte_windows = read_uint64_windows(data)
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    hashes = _mix_bits(
        (byte_windows[offsets[:-1]] << excess_bits) + lengths.astype(np.uint64)
    )
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] = _mix_bits(
        hashes[long_idx] + byte_windows[offsets[long_idx + 1] - 8]
    )
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 32)) * _ODD_MULTIPLIER
    return values ^ (values >> 29)
