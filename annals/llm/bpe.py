"""Byte-level byte-pair encoding (BPE) and decoding.

The distinct words in a batch of texts are flattened into one symbol array. Each iteration finds
the lowest-ranked pair in every word, by binary search over the sorted pair keys, and applies the
merges in one vectorized step. Texts are neither shuffled nor truncated.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from annals.llm.batches import (
    flatten_to_bytes,
    build_list_array,
    lookup_sorted,
    lengths_to_offsets,
    map_text_batches,
    build_struct_array,
    build_string_array,
)
from annals.llm.rows import with_struct_fields

# Code points of letters and digits added after Unicode 16.0. The ``tokenizers`` library uses that
# version and treats them as non-alphanumeric, whereas ``regex`` matches them as letters and digits.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_AFTER_UNICODE_16_CHARS = regex.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), _AFTER_UNICODE_16
)
_LETTER = rf"[\p{{L}}--[{_AFTER_UNICODE_16_CHARS}]]"
_DIGIT = rf"[\p{{N}}--[{_AFTER_UNICODE_16_CHARS}]]"
# Pre-tokenization pattern of byte-level tokenizers. Merges never cross the resulting words.
WORD_PATTERN = (
    r"(?V1)'s|'t|'re|'ve|'m|'ll|'d"
    rf"| ?{_LETTER}+| ?{_DIGIT}+| ?[^\s{_LETTER}{_DIGIT}]+|\s+(?!\S)|\s+"
)
_SINGLE_WORD_PATTERN = r"\A ?\p{L}+\z"
# UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3])
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Its size is bounded by its file, so it is sent to every task.

    ``pair_keys`` are the sorted mergeable pairs and ``pair_ranks`` their ranks. ``merged_ids`` is
    indexed by rank, ``byte_ids`` by byte and ``token_bytes`` by id.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: pa.BinaryArray
    special_ids: dict[str, int]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or ``_NO_MERGE`` if it has no merge rule."""
        return lookup_sorted(
            self.pair_keys, self.pair_ranks, _pack_pair_keys(left, right), _NO_MERGE
        )


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = config["model"]["vocab"]
    merges = [
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    ]
    merge_rules = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
    left, right, merged = np.array(merge_rules, np.int32).reshape(-1, 3).T
    keys = _pack_pair_keys(left, right)
    ranks = np.argsort(keys).astype(np.int32)

    byte_chars = _bytes_to_unicode()
    char_to_byte = {char: byte for byte, char in enumerate(byte_chars)}
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        ids[token]: bytes(map(char_to_byte.get, token))
        for token in ids.keys() - special_ids
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return Vocabulary(
        byte_ids=np.array([ids[char] for char in byte_chars], np.int32),
        pair_keys=keys[ranks],
        pair_ranks=ranks,
        merged_ids=merged.copy(),
        token_bytes=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        ),
        special_ids=special_ids,
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, replacing any existing one.

    Null and empty texts produce no tokens. Special tokens are never inserted, but those that appear
    literally in a text map to their own ids. Rows are encoded independently, including duplicates.
    """
    ids = map_text_batches(
        lambda texts: _encode(texts, vocabulary), "text", "array<int>"
    )
    return docs.withColumn("ids", ids)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each list of ``ids`` into a ``decoded`` text column, replacing any existing one.

    Special tokens are included in the output. Null lists, null ids and unknown ids decode to the
    empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (_decode(ids, vocabulary) for ids in batches)

    return encoded.withColumn("decoded", arrow_udf(decode_batches, "string")("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single Python UDF instead of two."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = _encode(texts, vocabulary)
        return build_struct_array(ids=ids, decoded=_decode(ids, vocabulary))

    return with_struct_fields(
        docs,
        map_text_batches(encode_and_decode, "text", "ids array<int>, decoded string"),
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    data, offsets = flatten_to_bytes(texts)
    split_points = _find_safe_split_points(data, offsets, vocabulary)
    chunks = pc.dictionary_encode(build_string_array(data, split_points))
    ids = _encode_distinct(chunks.dictionary, vocabulary).take(chunks.indices)
    return build_list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)]
    )


def _find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Find byte offsets where ``WORD_PATTERN`` always splits, without running the regex.

    These are the start of a text, the last character of a whitespace run, and the end of a run of
    ASCII letters. The resulting chunks deduplicate well, and most are already a single word.
    """
    # A split must not fall inside a special token or shorten the whitespace before one.
    special_bytes = list("".join(vocabulary.special_ids).encode())
    is_letter = np.array([byte < 0x80 and chr(byte).isalpha() for byte in range(256)])
    ends_letters = ~is_letter & (np.arange(256) < 0x80)
    ends_space = np.ones(256, bool)
    ends_letters[special_bytes] = False
    ends_space[
        [*_WHITESPACE_LEAD_BYTES, *(t.encode()[0] for t in vocabulary.special_ids)]
    ] = False

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_letter[data[:-1]] & ends_letters[data[1:]]
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    spaces = spaces[ends_space[data[spaces + 1]] & ~np.isin(spaces + 1, offsets)]
    is_split[spaces] = is_split[offsets] = True
    return np.flatnonzero(is_split)


def _encode_distinct(chunks: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    words, words_per_chunk = _pretokenize(chunks, vocabulary)
    data, offsets = flatten_to_bytes(words)
    symbols = vocabulary.byte_ids[data]
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))

    # Collapse each special token to one symbol so that no merges apply inside it.
    keep_mask = np.ones(len(symbols), bool)
    for token, token_id in vocabulary.special_ids.items():
        is_special = pc.equal(words, token).to_numpy(zero_copy_only=False)
        starts = offsets[:-1][is_special]
        keep_mask[is_special[word_ids]] = False
        symbols[starts], keep_mask[starts] = token_id, True

    ids, word_ids = _apply_merges(symbols[keep_mask], word_ids[keep_mask], vocabulary)
    return build_list_array(
        ids, np.searchsorted(word_ids, lengths_to_offsets(words_per_chunk))
    )


def _pretokenize(
    chunks: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words and the word count per chunk. A special token is one word."""
    needs_split = ~pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    counts = np.ones(len(chunks), np.int64)
    parts, counts[needs_split] = _split_by_pattern(
        chunks.filter(needs_split), vocabulary
    )
    lengths = np.repeat(pc.binary_length(chunks).to_numpy(), counts)
    lengths[np.repeat(needs_split, counts)] = pc.binary_length(parts)
    return (
        build_string_array(flatten_to_bytes(chunks)[0], lengths_to_offsets(lengths)),
        counts,
    )


def _split_by_pattern(
    chunks: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, list[int]]:
    find_words = regex.compile(WORD_PATTERN).findall
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = regex.compile(f"({'|'.join(map(regex.escape, special_tokens))})")
    has_special = np.zeros(len(chunks), bool)
    for token in special_tokens:
        has_special |= pc.match_substring(chunks, token).to_numpy(zero_copy_only=False)

    words, counts = [], []
    for chunk, chunk_has_special in zip(
        chunks.to_numpy(zero_copy_only=False), has_special.tolist()
    ):
        chunk_start = len(words)
        if chunk_has_special:
            for index, part in enumerate(special_pattern.split(chunk)):
                words += [part] if index % 2 else find_words(part)
        else:
            words += find_words(chunk)
        counts.append(len(words) - chunk_start)
    return pa.array(words, pa.string()), counts


def _apply_merges(
    symbols: np.ndarray, word_ids: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges until none remain. Return the symbols and their word ids, in word order."""
    ranks = np.full(len(symbols), _NO_MERGE, np.int32)
    stale = np.arange(len(symbols))
    finished = [(symbols[:0], word_ids[:0])]
    while len(symbols):
        # ranks[i] is the rank of the pair (i, i + 1). Only pairs next to a merge need recomputing.
        ranks[stale] = _NO_MERGE
        stale = stale[(stale >= 0) & (stale < len(symbols) - 1)]
        stale = stale[word_ids[stale] == word_ids[stale + 1]]
        ranks[stale] = vocabulary.ranks(symbols[stale], symbols[stale + 1])

        starts = np.flatnonzero(np.concatenate([[True], word_ids[1:] != word_ids[:-1]]))
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
        )
        is_active = min_ranks != _NO_MERGE
        finished_idx = np.flatnonzero(~is_active)
        finished.append((symbols[finished_idx], word_ids[finished_idx]))

        pair_idx = _drop_overlapping_merges(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        symbols[pair_idx] = vocabulary.merged_ids[ranks[pair_idx]]
        ranks[pair_idx], is_active[pair_idx + 1] = -1, False
        active_idx = np.flatnonzero(is_active)
        symbols = symbols[active_idx]
        word_ids = word_ids[active_idx]
        ranks = ranks[active_idx]
        merged_idx = np.flatnonzero(ranks == -1)
        stale = np.concatenate([merged_idx - 1, merged_idx])

    symbols, word_ids = map(np.concatenate, zip(*finished))
    order = np.argsort(word_ids, kind="stable")
    return symbols[order], word_ids[order]


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so "aaa" merges only its first pair."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) % 2 == 0]


def _decode(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten()
    is_known = pc.and_(
        pc.greater_equal(ids, 0), pc.less(ids, len(vocabulary.token_bytes))
    )
    tokens = vocabulary.token_bytes.take(pc.if_else(is_known, ids, None)).fill_null(b"")
    data, offsets = flatten_to_bytes(tokens)
    bounds = offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0))].tolist()
    texts = [
        str(data[start:end], "utf-8", "replace")
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.array(texts, pa.string())


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    invisible_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    ]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(model.get, model_options)
    for token in config["added_tokens"]:
        unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
        unsupported += [
            token["content"].isalpha(),
            regex.search(r"\s", token["content"]),
        ]
    settings = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    return settings == ("BPE", "ByteLevel", True) and not any(unsupported)
