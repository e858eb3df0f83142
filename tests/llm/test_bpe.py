"""Tests that compare BPE encoding and decoding with the ``tokenizers`` library."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pytest
import regex
from tokenizers import Tokenizer

from annals.llm.bpe import WORD_PATTERN, decode, encode, load_vocabulary, round_trip
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe

TEXT_FRAGMENTS = [
    *[" ", " ", "  ", "\n", "\n", "\t", "\r", "\xa0", "　", "\x85", "\x1c", "\0"],
    *[
        "a",
        "the",
        "aaaa",
        "é",
        "Ω",
        "日本",
        "😀",
        "'",
        "s",
        "'ll",
        "1",
        "23",
        ".",
        "====",
    ],
    *["<|endoftext|>", "<|", "|>"],
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_file):
    return load_vocabulary(tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def test_encoding_matches_library_and_round_trips(spark, vocabulary, library):
    random = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(random.choices(TEXT_FRAGMENTS, k=n % 12)) for n in range(5000)),
    ]
    texts += [
        "".join(random.choices("etaoinshr", k=20_000)),
        "x" * 300_000,
        prose(random, 90_000),
    ]
    assert_rows_equal(
        round_trip(make_documents(spark, texts), vocabulary).drop("text"),
        [
            (n, library.encode(text or "").ids, text or "")
            for n, text in enumerate(texts)
        ],
    )


def test_character_classes_match_library_pre_tokenizer(library):
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
    assert [match.span() for match in regex.finditer(WORD_PATTERN, text)] == expected


def test_encoding_matches_library_for_recent_unicode_characters(
    spark, vocabulary, library
):
    # The first two were added in Unicode 16.0 and the rest in later versions.
    recent_chars = "\u1c89\U00010d40\u088f\U00011de0\U000323b0"
    texts = [
        f"it{character}'s 1{character}'ll {character}" for character in recent_chars
    ]
    assert_rows_equal(
        encode(make_documents(spark, texts), vocabulary).drop("text"),
        [(n, library.encode(text).ids) for n, text in enumerate(texts)],
    )


def test_encoding_preserves_duplicate_rows_and_other_columns(spark, vocabulary):
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOC_SCHEMA, [(None, "Hello world")] * 2), "ids decoded"
    )
    assert_rows_equal(
        decode(encode(docs_df, vocabulary), vocabulary),
        [(None, "Hello world", [15496, 995], "Hello world", "clash", "clash")] * 2,
    )
    assert round_trip(docs_df.limit(0), vocabulary).collect() == []


def test_decoding_matches_library_for_arbitrary_ids(spark, vocabulary, library):
    random = Random(2)
    sequences = [
        random.choices(range(50_257 if n % 2 else 300), k=n % 9) for n in range(500)
    ]
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in sequences
    ]
    expected += [(None, ""), ([None, -1, 64, 10**6], "a")]
    encoded_df = create_dataframe(
        spark, "ids array<int>", [(ids,) for ids, _ in expected]
    )
    assert_rows_equal(decode(encoded_df, vocabulary), expected)


def test_rejects_unsupported_tokenizer_config(tokenizer_file, tmp_path):
    config = json.loads(Path(tokenizer_file).read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        load_vocabulary(tmp_path / "other.json")
