"""Simple, unoptimized reference implementations used to verify the corpus operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import xxhash

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def to_lower_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def find_nearest_neighbours(
    vectors: Mapping[int, list[float]], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return the exact top-k neighbours as (query id, rank, vector id, inner product) rows."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [
            i for i in np.argsort(-scores, kind="stable")[: k + 1] if ids[i] != query_id
        ][:k]
        rows += [
            (query_id, n + 1, int(ids[i]), float(scores[i]))
            for n, i in enumerate(top_k)
        ]
    return rows


def build_ppm_trie(texts: Iterable[str | None], order: int) -> dict[bytes, Counter]:
    trie = defaultdict(Counter)
    for text in texts:
        padded = b"\xff" * order + to_lower_bytes(text) + b"\xff"
        for pos in range(order, len(padded)):
            for length in range(order + 1):
                trie[padded[pos - length : pos]][padded[pos]] += 1
    return trie


def ppm_probability(
    trie: Mapping[bytes, Counter], context: bytes, symbol: int
) -> float:
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {
            s: n for s, n in trie.get(context[start:], {}).items() if s not in excluded
        }
        if symbol in counts:
            return probability * (counts[symbol] - 0.5) / sum(counts.values())
        if counts:
            probability *= len(counts) / 2 / sum(counts.values())
        excluded |= counts.keys()
    return probability / (256 - len(excluded))


def ppm_log10(trie: Mapping[bytes, Counter], text: str | None, order: int) -> float:
    padded = b"\xff" * order + to_lower_bytes(text) + b"\xff"
    return math.fsum(
        math.log10(ppm_probability(trie, padded[pos - order : pos], padded[pos]))
        for pos in range(order, len(padded))
    )


def simhash(text: str | None, width: int = 3) -> int:
    words = to_lower_bytes(text).split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_components(fingerprints: Mapping[int, int], radius: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    ids = np.array(sorted(fingerprints))
    bits = np.array([fingerprints[i] % 2**64 for i in ids], np.uint64)
    roots = {}
    for root in range(len(ids)):
        stack = [] if root in roots else [root]
        while stack:
            neighbours = np.flatnonzero(
                np.bitwise_count(bits ^ bits[stack.pop()]) <= radius
            )
            unvisited = [row for row in neighbours.tolist() if row not in roots]
            roots |= dict.fromkeys(unvisited, root)
            stack += unvisited
    return {int(ids[row]): int(ids[root]) for row, root in roots.items()}


def find_pii_spans(text: str | None) -> list[tuple[int, int, str]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in reversed(value) if c.isdigit()]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * d, 10)) for d in digits[1::2]
            )
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (*match.span(), kind)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def find_overlaps(
    docs: Iterable[tuple], items: Iterable[tuple], window: int = 13
) -> list[tuple]:
    """Return (id, word count, matched word count, item ids, contaminated flag) per document."""

    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", to_lower_bytes(text))
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ngram_index[words[start : start + window]].add(item_id)
    lengths, rows = set(map(len, ngram_index)), []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids),
                20 * len(hit_positions) >= len(words) > 0,
            )
        )
    return rows
