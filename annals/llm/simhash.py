"""Near-duplicate detection using SimHash and an exact tiled comparison of the fingerprints.

Distinct fingerprints are partitioned into tiles, each with a single popcount. The popcounts of two
fingerprints within the Hamming radius differ by at most that radius, so all other tile pairs are
pruned. The remaining pairs are compared exhaustively with XOR and popcount. Each tile pair emits
only a spanning forest of its edges, so a dense cluster never expands into all of its pairs.
Exact duplicates share a fingerprint and are collapsed before the comparison.

Tiling alone is quadratic in the number of fingerprints, so large inputs are split into *buckets*
(the ``lane`` column) that are tiled independently. Two matching fingerprints agree on at least one
of radius + 1 disjoint bit bands, so bucketing each fingerprint by every band value loses no edges.
Bands widen as the input grows. Up to ``BUCKET_SIZE`` they have zero width, giving a single bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from annals.llm.batches import map_text_batches
from annals.llm.rows import filter_by_document_keys, select_keyed_texts
from annals.operators.graph import find_connected_components
from annals.operators.joins import prepare_lookup_table
from annals.operators.skew import skew_aware_left_join
from annals.runtime.scratch import materialize, materialize_with_count
from annals.runtime.sizes import get_parallelism

BITS = 64
HASH_SEED = 42
TILE_SIZE = 8192
BUCKET_SIZE = 2**20
# Number of comparisons or shingles processed per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**16


def compute_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of a text's XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Repeated shingles count each time. A
    text shorter than ``shingle_words`` forms one shingle; null or a text with no words gives 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_simhash_text(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_text_batches(hash_batch, text, "bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, **tiling_options: int
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected, and each connected component is
    identified by its smallest id. Texts without words share fingerprint 0 and thus a component.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the component is
    null. Extra columns are ignored. ``tiling_options`` are passed to ``assign_components``.
    """
    fingerprints = docs.select(
        "doc_id", compute_simhash("text", shingle_words).alias("fingerprint")
    )
    return assign_components(
        materialize(fingerprints, "fingerprints"), radius, **tiling_options
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Documents are identified by id and text. Rows that share both are deduplicated to one.
    """
    components = find_near_duplicates(select_keyed_texts(docs), shingle_words, radius)
    dedup_flags = components.groupBy("doc_id").agg(
        expr("bool_and(doc_id = component_id) AS stays"),
        expr("count(*) > 1 AS repeats"),
    )
    duplicate_keys = materialize(
        dedup_flags.filter("repeats OR NOT stays"), "duplicates"
    )
    exact_duplicates = filter_by_document_keys(
        docs, duplicate_keys.filter("stays"), "left_semi"
    )
    deduplicated = exact_duplicates.dropDuplicates(["doc_id", "text"])
    return filter_by_document_keys(docs, duplicate_keys, "left_anti").union(
        deduplicated
    )


def assign_components(
    signed: DataFrame,
    radius: int = 3,
    tile_size: int = TILE_SIZE,
    lane_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    ``tile_size`` and ``lane_size`` (the bucket size) affect partitioning, not the result. Groups of
    exact or near duplicates too large for one task get their id without shuffling their rows.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"radius must be between 0 and {BITS - 1}")
    min_ids = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    min_ids, num_fingerprints = materialize_with_count(min_ids, "distinct-fingerprints")
    tiles = _build_tiles(
        min_ids, _build_bucket_masks(num_fingerprints / lane_size, radius), tile_size
    )
    labels = find_connected_components(_find_edges(tiles, radius), "a", "b").toDF(
        "fingerprint", "label"
    )

    label = coalesce("label", "fingerprint")
    labelled = min_ids.join(labels, "fingerprint", "left").withColumn("label", label)
    labelled = materialize(labelled, "labels")
    component_ids = labelled.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = skew_aware_left_join(
        labelled, materialize(component_ids, "component-names"), "label"
    )
    return skew_aware_left_join(signed, assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def _build_bucket_masks(target_buckets: float, radius: int) -> list[int]:
    """Build radius + 1 band masks, each four bits wider per 16x increase in ``target_buckets``."""
    stride = BITS // (radius + 1)
    width = min(4 * math.ceil(math.log(max(target_buckets, 1), 16)), stride)
    masks = [((1 << width) - 1) << (stride * band) for band in range(radius + 1)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    fingerprints: DataFrame, bucket_masks: list[int], tile_size: int
) -> DataFrame:
    """Split distinct fingerprints by bucket and popcount into tiles of about ``tile_size`` or fewer."""
    buckets = array_distinct(
        array(*[col("fingerprint").bitwiseAND(m) for m in bucket_masks])
    )
    popcount = bit_count("fingerprint").alias("population")
    bucketed = fingerprints.select(
        "fingerprint", explode(buckets).alias("lane"), popcount
    )
    num_tiles = ceil(count("*") / tile_size).alias("slots")
    tile_counts = bucketed.groupBy("lane", "population").agg(num_tiles)
    tiles = (
        bucketed.join(
            prepare_lookup_table(tile_counts, "tile-counts"), ["lane", "population"]
        )
        .groupBy(
            "lane", "population", pmod(xxhash64("fingerprint"), "slots").alias("slot")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    return materialize(tiles, "tiles")


def _find_candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return keys (``one``, ``other``) of same-bucket tiles with popcounts within ``radius``."""
    tile_key = struct("lane", "population", "slot")
    popcount_range = sequence("population", col("population") + radius)
    left = tiles.select(
        tile_key.alias("one"), "lane", explode(popcount_range).alias("reached")
    )
    right = tiles.select(
        tile_key.alias("other"), "lane", col("population").alias("reached")
    )
    return (
        left.join(right, ["lane", "reached"])
        .filter("one <= other")
        .select("one", "other")
    )


def _find_edges(tiles: DataFrame, radius: int) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all fingerprint pairs within ``radius``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                endpoints = _find_spanning_edges(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                yield pa.record_batch(list(endpoints), names=["a", "b"])

    keyed_tiles = tiles.select(struct("lane", "population", "slot"), "members")
    # Repartition explicitly: key pairs are costly to process but too small for Spark to spread out.
    pairs = (
        _find_candidate_tile_pairs(tiles, radius)
        .repartition(get_parallelism(tiles.sparkSession), "one", "other")
        .join(keyed_tiles.toDF("one", "ones"), "one")
        .join(keyed_tiles.toDF("other", "others"), "other")
    )
    return pairs.select("ones", "others").mapInArrow(
        compare_tiles, "a bigint, b bigint"
    )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles exhaustively and return edges from matched fingerprints to their roots."""
    members = np.concatenate([left, right])
    roots = np.arange(len(members))
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    step = max(1, _CHUNK_SIZE // len(right))
    for start in range(0, len(left), step):
        distances = np.bitwise_count(left[start : start + step, None] ^ right)
        matches = np.flatnonzero(distances <= radius)
        rows, columns = np.divmod(matches[distances.ravel()[matches] > 0], len(right))
        _union_groups(roots, start + rows, len(left) + columns)
    is_non_root = members != members[roots]
    return members[is_non_root], members[roots[is_non_root]]


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's groups in place, so ``roots`` maps members to their group's lowest index."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _simhash_text(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(hashes[start : start + _CHUNK_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
