"""Approximate maximum inner product search using a permutation index.

Each vector is represented by a ranked list of its nearest pivots. Each pivot has a posting list of
nearby vectors, along with the pivot's rank for each. A query scans the posting lists of its own
nearest pivots to compute its Spearman footrule distance to every vector. Candidates are then
visited in that order and reranked by exact inner product (Amato and Savino, "Approximate
similarity search in metric spaces using inverted files", 2008).

The index is sharded by vector rather than by pivot, so hot pivots or duplicate vectors cannot
cause task skew. Pivot rankings capture only direction, so each shard holds vectors of similar norm.

Vectors are dropped if they are null, empty or zero, contain a null or non-finite component, or
have a null id. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest
vector in array order. Other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    hypot,
    lit,
    log2,
    map_from_arrays,
    pmod,
    rint,
    row_number,
    sequence,
    xxhash64,
)

from annals.llm.batches import build_list_array, lengths_to_offsets, concat_ranges
from annals.runtime.scratch import materialize, materialize_with_count

# Norms within a band differ by less than 20%.
_BANDS_PER_DOUBLING = 4
# At or above this cosine similarity to an existing pivot, a new pivot would be redundant.
_SAME_DIRECTION_THRESHOLD = 0.99
# A posting takes three bytes (int16 row, int8 rank). Shards are hash-partitioned and vary in size,
# so the row index needs headroom.
MAX_PREFIX, MAX_SHARD_SIZE = 2**7, 2**14
_SHARD_SCHEMA = """
    shard bigint, vec_ids array<bigint>, vectors {vector_type},
    file_bounds array<bigint>, posted_rows array<smallint>, posted_places array<tinyint>"""


@dataclass(frozen=True)
class PermutationIndex:
    """Unit-norm ``pivots`` and one materialized row of vectors and posting lists per shard."""

    pivots: np.ndarray
    prefix: int
    shards: DataFrame
    shard_count: int


def build_index(
    vectors: DataFrame,
    max_pivots: int = 2048,
    prefix: int = 128,
    sample_size: int = 8192,
    shard_size: int = 8192,
) -> PermutationIndex:
    """Index each ``embedding``, keyed by ``vec_id``, using its ``prefix`` nearest pivots.

    Up to ``max_pivots`` pivots are chosen by farthest-point sampling from at most ``sample_size``
    vectors. Single-precision vectors are stored as is and upcast only for scoring.
    """
    if not (1 <= prefix <= MAX_PREFIX and 1 <= shard_size <= MAX_SHARD_SIZE):
        raise ValueError(
            f"prefix must be 1 to {MAX_PREFIX}, and shard_size 1 to {MAX_SHARD_SIZE}"
        )
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    banded = _clean_vectors(vectors).withColumn(
        "band", rint(_BANDS_PER_DOUBLING * log2(norm))
    )
    banded = materialize(banded, "vectors")
    # Safe to collect: the range of a double allows only a few thousand bands.
    band_stats = sorted(
        banded.groupBy("band").agg(F.count("*"), F.max(F.size("embedding"))).collect()
    )
    dimensions = max((size for _, _, size in band_stats), default=1)
    shard, shard_count = _assign_shards(
        {band: math.ceil(count / shard_size) for band, count, _ in band_stats}
    )

    sample = banded.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    pivots = _sample_farthest_points(
        _normalize_rows(_to_matrix(sample["embedding"], dimensions)), max_pivots
    )
    prefix = min(prefix, math.ceil(len(pivots) / 2))

    def build_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        matrix = _to_matrix(group["embedding"], dimensions)
        pivot_ids = _find_nearest_pivots(matrix, pivots, prefix).ravel()
        rows, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), prefix)
        arrays = {
            "vec_ids": group["vec_id"].to_numpy(),
            "vectors": pa.array(matrix.ravel(), group["embedding"].type.value_type),
            "file_bounds": lengths_to_offsets(
                np.bincount(pivot_ids, minlength=len(pivots))
            ),
            "posted_rows": pa.array(rows, pa.int16()),
            "posted_places": pa.array(ranks, pa.int8()),
        }
        list_columns = {
            name: build_list_array(a, np.array([0, len(a)]))
            for name, a in arrays.items()
        }
        return pa.table({"shard": group["shard"][:1], **list_columns})

    schema = _SHARD_SCHEMA.format(vector_type=_get_vector_type(banded))
    shards = (
        banded.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(build_shard, schema)
    )
    return PermutationIndex(pivots, prefix, materialize(shards, "index"), shard_count)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    patience: int = 256,
    block_size: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` also has ``vec_id`` and ``embedding`` columns, and a query never matches its own id.
    The score is the double-precision inner product, with ties going to the smaller id. Within each
    shard, reranking stops once ``patience`` consecutive candidates leave the top ``k`` unchanged or
    no candidates remain. Queries are processed in blocks of about ``block_size``, and the shards
    are replicated for each block.
    """
    if k < 1 or patience < 1:
        raise ValueError("k and patience must be positive")
    pivots, prefix = index.pivots, index.prefix

    def search_shard(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(shard_table) and len(query_block):
            shard = _Shard(shard_table, pivots.shape[1])
            matrix = _to_matrix(query_block["embedding"], pivots.shape[1])
            rankings = _find_nearest_pivots(matrix, pivots, prefix)
            for query_id, vector, pivot_ids in zip(
                query_block["vec_id"].to_numpy(), matrix, rankings
            ):
                rows = np.argsort(shard.footrule(pivot_ids), kind="stable")
                rows, scores = shard.rerank(
                    rows[shard.ids[rows] != query_id], vector, k, patience
                )
                results.append((np.full(len(rows), query_id), shard.ids[rows], scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    valid_queries, query_count = materialize_with_count(
        _clean_vectors(queries), "queries"
    )
    block_count = max(1, math.ceil(query_count / block_size))
    valid_queries = valid_queries.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(block_count))
    )
    valid_queries = valid_queries.withColumn(
        "shard", _explode_range(index.shard_count)
    ).groupBy("shard", "block")
    shards = index.shards.withColumn("block", _explode_range(block_count)).groupBy(
        "shard", "block"
    )
    candidates = shards.cogroup(valid_queries).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def measure_recall(
    index: PermutationIndex, queries: DataFrame, k: int, **options: int
) -> float:
    """Return recall@k for ``search`` with these options, or 1 if there are no true neighbours.

    The ground truth is computed by brute force, so keep the query set small.
    """
    retrieved = search(index, queries, k, **options).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    ground_truth = search(index, queries, k, patience=2**40).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return ground_truth.agg(expr("coalesce(avg(coalesce(hit, 0)), 1)")).first()[0]


class _Shard:
    """One unpacked row of the index, with vectors sorted by id."""

    def __init__(self, shard_table: pa.Table, dimensions: int) -> None:
        def unpack_column(name: str) -> np.ndarray:
            return shard_table[name][0].values.to_numpy()

        self.ids = unpack_column("vec_ids")
        self.vectors = unpack_column("vectors").reshape(-1, dimensions)
        split_offsets = unpack_column("file_bounds")[1:-1]
        self.posted_rows = np.split(
            unpack_column("posted_rows").astype(np.intp), split_offsets
        )
        self.posted_places = np.split(unpack_column("posted_places"), split_offsets)

    def footrule(self, pivot_ids: np.ndarray) -> np.ndarray:
        """Return each vector's Spearman footrule distance from the ranking in ``pivot_ids``.

        Pivots missing from a ranking are assigned the first rank after the prefix.
        """
        prefix = len(pivot_ids)
        rows = [self.posted_rows[pivot] for pivot in pivot_ids]
        ranks = np.concatenate([self.posted_places[pivot] for pivot in pivot_ids])
        query_ranks = np.repeat(np.arange(prefix, dtype=np.int8), list(map(len, rows)))
        # Disjoint rankings have the maximum distance. Each shared pivot subtracts twice its weight.
        overlap_weights = float(prefix) - np.maximum(ranks, query_ranks)
        max_distance = prefix * (prefix + 1)
        distances = max_distance - 2 * np.bincount(
            np.concatenate(rows), overlap_weights, len(self.ids)
        )
        return distances.astype(np.min_scalar_type(max_distance))

    def rerank(
        self, candidates: np.ndarray, query: np.ndarray, k: int, patience: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and scores of the top ``k`` candidates seen before early stopping."""
        scores, top_k = np.empty(0), np.empty(0, np.int64)
        depth = k + patience
        while len(rows := candidates[len(scores) : depth]):
            pool = np.concatenate([top_k, len(scores) + np.arange(len(rows))])
            # Unlike a matrix product, this gives identical vectors exactly equal scores.
            scores = np.concatenate([scores, (self.vectors[rows] * query).sum(axis=1)])
            top_k = pool[np.lexsort((candidates[pool], -scores[pool]))[:k]]
            depth = top_k.max() + 1 + patience
        return candidates[top_k], scores[top_k]


def _get_vector_type(vectors: DataFrame) -> str:
    [(_, dtype)] = vectors.select("embedding").dtypes
    return dtype if dtype == "array<float>" else "array<double>"


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast(_get_vector_type(vectors))
    typed_vectors = vectors.select(col("vec_id").cast("long"), embedding)
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull() & is_finite & is_nonzero
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _assign_shards(shards_per_band: dict[float, int]) -> tuple[Column, int]:
    """Return the shard id column and total shard count. Shard ids are contiguous within a band."""
    counts = list(shards_per_band.values())
    bands = lit(list(shards_per_band)).cast("array<double>")

    def lookup_by_band(values: list[int]) -> Column:
        return map_from_arrays(bands, lit(values).cast("array<bigint>"))[col("band")]

    first_shard = lookup_by_band(lengths_to_offsets(counts)[:-1].tolist())
    return first_shard + pmod(xxhash64("vec_id"), lookup_by_band(counts)), sum(counts)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(max(count - 1, 0))))


def _to_matrix(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``dimensions``.

    Truncating is safe because the extra components would only be multiplied by zeros.
    """
    lists = embeddings.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    clipped_sizes = np.minimum(sizes, dimensions)
    matrix = np.zeros((len(lists), dimensions))
    values = lists.flatten().to_numpy()[
        concat_ranges(lengths_to_offsets(sizes)[:-1], clipped_sizes)
    ]
    matrix[np.arange(dimensions) < clipped_sizes[:, None]] = values
    return matrix


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(matrix, axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return (matrix / norms).astype(np.float32)


def _sample_farthest_points(unit_vectors: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` unit vectors, each the farthest from those already selected."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -1, np.float32)
    while (
        len(selected) < count
        and max_similarity.min(initial=1) < _SAME_DIRECTION_THRESHOLD
    ):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _find_nearest_pivots(
    matrix: np.ndarray, pivots: np.ndarray, prefix: int
) -> np.ndarray:
    """Return the indices of each vector's ``prefix`` nearest pivots, nearest first."""
    rankings = []
    for batch in np.array_split(_normalize_rows(matrix), math.ceil(len(matrix) / 512)):
        distances = -batch @ pivots.T
        pivot_ids = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
        order = np.argsort(np.take_along_axis(distances, pivot_ids, axis=1), axis=1)
        rankings.append(np.take_along_axis(pivot_ids, order, axis=1))
    return np.concatenate(rankings).astype(np.min_scalar_type(len(pivots)))
