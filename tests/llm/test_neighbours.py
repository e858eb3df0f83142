"""Tests that compare the permutation index with brute-force nearest neighbour search."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from annals.llm.neighbours import build_index, measure_recall, search
from tests.llm import plain
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, create_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_random_vectors(distribution):
    random = np.random.default_rng(1)
    matrix = random.normal(size=(6000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    if distribution == "many lengths":
        matrix *= random.lognormal(sigma=0.4, size=(len(matrix), 1))
    if distribution == "crowded":
        matrix[::3] = matrix[0]
        matrix[1::3] = matrix[1] + 0.01 * matrix[1::3]
    return dict(enumerate(matrix.tolist()))


@pytest.mark.parametrize("kind", ["even", "many lengths", "crowded"])
def test_search_has_high_recall_and_exact_scores(spark, kind):
    vectors = make_random_vectors(kind)
    vectors_df = create_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(vectors_df, shard_size=3000)
    results = search(
        index, vectors_df.filter("vec_id % 50 = 0"), k=20, block_size=70
    ).collect()

    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in plain.find_nearest_neighbours(
            vectors, range(0, 6000, 50), 20
        )
    }
    assert len(results) == len(ground_truth)
    assert sum(
        (row.query_id, row.vec_id) in ground_truth for row in results
    ) >= 0.95 * len(ground_truth)
    for row in results:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id])
        )
    shard_sizes = [
        size for (size,) in index.shards.selectExpr("size(vec_ids)").collect()
    ]
    assert sum(shard_sizes) == len(vectors) and max(shard_sizes) < 3300


def test_footrule_distance_alone_ranks_true_neighbours_highly(spark):
    vectors = make_random_vectors("even")
    vectors_df = create_dataframe(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id < 50")
    results = search(index, queries_df, k=20, patience=1).collect()
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in plain.find_nearest_neighbours(
            vectors, range(50), 20
        )
    }
    recall = sum((row.query_id, row.vec_id) in ground_truth for row in results) / len(
        ground_truth
    )
    assert 0.5 <= recall < 1
    assert measure_recall(index, queries_df, k=20, patience=1) == pytest.approx(recall)


def test_float32_vectors_are_stored_as_float32_and_scored_as_float64(spark):
    matrix = (
        np.random.default_rng(2).normal(size=(40, 8)).astype(np.float32).astype(float)
    )
    vectors_df = create_dataframe(
        spark, "vec_id bigint, embedding array<float>", enumerate(matrix.tolist())
    )
    index = build_index(vectors_df)
    assert dict(index.shards.dtypes)["vectors"] == "array<float>"
    results = search(index, vectors_df, k=39).collect()
    assert len(results) == 40 * 39
    for row in results:
        assert row.score == pytest.approx(
            matrix[row.query_id] @ matrix[row.vec_id], abs=1e-13
        )


@pytest.mark.parametrize(
    "options", [{"prefix": 129}, {"shard_size": 20_000}, {"prefix": 0}]
)
def test_rejects_sizes_outside_posting_limits(spark, options):
    with pytest.raises(ValueError, match="prefix must be"):
        build_index(create_dataframe(spark, VECTOR_SCHEMA, [(1, [1.0])]), **options)


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0]),
    ]
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    vectors_df = create_dataframe(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [9.0, 9.0])],
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "shard band block score rank query_id"
    )
    assert_rows_equal(
        search(build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3)"), k=5),
        [
            *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)],
            *[(4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
        ],
    )


def test_returns_no_rows_when_index_is_empty_or_contains_only_the_query(spark):
    query_df = create_dataframe(spark, VECTOR_SCHEMA, [(1, [1.0, 2.0])])
    assert search(build_index(query_df.limit(0)), query_df, k=3).isEmpty()
    assert search(build_index(query_df), query_df, k=3).isEmpty()
