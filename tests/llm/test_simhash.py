"""Test SimHash fingerprints and near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from annals.llm.simhash import (
    assign_components,
    drop_near_duplicates,
    compute_simhash,
    find_near_duplicates,
)
from annals.operators.skew import SKEW_THRESHOLD_CONF
from annals.runtime.scratch import materialize
from annals.runtime.session import settings
from tests.llm import plain
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_dataframe


def signed(bits):
    return bits - (bits >> 63 << 64)


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << position for position in rng.sample(range(64), count))


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints(spark, width):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "go " * 9, prose(Random(1), 70_000)]
    result_df = make_documents(spark, texts).select(
        "doc_id", compute_simhash("text", width)
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, signed(plain.simhash(text, width)))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    "radius, tiling",
    [(3, {}), (3, {"tile_size": 40, "lane_size": 100}), (0, {"lane_size": 1})],
)
def test_components_match_reference_for_any_tiling(spark, radius, tiling):
    rng = Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(300)] + [
        0,
        7,
        2**64 - 1,
        2**64 - 8,
    ]
    fingerprints += [flip_random_bits(rng, fingerprints[n], n % 6) for n in range(300)]
    for _ in range(40):
        fingerprints.append(flip_random_bits(rng, fingerprints[-1], 3))
    fingerprints += [
        fingerprints[0] ^ (1 << a) ^ (1 << b) for a, b in combinations(range(30), 2)
    ]
    fingerprints += fingerprints[:1] * 500
    component_ids = plain.hamming_components(dict(enumerate(fingerprints)), radius)
    df = create_dataframe(
        spark, "doc_id bigint, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    assert_rows_equal(
        assign_components(df, radius, **tiling),
        [
            (doc_id, signed(bits), component_ids[doc_id])
            for doc_id, bits in enumerate(fingerprints)
        ],
    )


def test_skewed_duplicates_get_component_ids_via_broadcast_joins(spark, capsys):
    rng = Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(400)]
    fingerprints += [
        fingerprints[0] ^ (1 << a) ^ (1 << b) for a, b in combinations(range(30), 2)
    ]
    fingerprints += fingerprints[1:2] * 500
    component_ids = plain.hamming_components(dict(enumerate(fingerprints)), 3)
    df = create_dataframe(
        spark, "doc_id bigint, fingerprint bigint", enumerate(map(signed, fingerprints))
    )
    with settings(
        spark, {SKEW_THRESHOLD_CONF: 50, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result_df = assign_components(materialize(df, "fingerprints")).drop(
            "fingerprint"
        )
        result_df.explain()
        assert capsys.readouterr().out.count("BroadcastHashJoin") >= 2
        assert_rows_equal(result_df, component_ids.items())


@pytest.fixture
def copies(spark):
    text = prose(Random(3), 4000)
    other_text = prose(Random(4), 50)
    rows = [(5, text), (5, text), (7, f"{text} more"), (None, text.replace("sk", "SK"))]
    rows += [(3, other_text), (9, None), (8, " "), (None, "alone")]
    return with_conflicting_columns(
        create_dataframe(spark, DOC_SCHEMA, rows),
        "fingerprint component_id label stays",
    )


def test_groups_exact_duplicates_near_duplicates_and_empty_texts(copies):
    assert_rows_equal(
        find_near_duplicates(copies).drop("fingerprint"),
        [(5, 5), (5, 5), (7, 5), (None, 5), (3, 3), (9, 8), (8, 8), (None, None)],
    )
    assert find_near_duplicates(copies.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_group(copies):
    deduplicated_df = drop_near_duplicates(copies)
    assert deduplicated_df.columns == copies.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(5,), (3,), (8,), (None,)])
