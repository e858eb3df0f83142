"""Test pair generation within groups against ``itertools.combinations``."""

from __future__ import annotations

from itertools import combinations

from annals.operators.pairs import generate_pairs_per_group
from tests.support import assert_rows_equal, create_dataframe


def test_generates_each_pair_once_for_any_group_size(spark):
    group_sizes = {"alone": 1, "small": 4, "cut into blocks": 45}
    rows = [
        (name, member, -member)
        for name, size in group_sizes.items()
        for member in range(size)
    ]
    members_df = create_dataframe(spark, "club string, member int, value int", rows)
    assert_rows_equal(
        generate_pairs_per_group(members_df, ["club"], "member", block_size=4),
        [(a[0], a[1:], b[1:]) for a, b in combinations(rows, 2) if a[0] == b[0]],
    )
