"""Test key, domain and referential integrity checks."""

from __future__ import annotations

import pytest

from annals.errors import IntegrityError
from annals.operators.integrity import (
    diff_rows,
    find_domain_violations,
    find_key_violations,
    find_orphan_keys,
    require_labels,
)
from tests.support import assert_rows_equal, create_dataframe

SCHEMA = "id int, label string"


def test_null_key_is_a_violation_even_when_unique(spark):
    df = create_dataframe(
        spark, SCHEMA, [(1, "a"), (1, "a"), (1, "A"), (2, None), *[(None, None)] * 3]
    )
    assert_rows_equal(
        find_key_violations(df, ["id", "label"]),
        [
            (1, "a", "duplicate", 2),
            (2, None, "null_key", 1),
            (None, None, "null_key", 3),
        ],
    )


def test_domain_check_allows_null_and_rejects_empty_string(spark):
    df = create_dataframe(spark, SCHEMA, [(0, "a"), (2, ""), (2, None), (None, "a ")])
    allowed_values = {"id": (0, 1), "label": ("a",)}
    expected = [("id", "2", 2), ("label", "", 1), ("label", "a ", 1)]
    assert_rows_equal(find_domain_violations(df, allowed_values), expected)
    require_labels(df.filter("id = 0"), allowed_values, "things")
    with pytest.raises(
        IntegrityError, match="things: unknown label '2' in 2 rows of id"
    ):
        require_labels(df, allowed_values, "things")


def test_orphan_check_ignores_null_keys_on_both_sides(spark):
    df = create_dataframe(spark, "id int", zip([1, 2, 2, None]))
    assert_rows_equal(
        find_orphan_keys(
            df, create_dataframe(spark, "id int", zip([1, 1, None])), "id"
        ),
        [(2, 2)],
    )


def test_diff_rows_counts_duplicates_and_is_null_safe(spark):
    stored_df = create_dataframe(
        spark, SCHEMA, [(1, "ignored"), (2, None), (2, None), (None, None)]
    )
    expected_df = create_dataframe(spark, "id int", zip([1, 2, 3, None]))
    assert_rows_equal(diff_rows(stored_df, expected_df), [(2, 1), (3, -1)])
