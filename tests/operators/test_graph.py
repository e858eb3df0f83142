"""Test connected components and shortest distances against a reference breadth-first search."""

from __future__ import annotations

from random import Random

from annals.operators.graph import find_member_components, compute_member_distances
from tests.support import assert_rows_equal, create_dataframe

SCHEMA = "member int, club int"


def make_memberships(chain_length):
    """Build a chain from member 0 to a large club, plus small random clubs, an isolated member and duplicates."""
    rng = Random(1)
    chain = [(club + offset, club) for club in range(chain_length) for offset in (0, 1)]
    large_club = [(member, 500) for member in (chain_length, *range(500, 560))]
    small_clubs = [
        (rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(70)
    ]
    return [*chain, *large_club, *small_clubs, (2000, 2000), *chain[:3]]


def search(rows, source):
    """Map each member reachable from ``source`` to its distance and smallest shortest-path predecessor."""
    visited = {source: (0, None)}
    next_frontier = [source]
    while next_frontier:
        frontier = sorted(next_frontier)
        next_frontier = []
        for node in frontier:
            clubs = {club for member, club in rows if member == node}
            for neighbour in {member for member, club in rows if club in clubs} - set(
                visited
            ):
                visited[neighbour] = (visited[node][0] + 1, node)
                next_frontier.append(neighbour)
    return visited


def test_connected_components(spark):
    rows = make_memberships(chain_length=60)
    expected = {}
    for min_member in sorted({member for member, _ in rows}):
        if min_member not in expected:
            component = search(rows, min_member)
            clubs = {club for member, club in rows if member in component}
            expected.update(
                {m: (m, min_member, len(component), len(clubs)) for m in component}
            )
    components_df = find_member_components(
        create_dataframe(spark, SCHEMA, rows), "member", "club"
    )
    assert_rows_equal(components_df, expected.values())


def test_distances_on_long_chain_with_many_unreachable_members(spark):
    rows = [*make_memberships(chain_length=35), (-1, 0), (-1, 1), (-2, 4), (-2, 5)]
    unreachable_rows = [(member, member // 3) for member in range(30_000, 90_000)]
    source_df = create_dataframe(spark, "member int", [(0,)])
    assert_rows_equal(
        compute_member_distances(
            create_dataframe(spark, SCHEMA, rows + unreachable_rows),
            "member",
            "club",
            source_df,
        ),
        [(member, *path_info) for member, path_info in search(rows, 0).items()],
    )
