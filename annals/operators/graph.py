"""Connected components and shortest paths for members linked by groups, such as actors by films.

Members are never joined pairwise within a group. Everything goes through one aggregate per group,
so the cost is linear in group size. Each iteration is materialized to scratch space, which
truncates the lineage and limits recomputation after executor loss to one iteration. Joins read
the materialized tables, so Spark can broadcast the small ones and split skewed keys in the large
ones. The algorithms run to convergence, with no iteration limit.

``memberships`` has one or more rows per member and group, and no nulls. It is read several times,
so it should be a plain scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from annals.operators.joins import join_null_safe, union_all
from annals.runtime.scratch import materialize, materialize_with_count


def find_member_components(
    memberships: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Return each member with its ``component`` and that component's size.

    ``members`` and ``groups`` hold the counts. A component is identified by its smallest member.
    """
    # An edge from every member to a single hub member is enough to connect a group.
    hubs = materialize(
        memberships.groupBy(group_col).agg(F.min(member_col).alias("hub")), "hubs"
    )
    node_labels = find_connected_components(
        memberships.join(hubs, group_col), member_col, "hub"
    )

    hub_counts = hubs.select(col("hub").alias(member_col), expr("1 AS groups"))
    all_members = memberships.select(member_col, expr("0 AS groups")).unionByName(
        hub_counts
    )
    labelled_df = (
        all_members.groupBy(member_col)
        .agg(expr("sum(groups) AS groups"))
        .join(node_labels.toDF(member_col, "label"), member_col, "left")
        .withColumn("label", coalesce("label", member_col))
    )
    labelled_df = materialize(labelled_df, "labels")
    components = labelled_df.groupBy("label").agg(
        F.min(member_col).alias("component"),
        expr("count(*) AS members"),
        expr("sum(groups) AS groups"),
    )
    return join_null_safe(
        labelled_df.drop("groups"), components, ["label"], "inner"
    ).drop("label")


def find_connected_components(
    pairs: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with the ``label`` of its connected component.

    The label is one of the component's nodes. Each iteration contracts every node into the node
    with the lowest hash among itself and its neighbours. This removes a constant fraction of the
    nodes for any graph shape, so even a long chain needs only a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges, edge_count = _materialize_edges(pairs, src_col, dst_col)
    while edge_count:
        mapping = materialize(_find_min_neighbours(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        contracted_edges = edges.join(mapping.toDF("a", "into_a"), "a").join(
            mapping.toDF("b", "into_b"), "b"
        )
        edges, edge_count = _materialize_edges(contracted_edges, "into_a", "into_b")

    # Compose the mappings in reverse order, starting with the last and smallest.
    resolved_df = mappings.pop() if mappings else edges
    for mapping in reversed(mappings):
        joined_df = mapping.join(resolved_df.toDF("into", "finally"), "into", "left")
        resolved_df = joined_df.select(
            "node", coalesce("finally", "into").alias("into")
        )
    return resolved_df.toDF("node", "label")


def compute_member_distances(
    memberships: DataFrame, member_col: str, group_col: str, sources: DataFrame
) -> DataFrame:
    """Return each member reachable from ``sources`` with its ``distance`` in shared-group hops.

    Runs a breadth-first search with no depth limit. ``via`` is the member's smallest neighbour in
    the previous level. Single-member groups are dropped up front. Visited groups are pruned only
    when the distance has doubled, so a long tail of small levels does not rewrite the unreachable
    memberships on every iteration.
    """
    remaining_df = _filter_shared_groups(
        memberships.select(member_col, group_col).toDF("member", "group")
    )
    null_member = lit(None).cast(memberships.schema[member_col].dataType)
    levels = [
        sources.select(member_col, lit(0), null_member).toDF(
            "member", "distance", "via"
        )
    ]
    num_pruned_levels = 0
    while True:
        level, member_count = materialize_with_count(
            _expand_frontier(remaining_df, levels), "level"
        )
        if not member_count:
            return union_all(levels).withColumnRenamed("member", member_col)
        if len(levels) > 2 * num_pruned_levels:
            remaining_df = _drop_visited_groups(
                remaining_df, union_all(levels[num_pruned_levels:])
            )
            num_pruned_levels = len(levels)
        levels.append(level)


def _filter_shared_groups(memberships: DataFrame) -> DataFrame:
    group_flags = memberships.groupBy("group").agg(
        expr("min(member) < max(member) AS is_shared")
    )
    shared_df = join_null_safe(
        memberships, group_flags.filter("is_shared"), ["group"], "left_semi"
    )
    return materialize(shared_df.distinct(), "memberships")


def _drop_visited_groups(memberships: DataFrame, members: DataFrame) -> DataFrame:
    visited_groups = (
        memberships.join(members, "member", "left_semi").select("group").distinct()
    )
    return materialize(
        join_null_safe(memberships, visited_groups, ["group"], "left_anti"),
        "memberships",
    )


def _expand_frontier(memberships: DataFrame, levels: list[DataFrame]) -> DataFrame:
    frontier = memberships.join(levels[-1], "member", "left_semi")
    frontier_groups = frontier.groupBy("group").agg(expr("min(member) AS via"))
    neighbours = (
        join_null_safe(memberships, frontier_groups, ["group"], "inner")
        .groupBy("member")
        .agg(lit(len(levels)).alias("distance"), expr("min(via) AS via"))
    )
    # Any already visited neighbour of the frontier must be in one of the last two levels.
    return neighbours.join(union_all(levels[-2:]), "member", "left_anti")


def _materialize_edges(
    df: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    edges = df.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return materialize_with_count(edges.filter("a <> b").distinct(), "links")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
        )

    min_endpoint = least(build_sort_key("a"), build_sort_key("b")).alias("lower")
    endpoints = edges.select(expr("explode(array(a, b)) AS node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("into"))
