"""Generate all pairs of members within each group, for pair-level reports.

The output is quadratic in group size, so avoid using it as an intermediate step: see
``annals.operators.graph`` for operations that do not need pairs. Each group is split into blocks
and each pair of blocks is processed independently, so no single row holds an entire large group
and no single task generates all of its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    pmod,
    struct,
    xxhash64,
)

from annals.operators.joins import prepare_lookup_table


def generate_pairs_per_group(
    df: DataFrame, group_cols: Sequence[str], member_col: str, block_size: int = 256
) -> DataFrame:
    """Return one row per pair: ``group_cols``, plus the other columns as structs ``a`` and ``b``.

    ``a`` has the smaller ``member_col`` value. ``df`` should be materialized, with one row per
    group and member and no nulls in either.
    """
    block_counts = df.groupBy(*group_cols).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    with_counts = df.join(
        prepare_lookup_table(block_counts.filter("blocks > 1"), "large-groups"),
        list(group_cols),
        "left",
    )
    blocks = (
        with_counts.fillna({"blocks": 1})
        .groupBy(
            *group_cols, "blocks", pmod(xxhash64(member_col), "blocks").alias("block")
        )
        .agg(collect_list(struct(*df.drop(*group_cols).columns)).alias("members"))
    )
    within_block = blocks.selectExpr(
        *group_cols, "members AS ones", "members AS others"
    )
    split_groups = blocks.filter("blocks > 1")
    other_blocks_expr = "explode(array_remove(sequence(0, blocks - 1), block)) AS block"
    cross_block = split_groups.selectExpr(
        *group_cols, "members AS ones", other_blocks_expr
    ).join(
        split_groups.selectExpr(*group_cols, "block", "members AS others"),
        [*group_cols, "block"],
    )
    return (
        within_block.unionByName(cross_block.drop("block"))
        .select(*group_cols, explode("ones").alias("a"), "others")
        .select(*group_cols, "a", explode("others").alias("b"))
        .filter(col("a")[member_col] < col("b")[member_col])
    )
