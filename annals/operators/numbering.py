"""Assign global row numbers without moving all data to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from annals.functions.ordering import ascending
from annals.runtime.scratch import checkpoint_partitions

# The lower 33 bits of ``monotonically_increasing_id`` hold the row's offset within its partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


def sort_with_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Sort rows, nulls last, and prepend ``output_col`` with consecutive row numbers from 1.

    The output partitions are globally ordered, as are any files written from them. Each row number
    is derived from the row's offset in its partition plus the sizes of all preceding partitions.
    Spark picks range boundaries by random sampling, so partitions are checkpointed before counting.
    """
    sorted_df = checkpoint_partitions(df.orderBy(*ascending(*order)))
    partition_id = spark_partition_id()
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    sizes_before_last = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    partition_starts = lit(list(accumulate(sizes_before_last, initial=1)))
    offset = monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK)
    return sorted_df.select(
        (get(partition_starts, partition_id) + offset).alias(output_col), "*"
    )
