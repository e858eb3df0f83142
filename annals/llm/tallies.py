"""Count items in texts, such as words or byte sequences, and sum their weights.

Item tables grow with the corpus, so they stay in Spark. Only the weights of a fixed number of the
most frequent items are sent to the tasks. Those items, which would be skewed join keys, are looked
up map-side. All other items are joined to the table, so every sum is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from annals.llm.batches import (
    build_list_array,
    lengths_to_offsets,
    map_text_batches,
    build_struct_array,
    slices,
)
from annals.llm.rows import as_text
from annals.runtime.scratch import materialize

# Together these limit the size of the lookup table sent to every task.
MAX_FREQUENT_ITEMS = 500_000
_MAX_FREQUENT_ITEM_LENGTH = 64
# Larger slices pre-aggregate more items at once.
_SLICE_BYTES = 4 * 2**20

# Splits each text into a list of items.
Splitter = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class Weights:
    """A splitter that yields at least one item per text, and a materialized weight table.

    The table has one row per ``item``, with its ``weight`` and occurrence ``count``.
    """

    split: Splitter
    table: DataFrame


def count_items(docs: DataFrame, split: Splitter, item_type: str) -> DataFrame:
    """Return each distinct ``item`` in the ``text`` column with its occurrence ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch[0], _SLICE_BYTES):
                yield pa.record_batch(
                    _count_values(split(texts).flatten()), names=["item", "count"]
                )

    partial_counts = docs.select(as_text("text")).mapInArrow(
        count_batches, f"item {item_type}, count bigint"
    )
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def collect_most_frequent(table: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent rows of a materialized table.

    Every returned row has a higher ``count`` than any omitted row. The cutoff comes from a
    histogram of the counts, which avoids sorting the table.
    """
    bucket = floor(16 * log2("count"))
    histogram = (
        table.groupBy(bucket.alias("step")).agg(count("*").alias("items")).collect()
    )
    cumulative_items = 0
    for row in sorted(histogram, reverse=True):
        cumulative_items += row["items"]
        if cumulative_items > limit:
            return table.where(bucket > row["step"]).toArrow()
    return table.toArrow()


def sum_weights(
    docs: DataFrame,
    max_frequent_items: int = MAX_FREQUENT_ITEMS,
    **named_weights: Weights,
) -> DataFrame:
    """Sum item weights per row of ``docs``, returning ``doc_id`` and a struct per weight table.

    Each struct holds the number of ``items`` in the text, how many are ``known`` to the table, and
    their ``total`` weight. The texts are read once and never shuffled.
    """
    is_short = octet_length(col("item").cast("string")) <= _MAX_FREQUENT_ITEM_LENGTH
    scorers = {
        name: _make_local_scorer(
            weights.split,
            collect_most_frequent(weights.table.where(is_short), max_frequent_items),
        )
        for name, weights in named_weights.items()
    }
    fields = [
        f"{name} struct<items bigint, known bigint, total double, "
        f"rest array<{weights.table.schema['item'].dataType.simpleString()}>>"
        for name, weights in named_weights.items()
    ]
    local_sums = map_text_batches(
        lambda texts: build_struct_array(
            **{name: scorer(texts) for name, scorer in scorers.items()}
        ),
        "text",
        ", ".join(fields),
        _SLICE_BYTES,
    )
    # doc_id may be null or duplicated. Row IDs are unique, non-null and stable once materialized.
    row_id = monotonically_increasing_id().alias("row")
    partial_sums = materialize(
        docs.select("doc_id", row_id, local_sums.alias("sums")), "partial-sums"
    )

    result = partial_sums.select(
        "row", "doc_id", *[_get_local_sums(name) for name in named_weights]
    )
    for name, weights in named_weights.items():
        remaining_sums = (
            partial_sums.select("row", explode(f"sums.{name}.rest").alias("item"))
            .join(weights.table, "item")
            .groupBy("row")
            .agg(count("*").alias("known"), F.sum("weight").alias("total"))
        )
        combined_sums = col(name)
        for field in ("known", "total"):
            combined_sums = combined_sums.withField(
                field, col(name)[field] + coalesce(field, lit(0))
            )
        result = (
            result.join(remaining_sums, "row", "left")
            .withColumn(name, combined_sums)
            .drop("known", "total")
        )
    return result.drop("row")


def _get_local_sums(name: str) -> Column:
    return struct(
        *[f"sums.{name}.{field}" for field in ("items", "known", "total")]
    ).alias(name)


def _make_local_scorer(
    split: Splitter, frequent_items: pa.Table
) -> Callable[[pa.Array], pa.StructArray]:
    lookup_indices = _make_index_lookup(frequent_items["item"].combine_chunks())
    # Unmatched items have index -1, which selects the appended zero weight.
    weights = np.append(frequent_items["weight"].to_numpy(), 0.0)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        item_lists = split(texts)
        items = item_lists.flatten()
        offsets = lengths_to_offsets(item_lists.value_lengths())
        indices = lookup_indices(items)
        unmatched_positions = np.flatnonzero(indices < 0)
        unmatched_offsets = np.searchsorted(unmatched_positions, offsets)
        return build_struct_array(
            items=np.diff(offsets),
            known=np.diff(offsets - unmatched_offsets),
            total=np.add.reduceat(weights[indices], offsets[:-1]),
            rest=build_list_array(items.take(unmatched_positions), unmatched_offsets),
        )

    return score_batch


def _count_values(items: pa.Array) -> list[pa.Array | np.ndarray]:
    """Return distinct items and their counts. For integers, sorting is much faster than hashing."""
    if pa.types.is_integer(items.type):
        return list(np.unique(items.to_numpy(), return_counts=True))
    return pc.value_counts(items).flatten()


def _make_index_lookup(vocabulary: pa.Array) -> Callable[[pa.Array], np.ndarray]:
    """Build a function that maps each item to its index in ``vocabulary``, or -1 if absent."""
    if pa.types.is_integer(vocabulary.type):
        index = pd.Index(vocabulary.to_numpy())
        return lambda items: index.get_indexer(items.to_numpy())
    return (
        lambda items: pc.index_in(items, value_set=vocabulary).fill_null(-1).to_numpy()
    )
