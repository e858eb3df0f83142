"""Running NumPy and Arrow code over texts, a bounded slice at a time.

A slice holds whole texts, so a task needs a fixed multiple of the slice size or of its longest
text, whichever is more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from annals.llm.rows import as_text

SLICE_BYTES = 2 * 2**20
SLICE_ROWS = 10_000


def map_text_batches(
    compute: Callable[[pa.Array], pa.Array],
    text: Column | str,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
    slice_rows: int = SLICE_ROWS,
) -> Column:
    """The column that ``compute`` makes from slices of ``as_text(text)``, one value per text."""

    def over_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(compute, slices(texts, slice_bytes, slice_rows))

    # Otherwise a filter on the result would be given its own copy of the computation.
    return arrow_udf(over_slices, result_type).asNondeterministic()(as_text(text))


def slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    """Consecutive runs of texts within both bounds. A longer text is a slice of its own."""
    offsets = flatten_to_bytes(texts)[1]
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right"))
            - 1
            - start
        )
        count = min(max(fitting, 1), slice_rows)
        yield texts.slice(start, count)
        # Workers outlive their tasks, and Arrow would keep the most that any slice needed.
        pa.default_memory_pool().release_unused()
        start += count


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts without nulls, end to end, and the offsets that bound each text."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``. The bytes are neither copied nor validated."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """The lists that ``offsets`` bound in ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def words_of(texts: pa.Array) -> pa.ListArray:
    """What spaces separate in each text, without empty words."""
    lists = pc.split_pattern(texts, " ")
    is_word = pc.binary_length(lists.values).to_numpy() > 0
    return build_list_array(
        lists.values.filter(is_word),
        lengths_to_offsets(is_word)[lists.offsets.to_numpy()],
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Arrays of equal length as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray | pa.Array) -> np.ndarray:
    """The bounds of consecutive runs with these lengths, from 0 to their total."""
    return np.concatenate([[0], np.cumsum(np.asarray(lengths), dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` of every pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """For each position, its byte and the next seven as one little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and the sum of each one's values."""
    distinct, slots = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(slots, values, len(distinct))


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, absent: float
) -> np.ndarray:
    """The value of each wanted key, by binary search in the sorted ``keys``."""
    if not len(keys):
        return np.full(len(wanted), absent, values.dtype)
    slots = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[slots] == wanted, values[slots], absent)
