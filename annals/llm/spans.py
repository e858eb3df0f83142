"""Column expressions that locate and replace text spans.

Offsets are zero-based code point indices, and ends are exclusive. Every expression runs in
subquadratic time in both the text length and the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

# Decoding strips one leading byte order mark, so prepend one to each slice to preserve its content.
_UTF32_BOM = bytes.fromhex("0000FEFF")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return transform(array(value), body)[0]


def find_all(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a regex, which must not match an empty string.

    Each match has its ``value``, ``start`` and ``end``, and the text ``before`` and ``after`` it
    up to the adjacent match.
    """

    def build_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(struct(values.alias("values"), gaps.alias("gaps")), build_matches)

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by ``start``. Overlapping spans merge into the first."""

    def rebuild_text(precomputed: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing needs no scan from the start of the text.
        def slice_text(start: Column, end: Column) -> Column:
            encoded = substring(
                precomputed["encoded"], 4 * start + 1, 4 * (end - start)
            )
            return decode(concat(lit(_UTF32_BOM), encoded), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            previous_end = zeroifnull(get(precomputed["reach"], i - 1))
            segment = concat(slice_text(previous_end, span["start"]), replacement(span))
            return when(span["start"] >= previous_end, segment)

        tail = slice_text(element_at(precomputed["reach"], -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    precomputed = struct(
        encode(text, "UTF-32").alias("encoded"),
        prefix_scan(spans["end"], greatest).alias("reach"),
    )
    return when(size(spans) > 0, let(precomputed, rebuild_text)).otherwise(text)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def run_scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, run_scan)
