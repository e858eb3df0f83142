"""Deduplicate logged conversations by prefix and render them with a chat template.

A chat service logs the full history with every request, so one conversation arrives as many
snapshots, each a prefix of the next. A rolling hash identifies every prefix of every conversation.
An anti-join drops those that are a proper prefix of another, leaving only maximal conversations.

Only DataFrame operations are used. Deduplication runs on digests, and the texts are shuffled once.
Hashes are aggregated before the join, so a common prefix or a large set of duplicates is one row.
They are accumulated over a ``Timeline``, and output is split into parts, so no task or row has to
hold an arbitrarily long conversation.

The input columns are ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Rows with a
null id are dropped. A null text defaults to the empty string and a null role to ``unknown``.
Duplicate rows count once. Turns are ordered by turn number, nulls last. Rows that share a number
are all kept, with ties broken by role and text digest. Turn numbers need not match across
snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    left,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from annals.operators.joins import prepare_lookup_table
from annals.operators.sequences import add_row_number, running_totals
from annals.operators.timeline import Timeline
from annals.runtime.scratch import materialize

TURNS_PER_PART = 1024
_TURN_ORDER = ("turn", "role", "digest")
_NULL_TURN_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters inserted before a turn's role, between its role and text, and after its text."""

    before: str
    between: str
    after: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return the conversations that are not a proper prefix of any other.

    The output columns are ``conv_id``, ``n_turns`` and ``n_copies``. Exact duplicates collapse to
    the one with the smallest id and are counted in ``n_copies``.
    """
    return _deduplicate_by_prefix(_compute_prefix_hashes(turns))


def render_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the result of ``deduplicate_conversations`` as ``text``, one row per ``part``.

    A part holds up to ``turns_per_part`` turns, so a typical conversation is one row with part 0.
    Concatenate the parts in order to reconstruct a longer one. Turn texts are rendered verbatim.
    """
    prefixes = _compute_prefix_hashes(turns)
    part = call_function("div", col("position") - 1, lit(turns_per_part))
    turn_parts = prefixes.select("conv_id", *_TURN_ORDER, part.alias("part"))
    maximal_parts = (
        turn_parts.select("conv_id", "part")
        .distinct()
        .join(_deduplicate_by_prefix(prefixes), "conv_id")
    )
    # Few turns fall beyond the first part, so this lookup usually avoids shuffling the texts.
    part_lookup = prepare_lookup_table(turn_parts.filter("part > 0"), "later-turns")

    rendered_turn = concat(
        lit(template.before), "role", lit(template.between), "text", lit(template.after)
    )
    sorted_turns = sort_array(
        collect_set(struct(*_TURN_ORDER, rendered_turn.alias("written")))
    )
    return (
        _clean_turns(turns)
        .join(part_lookup, ["conv_id", *_TURN_ORDER], "left")
        .groupBy("conv_id", zeroifnull("part").alias("part"))
        .agg(array_join(sorted_turns["written"], "").alias("text"))
        .join(materialize(maximal_parts, "maximal-parts"), ["conv_id", "part"])
        .select("conv_id", "part", "n_turns", "n_copies", "text")
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    return turns.filter("conv_id IS NOT NULL").select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_NULL_TURN_SENTINEL)).alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        text.alias("text"),
        unhex(left(sha2(text, 256), lit(32))).alias("digest"),
    )


def _compute_prefix_hashes(turns: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``position`` and the 128-bit hash of the prefix ending at it.

    The rolling hash is the running sum of the per-turn hashes. Each of those includes the turn's
    position, which makes the sum order-sensitive.
    """
    distinct_turns = _clean_turns(turns).drop("text").distinct()
    materialized_turns = materialize(
        distinct_turns.withColumn("turn_id", xxhash64(*_TURN_ORDER)), "turns"
    )
    timeline = Timeline.of_stored(
        materialized_turns, ["conv_id"], [*_TURN_ORDER, "turn_id"]
    )
    hash_halves = {
        name: xxhash64(lit(name), "position", "role", "digest").cast("decimal(20)")
        for name in ("high", "low")
    }
    prefixes = running_totals(timeline.over(add_row_number(timeline)), **hash_halves)
    return materialize(prefixes.drop("turn_id"), "prefixes")


def _deduplicate_by_prefix(prefixes: DataFrame) -> DataFrame:
    prefix = struct("position", "high", "low")
    distinct_conversations = (
        prefixes.groupBy("conv_id")
        .agg(F.max(prefix).alias("prefix"))
        .groupBy("prefix")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
    )
    prefix_counts = prefixes.groupBy(prefix.alias("passed")).agg(
        count("*").alias("n_passing")
    )
    # If more conversations share a prefix than end at it, at least one of them extends it.
    is_proper_prefix = expr("prefix = passed AND n_passing > n_copies")
    maximal = distinct_conversations.join(prefix_counts, is_proper_prefix, "left_anti")
    return maximal.select(
        "conv_id", col("prefix.position").alias("n_turns"), "n_copies"
    )
