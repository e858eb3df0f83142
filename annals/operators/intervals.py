"""Audit and repair externally maintained SCD Type 2 histories.

Versions are never exploded into periods, so a sentinel end such as 9999 adds no cost. Rows are
deduplicated by their bounds first, so per-entity work is limited by the number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from annals.functions.conditions import all_of, all_not_null
from annals.operators.latest import get_latest_per_key
from annals.operators.scd import Scd2Spec, merge_adjacent


def has_valid_bounds(spec: Scd2Spec) -> Column:
    """Return whether both bounds are non-null and start <= end. The result is never null."""
    return all_not_null(spec.start, spec.end) & (col(spec.start) <= col(spec.end))


def audit_spans(history: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Return one row per distinct (key, start, end) and detected ``problem``, with its ``extent``.

    The extent is null for 'null_bound' and 'inverted'. It counts the rows sharing the span for
    'repeated', the periods covered by earlier spans for 'overlap', and the uncovered periods
    before the span for 'gap'.
    """
    start = col(spec.start).cast("bigint")
    end = col(spec.end).cast("bigint")
    is_valid = has_valid_bounds(spec)
    preceding_window = (
        Window.partitionBy(*spec.key)
        .orderBy(spec.start, spec.end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        history.groupBy(*spec.key, spec.start, spec.end)
        .agg(count("*").alias("copies"))
        .withColumn(
            "reach", when(is_valid, F.max(when(is_valid, end)).over(preceding_window))
        )
    )
    max_prior_end = col("reach")
    null_extent = lit(None).cast("bigint")
    checks = {
        "null_bound": (~all_not_null(spec.start, spec.end), null_extent),
        "inverted": (end < start, null_extent),
        "repeated": (col("copies") > 1, col("copies")),
        "overlap": (start <= max_prior_end, least(end, max_prior_end) - start + 1),
        "gap": (start > max_prior_end + 1, start - max_prior_end - 1),
    }
    check_results = [
        struct(
            lit(problem).alias("problem"),
            extent.alias("extent"),
            condition.alias("found"),
        )
        for problem, (condition, extent) in checks.items()
    ]
    checked_df = spans.select(
        *spec.key, spec.start, spec.end, inline(array(*check_results))
    )
    return checked_df.filter("found").drop("found")


def resolve_overlaps(
    history: DataFrame, spec: Scd2Spec, precedence: Sequence[str]
) -> DataFrame:
    """Return a non-overlapping history that covers the same periods as the valid input versions.

    Overlapping versions are prioritised by latest start, then latest end, then highest
    ``precedence`` values. A long version therefore resumes after a shorter one nested inside it.
    Adjacent versions with equal values are merged.
    """
    valid_df = history.filter(has_valid_bounds(spec)).select(*spec.columns)
    # Among versions with the same start, the longest always takes precedence.
    candidates = get_latest_per_key(
        valid_df, (*spec.key, spec.start), (spec.end, *precedence)
    )
    version = struct(spec.start, spec.end, *spec.values)
    entities = candidates.groupBy(*spec.key).agg(
        sort_array(collect_list(version), asc=False).alias("versions")
    )

    # The effective version can only change where a version starts, or just after one ends.
    starts = col("versions")[spec.start].cast("array<bigint>")
    exclusive_ends = transform("versions", lambda v: v[spec.end].cast("bigint") + 1)
    entities = entities.withColumn(
        "edges", sort_array(array_union(starts, exclusive_ends))
    )

    def build_segment(boundary: Column, index: Column) -> Column:
        covering_versions = F.filter(
            "versions", lambda v: boundary.between(v[spec.start], v[spec.end])
        )
        segment_end = get("edges", index + 1) - 1
        effective_version = get(covering_versions, 0)
        return struct(
            boundary.alias("since"),
            segment_end.alias("until"),
            effective_version.alias("ruler"),
        )

    segments = entities.select(*spec.key, inline(transform("edges", build_segment)))
    resolved_df = segments.filter(isnotnull("ruler")).select(
        *spec.key,
        *[col("ruler")[name].alias(name) for name in spec.values],
        col("since").cast(history.schema[spec.start].dataType).alias(spec.start),
        col("until").cast(history.schema[spec.end].dataType).alias(spec.end),
    )
    return merge_adjacent(resolved_df, spec)


def combine_histories(spec: Scd2Spec, **histories: DataFrame) -> DataFrame:
    """Combine histories into spans split at every version boundary, omitting uncovered spans.

    Each history must be non-overlapping and contain the key, the bounds and its value columns. The
    values are returned as a struct named after the history, which is null where it has a gap.
    """
    start = col(spec.start).cast("bigint")
    end = col(spec.end).cast("bigint")
    boundary_dfs = []
    for name, history in histories.items():
        values = struct(*history.drop(*spec.key, spec.start, spec.end).columns)
        # Where one version starts as another ends, max() picks the struct with non-null values.
        state = struct(when(col("_edge") == start, values).alias("values"))
        exploded_df = history.withColumn("_edge", explode(array(start, end + 1)))
        boundary_dfs.append(exploded_df.select(*spec.key, "_edge", state.alias(name)))
    all_boundaries = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), boundary_dfs
    )
    state_aggregates = [F.max(name).alias(name) for name in histories]
    change_points = all_boundaries.groupBy(*spec.key, "_edge").agg(*state_aggregates)

    entity_window = Window.partitionBy(*spec.key).orderBy("_edge")
    spans = change_points.withColumns(
        {
            "_until": lead("_edge").over(entity_window) - 1,
            **{
                name: last(name, ignorenulls=True).over(entity_window)["values"]
                for name in histories
            },
        }
    )
    period_type = next(iter(histories.values())).schema[spec.start].dataType
    return spans.filter(~all_of(map(isnull, histories))).select(
        *spec.key,
        col("_edge").cast(period_type).alias(spec.start),
        col("_until").cast(period_type).alias(spec.end),
        *histories,
    )


def join_point_in_time(
    facts: DataFrame, history: DataFrame, spec: Scd2Spec
) -> DataFrame:
    """Left join each fact to the version in effect during its period.

    The history must be non-overlapping. This is an equi-join on the key with a range filter.
    """
    range_condition = col(spec.period).between(col(spec.start), col(spec.end))
    key_aliases = {name: f"_version_{name}" for name in spec.key}
    key_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    versions = history.select(*spec.columns).withColumnsRenamed(key_aliases)
    return facts.join(versions, [*key_conditions, range_condition], "left").drop(
        *key_aliases.values()
    )
