"""Streaming jobs that update the film tables from credits and corrections."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from annals.operators.latest import get_latest_per_key
from annals.operators.sequences import collapse_value_runs
from annals.operators.timeline import Timeline
from annals.plans.films.corrections import CREDIT_KEY, REJECTED_CHANGES, is_valid_change
from annals.plans.films.model import (
    ACTORS,
    LAST_YEAR,
    build_actor_snapshot,
    build_actor_versions,
    to_credits,
    filter_credits_in_scope,
    summarize_snapshots,
)
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import new_scratch_path
from annals.sources.loads import TableSpec
from annals.sources.tables import Table
from annals.streaming.job import AggregatingJob, RecomputingJob
from annals.streaming.replay import replay


@dataclass
class ActorSnapshots(RecomputingJob):
    """Maintains each actor's cumulative snapshot for ``year``, inserting late credits in order."""

    source = "actor_films"
    columns = ("actorid", "year", "actor", "film", "filmid", "votes", "rating")
    seen = TableSpec(
        "seen_credits",
        """actorid string, year int, actor string, film string, film_id string, votes int,
        rating float""",
        bucket_by="actorid",
    )
    output = TableSpec("live_actors", ACTORS.schema, upsert_key=("actorid",))

    year: int = LAST_YEAR

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_credits_in_scope(to_credits(stream_df), last=self.year)

    def derive(self, facts_df: DataFrame) -> DataFrame:
        return build_actor_snapshot(facts_df, self.year)


@dataclass
class ActorHistory(RecomputingJob):
    """Maintains SCD2 actor history as of ``year``. Late credits may split, merge or relabel rows."""

    source = "actor_films"
    columns = ("actorid", "year", "rating")
    seen = TableSpec(
        "seen_actor_years",
        "actorid string, year int, total double, rated bigint",
        bucket_by="actorid",
    )
    output = TableSpec(
        "live_actor_history",
        "actorid string, start_year int, end_year int, quality_class string, is_active boolean",
        upsert_key=("actorid",),
    )

    year: int = LAST_YEAR

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_credits_in_scope(stream_df, last=self.year)

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        by_actor_year = batch_df.groupBy("actorid", "year")
        return by_actor_year.agg(
            expr("sum(rating) AS total"), expr("count(rating) AS rated")
        )

    def derive(self, facts_df: DataFrame) -> DataFrame:
        # An actor has at most one row per year and batch, so all steps share one shuffle by actor.
        by_actor_year = facts_df.repartition("actorid").groupBy("actorid", "year")
        avg_ratings_df = by_actor_year.agg(
            expr("try_divide(sum(total), sum(rated)) AS rating")
        )
        return build_actor_versions(
            avg_ratings_df.selectExpr("*", "string(NULL) AS actor"), self.year
        )


class CreditHistory(RecomputingJob):
    """Maintains the SCD2 history of each credit's year and rating, from changes in any order.

    For changes with the same timestamp, the last to arrive wins. Invalid changes are quarantined.
    The table also stores the intervals in which a credit was deleted; ``versions`` excludes them.
    """

    source = "actor_film_changes"
    seen = TableSpec(
        "seen_changes",
        """actorid string, filmid string, changed_at timestamp_ntz, change_id bigint, op string,
        year int, rating float""",
        bucket_by="filmid",
    )
    output = TableSpec(
        "credit_history",
        """actorid string, filmid string, valid_from timestamp_ntz, valid_to timestamp_ntz,
        op string, year int, rating float, ended_by string""",
        upsert_key=CREDIT_KEY,
    )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        quarantine = Table(self.spark, self.folder, REJECTED_CHANGES)
        is_valid = is_valid_change()
        run_concurrently(
            self.spark,
            partial(quarantine.append, batch_df.filter(~is_valid), tag),
            partial(super().apply, batch_df.filter(is_valid), tag),
        )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        changes_df = batch_df.select(self.facts.schema.names)
        return get_latest_per_key(
            changes_df, [*CREDIT_KEY, "changed_at"], ["change_id"]
        )

    def derive(self, facts_df: DataFrame) -> DataFrame:
        timeline = Timeline.of_reduced(
            self.reduce(facts_df), facts_df, CREDIT_KEY, ["changed_at"]
        )
        return collapse_value_runs(timeline, ["op", "year", "rating"]).selectExpr(
            "*",
            "run_start AS valid_from",
            "next.at AS valid_to",
            "next.value.op AS ended_by",
        )

    def versions(self) -> DataFrame:
        """Return the validity intervals in which each credit existed. ``valid_to`` is exclusive."""
        return self.table.read().filter("op = 'upsert'").drop("op")


@dataclass
class LoadLateness(AggregatingJob):
    """Counts total, invalid and late credits (those for an earlier year) per load month.

    ``restate_from_year`` is the earliest stored year invalidated by that month's credits.
    """

    source = "actor_films"
    columns = ("actorid", "year", "loaded_at")
    output = TableSpec(
        "load_lateness",
        """load_month date, loaded_rows bigint, unusable_rows bigint, late_rows bigint,
        restate_from_year int""",
        upsert_key=("load_month",),
    )

    # One partition is enough: each task pre-aggregates to one row per month, and months are few.
    state_partitions: int | None = 1

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        credits_df = stream_df.selectExpr(
            "trunc(loaded_at, 'month') AS load_month",
            "actorid IS NULL OR year IS NULL AS is_unusable",
            "if(actorid IS NOT NULL AND year < year(loaded_at), year, NULL) AS late_year",
        )
        return credits_df.groupBy("load_month").agg(
            expr("count(*) AS loaded_rows"),
            expr("count_if(is_unusable) AS unusable_rows"),
            expr("count(late_year) AS late_rows"),
            expr("min(late_year) AS restate_from_year"),
        )


def stream_actor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all credits in batches, and return each actor's current snapshot."""
    job = ActorSnapshots(spark, new_scratch_path(spark, "stream"))
    replay(job, data_dir)
    return summarize_snapshots(job.table.read()).drop("current_year")


def stream_actors_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all credits in batches, and return the SCD2 actor history."""
    job = ActorHistory(spark, new_scratch_path(spark, "stream"))
    replay(job, data_dir)
    return job.table.read()


def stream_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all corrections in batches, and return each credit's year and rating history."""
    job = CreditHistory(spark, new_scratch_path(spark, "stream"))
    replay(job, data_dir)
    return job.versions()


def stream_load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all credits in batches, and return monthly late counts and earliest affected year."""
    job = LoadLateness(spark, new_scratch_path(spark, "stream"))
    replay(job, data_dir)
    return job.table.read()
