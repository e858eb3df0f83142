"""Maintain one current row per credit from a change data capture (CDC) feed of upserts and deletes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from annals.functions.conditions import all_not_null
from annals.operators.integrity import find_changed_rows
from annals.operators.joins import semi_join
from annals.operators.latest import get_latest_per_key
from annals.plans.films.model import LAST_YEAR, ACTOR_VERSIONING, to_credits
from annals.plans.films.warehouse import FilmWarehouse
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import SCHEMAS, read_input, with_sized_session
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

CREDIT_KEY = ("actorid", "filmid")
CREDIT_VALUES = ("actor", "film", "year", "votes", "rating")
OPERATIONS = ("upsert", "delete")

# One row per credit with its latest change metadata (null if never changed). Deleted credits are
# kept as tombstones so that an older, late-arriving upsert cannot restore them.
CREDITS = TableSpec(
    "credits",
    f"{SCHEMAS['actor_film_changes']}, is_initial boolean",
    upsert_key=CREDIT_KEY,
    bucket_by="actorid",
    gather_buckets=False,
)
REJECTED_CHANGES = TableSpec("rejected_changes", SCHEMAS["actor_film_changes"])


def is_valid_change() -> Column:
    """Check that a change has both IDs and a supported operation. Never evaluates to null."""
    return all_not_null(*CREDIT_KEY, "op") & col("op").isin(*OPERATIONS)


class CreditStore:
    """Tables for ``credits`` and ``rejected`` changes, stored under one directory."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.credits = Table(spark, base_dir, CREDITS)
        self.rejected = Table(spark, base_dir, REJECTED_CHANGES)

    def initialize(self, actor_films: DataFrame) -> None:
        """Write the most recently loaded record for each credit, dropping rows with null keys."""
        precedence = ["loaded_at", "votes", "rating", "year", "film", "actor"]
        latest_credits = get_latest_per_key(
            actor_films.filter(all_not_null(*CREDIT_KEY)), CREDIT_KEY, precedence
        )
        null_change_cols = dict.fromkeys(("change_id", "changed_at", "op"), lit(None))
        self.credits.replace(
            latest_credits.withColumns({**null_change_cols, "is_initial": lit(True)})
        )

    def apply(self, changes: DataFrame) -> None:
        """Merge a CDC batch into the credits table and quarantine invalid changes.

        The latest change per credit is kept, regardless of arrival order, duplicates or batch
        boundaries.
        """
        is_valid = is_valid_change()
        invalid_changes = changes.filter(~is_valid)
        valid_changes = changes.filter(is_valid).withColumn("is_initial", lit(False))

        def merge_changes(existing_credits: DataFrame) -> DataFrame:
            return get_latest_per_key(
                existing_credits.unionByName(valid_changes),
                CREDIT_KEY,
                precedence=["changed_at", "change_id"],
                is_initial=bool_or("is_initial"),
            )

        run_concurrently(
            changes.sparkSession,
            lambda: self.credits.merge(
                valid_changes.select(*CREDIT_KEY), merge_changes
            ),
            lambda: self.rejected.append_unseen(
                invalid_changes, invalid_changes.select("change_id")
            ),
        )

    def current(self, among: DataFrame | None = None) -> DataFrame:
        """Return non-deleted credits, optionally limited to the actors in ``among``.

        The ``origin`` column is 'kept', 'updated' or 'inserted'.
        """
        origin_expr = "if(op IS NULL, 'kept', if(is_initial, 'updated', 'inserted'))"
        current_credits = self.credits.read(among).filter(
            "op IS DISTINCT FROM 'delete'"
        )
        return current_credits.selectExpr(
            *CREDIT_KEY, *CREDIT_VALUES, f"{origin_expr} AS origin"
        )


def initialize_warehouse(
    store: CreditStore, warehouse: FilmWarehouse, year: int
) -> None:
    """Backfill snapshots and history from stored credits, skipping tables that contain ``year``."""
    credits = to_credits(store.current())
    loaders = {
        warehouse.actors: warehouse.backfill,
        warehouse.history: warehouse.backfill_history,
    }
    pending_loaders = [
        loader for table, loader in loaders.items() if year not in table.periods()
    ]
    run_concurrently(
        warehouse.spark, *[partial(loader, credits, year) for loader in pending_loaders]
    )


def apply_corrections(
    store: CreditStore, warehouse: FilmWarehouse, changes: DataFrame
) -> DataFrame:
    """Apply a CDC batch to the stored credits, restate the affected actors and return their IDs.

    Their snapshots and versions then match a full rebuild, and actors with no remaining credits
    are removed. No other actors' rows are written. Idempotent and safe to retry if interrupted.
    """
    store.apply(changes)
    affected_actors = materialize(
        changes.filter(is_valid_change()).select("actorid").distinct(), "restated"
    )
    affected_credits = materialize(
        to_credits(store.current(among=affected_actors)), "credits"
    )
    restatement_scope = affected_actors.withColumn(
        "restated_from", lit(warehouse.first_year)
    )
    warehouse.restate_actors(affected_credits, restatement_scope)
    return affected_actors


@with_sized_session("actor_films", "actor_film_changes")
def film_corrections_run(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Build the warehouse, apply corrections and return the versions that changed."""
    output_dir = new_scratch_path(spark, "films")
    store = CreditStore(spark, output_dir)
    warehouse = FilmWarehouse(spark, output_dir)
    store.initialize(read_input(spark, data_dir, "actor_films"))
    initialize_warehouse(store, warehouse, year)
    old_history = warehouse.history.read(year)
    affected_actors = apply_corrections(
        store, warehouse, read_input(spark, data_dir, "actor_film_changes")
    )
    diff_inputs = [
        semi_join(history, affected_actors)
        for history in (old_history, warehouse.history.read(year))
    ]
    return find_changed_rows(
        *diff_inputs, ["actorid", "start_year"], ["end_year", *ACTOR_VERSIONING.tracked]
    )


def actor_films_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial credits, apply the CDC feed and return the current credits."""
    store = CreditStore(spark, new_scratch_path(spark, "credits"))
    store.initialize(read_input(spark, data_dir, "actor_films"))
    store.apply(read_input(spark, data_dir, "actor_film_changes"))
    return store.current()
