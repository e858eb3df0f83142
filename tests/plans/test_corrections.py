"""Tests for correcting credits, box scores and contracts, and quarantining invalid records."""

from __future__ import annotations

from datetime import datetime

from annals.plans.films.corrections import (
    CreditStore,
    apply_corrections,
    initialize_warehouse,
)
from annals.plans.films.model import to_credits
from annals.plans.films.sql import ACTOR_FILMS_MERGE_CHANGES, INVALID_CHANGES
from annals.plans.films.warehouse import FilmWarehouse
from annals.plans.games.box_scores import UNIDENTIFIED_LINES, store_clean_lines
from annals.plans.games.sql import LINES_WITHOUT_PLAYER
from annals.plans.players.contracts import REJECTED_CONTRACTS, store_repaired_contracts
from annals.plans.players.sql import INVALID_VERSIONS
from annals.sources.inputs import SCHEMAS, read_input
from annals.sources.tables import Table
from tests.support import assert_matches_sql, assert_rows_equal, create_dataframe


def test_applying_changes_is_idempotent_and_order_independent(
    spark, awkward_dir, folder
):
    changes_df = read_input(spark, awkward_dir, "actor_film_changes")
    store = CreditStore(spark, folder)
    store.initialize(read_input(spark, awkward_dir, "actor_films"))
    store.apply(changes_df.filter("op = 'delete'"))
    store.apply(changes_df)
    store.apply(changes_df.filter("op = 'upsert' AND change_id < 100"))
    assert_matches_sql(store.current(), awkward_dir, ACTOR_FILMS_MERGE_CHANGES)
    assert_matches_sql(store.rejected.read(), awkward_dir, INVALID_CHANGES)


def test_quarantines_full_box_score_rows_with_missing_player(
    spark, awkward_dir, folder
):
    store_clean_lines(read_input(spark, awkward_dir, "game_details"), folder)
    unidentified_df = Table(spark, folder, UNIDENTIFIED_LINES).read()
    assert_matches_sql(unidentified_df, awkward_dir, LINES_WITHOUT_PLAYER)


def test_quarantines_full_contract_rows_with_invalid_bounds(spark, awkward_dir, folder):
    store_repaired_contracts(read_input(spark, awkward_dir, "players_scd"), folder)
    rejected_df = Table(spark, folder, REJECTED_CONTRACTS).read()
    assert_matches_sql(rejected_df, awkward_dir, INVALID_VERSIONS)


def test_corrections_update_warehouse_and_delete_stale_rows(spark, folder):
    timestamp = datetime(2024, 1, 1)
    credits = [
        (None, actor, None, 2019, 1, "f", 9.0, timestamp)
        for actor in ("gone", "moved", "kept")
    ]
    changes = [
        {
            "change_id": 1,
            "changed_at": timestamp,
            "op": "delete",
            "actorid": "gone",
            "filmid": "f",
        },
        (2, timestamp, "upsert", None, "moved", None, 2021, 1, "f", 5.0),
    ]
    store = CreditStore(spark, folder)
    warehouse = FilmWarehouse(spark, folder, first_year=2019)
    store.initialize(create_dataframe(spark, SCHEMAS["actor_films"], credits))
    initialize_warehouse(store, warehouse, 2021)
    for _ in range(2):
        apply_corrections(
            store,
            warehouse,
            create_dataframe(spark, SCHEMAS["actor_film_changes"], changes),
        )
    assert warehouse.drift(to_credits(store.current())).isEmpty()
    assert_rows_equal(
        warehouse.actors.read().groupBy("actorid").count(), [("moved", 1), ("kept", 3)]
    )
