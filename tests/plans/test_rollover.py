"""Tests for season rollover with synthetic batches, including a crash and retry."""

from __future__ import annotations

from datetime import date

import pytest

from annals.errors import IntegrityError
from annals.plans.games.totals import game_totals
from annals.plans.intake import rollover
from annals.plans.intake.rollover import LeagueWarehouse
from annals.sources.inputs import read_input
from annals.views import find_stored_tables
from tests.support import Interrupted, assert_rows_equal, write_inputs

RAW_BATCH = [
    ("games", "1,2023-11-01,2023,7,8,0"),
    ("games", "not a game"),
    ("game_details", "1,8,Elk City,20,Cy,5"),
    ("players", "Ann,2023,no"),
]


def crash(*_):
    raise Interrupted


@pytest.mark.parametrize("stopped_at", ["totals", "games"])
def test_game_correction_reassigns_existing_lines_exactly_once(
    spark, tmp_path, folder, monkeypatch, stopped_at
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        games=[
            (1, date(2022, 11, 1), 2022, 7, 8, 1),
            (2, date(2022, 11, 2), 2022, 7, 8, 1),
        ],
        game_details=[(1, 7, None, 10, "Ann", 12), (2, 7, None, 11, "Bo", 3)],
        teams=[(7, "Owls"), (8, "Elks")],
        players=[("Ann", 2022, True)],
        csv_lines=[
            (n, feed, feed, n, line) for n, (feed, line) in enumerate(RAW_BATCH, 2)
        ],
    )
    league = LeagueWarehouse(spark, folder)
    batch = read_input(spark, input_dir, "csv_lines")
    league.initialize(input_dir, 2022)
    with pytest.raises(IntegrityError, match="without the ledger of 2023"):
        league.roll_over(batch, 2024)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(getattr(league, stopped_at), "publish", crash)
        league.roll_over(batch, 2023)

    expected_changes = [
        ("player_season", 10, None, 2022, "deleted", 12, None, 1, None, None, None),
        ("player_season", 10, None, 2023, "inserted", None, 12, None, 0, None, None),
        ("player_season", 20, None, 2023, "inserted", None, 5, None, 1, None, None),
        ("player_team", 10, 7, None, "updated", 12, 12, 1, 0, None, None),
        ("player_team", 20, 8, None, "inserted", None, 5, None, 1, None, None),
        ("team", None, 7, None, "updated", 15, 15, 2, 1, 2, 1),
        ("team", None, 8, None, "inserted", None, 5, None, 1, None, 1),
    ]
    for _ in range(2):
        assert_rows_equal(league.roll_over(batch, 2023), expected_changes)
    expected_totals = game_totals(
        league.lines.read(), league.games.read(), league.teams.read()
    )
    assert_rows_equal(league.totals.read(), expected_totals)
    assert_rows_equal(
        league.ledger.read(2023).select("yearly_active_state"), [("Retired",)]
    )
    quarantine = find_stored_tables(spark, folder)["games_quarantine"].read()
    assert_rows_equal(quarantine.select("line"), [("not a game",)])


def test_only_season_change_recomputes_career_totals(
    spark, tmp_path, folder, monkeypatch
):
    corrections = ["1,2022-11-01,2022,7,8,0", "3,2023-11-01,2023,7,8,1"]
    input_dir = write_inputs(
        tmp_path / "inputs",
        games=[
            (game_id, date(2022, 11, game_id), 2022, 7, 8, 1)
            for game_id in (1, 2, 3, 4)
        ],
        game_details=[
            (1, 7, None, 10, "Ann", None),
            (2, 7, None, 10, "Anne", 4),
            (3, 7, None, None, "Zed", 5),
            (4, 7, None, None, "Bo", None),
        ],
        teams=[(7, "Owls"), (8, "Elks")],
        players=[("Ann", 2022, True)],
        csv_lines=[
            (n, "games", "games", n, line) for n, line in enumerate(corrections, 2)
        ],
    )
    league = LeagueWarehouse(spark, folder)
    recomputed_game_ids = set()
    league.initialize(input_dir, 2022)

    def game_totals_spy(lines, games, teams):
        recomputed_game_ids.update(line.game_id for line in lines.collect())
        return game_totals(lines, games, teams)

    monkeypatch.setattr(rollover, "game_totals", game_totals_spy)
    league.roll_over(read_input(spark, input_dir, "csv_lines"), 2023)
    assert recomputed_game_ids == {1, 3, 4}
    expected_totals = game_totals(
        league.lines.read(), league.games.read(), league.teams.read()
    )
    assert_rows_equal(league.totals.read(), expected_totals)
