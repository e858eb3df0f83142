"""Tests for the restartable player ledger, running totals and league report jobs."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from annals.errors import IntegrityError
from annals.plans.games import report
from annals.plans.games.form import best_90_game_stretch
from annals.plans.games.leaders import top_team_by_wins
from annals.plans.games.model import read_box_scores
from annals.plans.games.report import ANSWER_SCHEMA, ReportOptions, run_league_report
from annals.plans.games.scoring import named_player_longest_streak
from annals.plans.games.sql import GAME_TOTALS_BY_GRAIN
from annals.plans.games.totals import RunningTotals
from annals.plans.players.ledger import PlayerLedger, catch_up_ledger
from annals.plans.players.model import with_years_as_text
from annals.plans.players.sql import PLAYER_STATE_BACKFILL
from annals.sources.csv import read_csv
from annals.sources.inputs import loaded_since, read_input
from annals.streaming.sql import STREAM_GAME_TOTALS
from annals.views import find_stored_tables
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    write_inputs,
)

# Each game is (season, home team ID, home win flag, points scored by Ann, Bo and Cy).
SIX_GAMES = [
    (2019, 1, 1, (12, 2, 30)),
    (2019, 2, 0, (10, 2, 9)),
    (2019, 2, 1, (15, 2, 0)),
    (2020, 2, 0, (None, 2, 5)),
    (2020, 2, 1, (20, 2, 5)),
    (2020, 2, 0, (11, 2, 5)),
]
PLAYERS = [
    {"player_id": 10, "player_name": "Ann", "team_id": 1},
    {"player_id": 11, "player_name": "Bo", "team_id": 1},
    {"player_id": 20, "player_name": "Cy", "team_id": 2},
]


def crash(*_):
    raise Interrupted


@pytest.fixture
def league_dir(spark, tmp_path):
    games, lines = [], []
    for game_id, (season, home_id, home_wins, points) in enumerate(SIX_GAMES, 1):
        games.append(
            (
                game_id,
                date(season, 11, game_id),
                season,
                home_id,
                3 - home_id,
                home_wins,
            )
        )
        game_fields = {"game_id": game_id, "loaded_at": datetime(season, 12, 1)}
        lines += [
            {**game_fields, **player, "pts": pts}
            for player, pts in zip(PLAYERS, points)
        ]
    teams = [(1, "Owls"), (2, "Elks")]
    players = [("Ann", 2019, True), ("Ann", 2020, False)]
    return write_inputs(
        tmp_path / "league",
        games=games,
        game_details=lines,
        teams=teams,
        players=players,
    )


def test_league_report_matches_expected_results(spark, league_dir, folder):
    report_df = run_league_report(
        spark, league_dir, folder, ReportOptions("Ann", stretch_games=3)
    )
    expected = [
        ("top_team_by_wins", 1, None, None, 4),
        ("top_player_for_team", 1, 10, None, 68),
        ("top_player_in_season", None, 20, 2019, 39),
        ("best_90_game_stretch", 1, None, None, 2),
        ("named_player_longest_streak", None, None, None, 3),
    ]
    assert_rows_equal(report_df, expected)
    assert_rows_equal(
        read_csv(spark, f"{folder}/league_report_csv/*", ANSWER_SCHEMA), expected
    )

    unknown_player_df = run_league_report(
        spark, league_dir, folder, ReportOptions("ann", stretch_games=3)
    )
    assert_rows_equal(unknown_player_df, expected[:4])
    all_reports_df = find_stored_tables(spark, folder)["league_report"].read()
    assert_rows_equal(
        all_reports_df.groupBy("player_name").count(), [("Ann", 5), ("ann", 4)]
    )


def test_queries_also_count_home_wins_and_streak_ending_game(spark, league_dir):
    top_teams = [("all", 1, "Owls", 4), ("home", 2, "Elks", 2)]
    assert_rows_equal(top_team_by_wins(spark, league_dir), top_teams)
    assert_rows_equal(
        best_90_game_stretch(spark, league_dir, 3), [("all", 1, 2), ("home", 2, 2)]
    )
    assert_rows_equal(
        named_player_longest_streak(spark, league_dir, "Ann"), [("Ann", 1, 3, 4)]
    )


def test_report_restart_reuses_ledger_and_totals(
    spark, awkward_dir, folder, monkeypatch
):
    options = ReportOptions("Vorlan Ketheby")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(report, "answers", crash)
        run_league_report(spark, awkward_dir, folder, options)
    mtimes_before = get_file_mtimes(folder)

    assert run_league_report(spark, awkward_dir, folder, options).count() == 5
    written_files = get_file_mtimes(folder).items() - mtimes_before.items()
    assert all(
        "league_report" in path.relative_to(folder).parts[0]
        for path, _ in written_files
    )
    tables = find_stored_tables(spark, folder)
    ledger_df = with_years_as_text(tables["player_ledger"].read())
    assert_matches_sql(ledger_df, awkward_dir, PLAYER_STATE_BACKFILL)
    assert_matches_sql(tables["game_totals"].read(), awkward_dir, GAME_TOTALS_BY_GRAIN)


def test_report_rejects_changed_inputs(spark, league_dir, folder):
    run_league_report(spark, league_dir, folder, ReportOptions("Ann"))
    mtimes_before = get_file_mtimes(folder)
    write_inputs(Path(league_dir), games=[])
    with pytest.raises(IntegrityError, match="other input files"):
        run_league_report(spark, league_dir, folder, ReportOptions("Bo"))
    assert get_file_mtimes(folder) == mtimes_before


def test_missing_input_fails_before_writing(spark, tmp_path, folder):
    incomplete_dir = write_inputs(
        tmp_path / "inputs", players=[], games=[], game_details=[]
    )
    with pytest.raises(IntegrityError, match="teams"):
        run_league_report(spark, incomplete_dir, folder, ReportOptions("Ann"))
    assert not Path(folder).exists()


def test_running_totals_recover_idempotently_from_failure_between_table_writes(
    spark, awkward_dir, folder, monkeypatch
):
    details_df, games_df = read_box_scores(spark, awkward_dir)
    is_new = loaded_since("2022-01-01")
    store = RunningTotals(spark, folder)
    store.add(details_df.filter(~is_new), games_df, "earlier")
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(store.totals, "publish", crash)
        store.add(details_df.filter(is_new), games_df, "new")
    for _ in range(2):
        store.add(details_df.filter(is_new), games_df, "new")
    assert_matches_sql(
        store.totals.read().drop("revision"), awkward_dir, STREAM_GAME_TOTALS
    )


def test_ledger_catch_up_recovers_from_partial_load(spark, awkward_dir, folder):
    players_df = read_input(spark, awkward_dir, "players")
    catch_up_ledger(players_df, folder, 2020).stage_year(
        players_df.filter("is_active"), 2021
    )
    ledger = catch_up_ledger(players_df, folder, 2022)
    assert [load.scope for load in ledger.loads()] == [
        "1996..2020",
        "2021..2021",
        "2022..2022",
    ]
    ledger.load_year(players_df, 2021)
    assert_matches_sql(
        with_years_as_text(ledger.read()), awkward_dir, PLAYER_STATE_BACKFILL
    )


def test_ledger_load_requires_previous_year(spark, awkward_dir, folder):
    players_df = read_input(spark, awkward_dir, "players")
    ledger = PlayerLedger(spark, folder)
    ledger.seed(players_df, 1996)
    with pytest.raises(IntegrityError, match="cannot load 1998 without 1997"):
        ledger.load_year(players_df, 1998)


def test_single_year_ledger_allows_reseed_but_not_incremental_reload(
    spark, awkward_dir, folder
):
    players_df = read_input(spark, awkward_dir, "players")
    ledger = PlayerLedger(spark, folder)
    ledger.seed(players_df, 2000)
    seeded_df = ledger.read()
    with pytest.raises(IntegrityError, match="cannot load 2000 without 1999"):
        ledger.load_year(players_df, 2000)
    ledger.seed(players_df, 2000)
    assert_rows_equal(ledger.read(), seeded_df)
