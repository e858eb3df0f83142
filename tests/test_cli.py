"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import re

import pytest

from annals.catalog import QUERIES
from annals.cli import main
from annals.plans.films.corrections import CreditStore
from annals.plans.films.sql import ACTOR_FILMS_MERGE_CHANGES
from annals.plans.games.sql import SEASON_STANDINGS
from annals.plans.intake.sql import GAMES_CSV_UPSERT
from annals.plans.models.store import StoredModel
from annals.sources.csv import read_csv
from annals.sources.inputs import read_input
from annals.streaming.sql import STREAM_GAME_TOTALS, STREAM_SCORING_STREAKS
from annals.views import register_views, find_stored_tables
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def annals(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_list_describes_every_query(annals, capsys):
    assert annals("list") == 0
    listing = capsys.readouterr().out
    assert re.findall(r"^  (\w+).*\n {6}\S.*\.$", listing, re.MULTILINE) == list(
        QUERIES
    )
    assert "players_scd_as_of [season=2020]" in listing


def test_csv_import_and_history_restatement(annals, spark, tmp_path, folder):
    header = "Actor,ActorId,Film,Year,Votes,Rating,FilmID,loaded_at\n"
    (tmp_path / "films.csv").write_text(
        f"{header}Sam,a1,Dawn,2019,10,8.5,f1,2019-05-01\n"
    )
    (tmp_path / "late.csv").write_text(
        f"{header}Sam,a1,Dusk,2021,20,6.0,f2,2023-01-01\n"
    )
    input_dir = tmp_path / "inputs"
    late_dir = tmp_path / "late"
    export_dir = tmp_path / "export"

    assert annals("import-csv", "actor_films", tmp_path / "films.csv", input_dir) == 0
    assert annals("film-warehouse", input_dir, folder, "--target-year", 2021) == 0
    assert annals("import-csv", "actor_films", tmp_path / "late.csv", late_dir) == 0
    read_input(spark, late_dir, "actor_films").write.parquet(
        f"{input_dir}/actor_films.parquet", "append"
    )
    assert annals("verify-films", input_dir, folder) == 1
    assert annals("restate-films", input_dir, folder, "--late-from", "2022-01-01") == 0
    assert annals("verify-films", input_dir, folder) == 0

    statement = "SELECT quality_class, is_active, start_year FROM actor_history"
    assert (
        annals("sql", statement, folder, "--output", export_dir, "--format", "csv.gz")
        == 0
    )
    assert_rows_equal(
        read_csv(
            spark,
            str(export_dir),
            "quality_class string, is_active boolean, start_year int",
        ),
        [("star", True, 2019), ("star", False, 2020), ("bad", True, 2021)],
    )
    assert register_views(spark, str(input_dir)) == ["actor_films"]


def test_league_report_updates_stale_ledger(annals, spark, small_dir, folder, capsys):
    assert annals("player-ledger", small_dir, folder, "--target-year", 2021) == 0
    assert annals("league-report", small_dir, folder, "--player", "Vorlan Ketheby") == 0
    assert "named_player_longest_streak" in capsys.readouterr().out
    expected_tables = ["game_totals", "league_report", "player_ledger", "team_games"]
    assert register_views(spark, folder) == expected_tables
    assert_rows_equal(
        spark.sql("SELECT min(year), max(year) FROM player_ledger"), [(1996, 2022)]
    )


@pytest.mark.parametrize(
    "command, table",
    [
        ("correct-credits --warehouse-year 1971", "actor_history"),
        ("film-star --target-year 1971", "fact_credit"),
        ("history-reports --film-years 2000 2001", "quality_class_census"),
        ("roll-over --season 1997", "moved_totals"),
    ],
)
def test_job_writes_tables_for_empty_input(
    annals, spark, empty_dir, folder, command, table
):
    name, *options = command.split()
    assert annals(name, empty_dir, folder, *options) == 0
    assert find_stored_tables(spark, folder)[table].read().isEmpty()


def test_missing_files_and_snapshots_exit_with_code_1(annals, tmp_path, folder):
    assert annals("import-league", tmp_path, folder) == 1
    assert annals("rebuild-history", folder, "--as-of", 2020) == 1


def test_correct_credits_then_compact(annals, spark, small_dir, folder, capsys):
    assert annals("correct-credits", small_dir, folder) == 0
    assert annals("compact", folder) == 0
    superseded = re.findall(r"/credits/\d+_([a-z]+)", capsys.readouterr().out)
    assert superseded == ["replace", "upsert"]
    assert_matches_sql(
        CreditStore(spark, folder).current(), small_dir, ACTOR_FILMS_MERGE_CHANGES
    )


def test_invalid_feed_exits_with_code_1_in_strict_mode(
    annals, spark, small_dir, folder, caplog
):
    assert annals("load-feed", small_dir, folder, "--feed", "players", "--strict") == 1
    assert ".csv, line " in caplog.text
    assert annals("load-feed", small_dir, folder, "--feed", "players") == 0
    assert register_views(spark, folder) == ["players_quarantine", "players_records"]


def test_upsert_games(annals, spark, small_dir, folder):
    assert annals("upsert-games", small_dir, folder) == 0
    expected_sql = f"SELECT * EXCLUDE (origin) FROM ({GAMES_CSV_UPSERT})"
    games = find_stored_tables(spark, folder)["games"].read()
    assert_matches_sql(games.drop("line_id"), small_dir, expected_sql)


def test_add_totals_is_idempotent_per_tag(annals, spark, small_dir, folder):
    for _ in range(2):
        assert annals("add-totals", small_dir, folder, "--tag", "2023-01-15") == 0
    totals = find_stored_tables(spark, folder)["running_totals"].read()
    assert_matches_sql(totals.drop("revision"), small_dir, STREAM_GAME_TOTALS)


def test_train_saves_model_and_prints_metrics(annals, spark, small_dir, folder, capsys):
    assert annals("train", small_dir, folder, "--model", "actor-rating") == 0
    assert "predicted_class" in capsys.readouterr().out
    assert StoredModel(spark, f"{folder}/actor-rating").metrics.read().count() == 4


def test_stream_processes_available_data_and_stops(
    annals, spark, small_dir, tmp_path, folder
):
    landing_dir = str(tmp_path / "landing")
    read_input(spark, small_dir, "game_details").write.parquet(landing_dir)
    with pytest.raises(SystemExit, match="needs --games-dir"):
        annals("stream", "scoring_streaks", landing_dir, folder)
    assert (
        annals(
            "stream", "scoring_streaks", landing_dir, folder, "--games-dir", small_dir
        )
        == 0
    )
    streaks = find_stored_tables(spark, folder)["scoring_streaks"].read()
    assert_matches_sql(streaks, small_dir, STREAM_SCORING_STREAKS)


def test_stream_accepts_job_options(annals, spark, small_dir, tmp_path, folder):
    landing_dir = str(tmp_path / "landing")
    read_input(spark, small_dir, "games").write.parquet(landing_dir)
    assert (
        annals("stream", "team_form", landing_dir, folder, "--set", "stretch_games=5")
        == 0
    )
    team_form = find_stored_tables(spark, folder)["team_form"].read()
    assert_rows_equal(team_form.selectExpr("max(stretch_games)"), [(5,)])


def test_query_writes_full_result(annals, spark, small_dir, folder):
    assert annals("query", "season_standings", small_dir, "--output", folder) == 0
    assert_matches_sql(spark.read.parquet(folder), small_dir, SEASON_STANDINGS)


def test_query_validates_and_applies_options(annals, spark, small_dir, folder):
    command = ["query", "players_scd_as_of", small_dir, "--output", folder, "--set"]
    with pytest.raises(SystemExit, match="has no option 'year'"):
        annals(*command, "year=2005")
    with pytest.raises(SystemExit, match="takes a value like 2020, not 'last'"):
        annals(*command, "season=last")
    assert annals(*command, "season=2005") == 0
    assert_rows_equal(
        spark.read.parquet(folder).selectExpr("max(end_season)"), [(2005,)]
    )
