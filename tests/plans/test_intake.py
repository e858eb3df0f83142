"""Tests for CSV feed ingestion and full-table CSV imports. All input lines are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from annals.errors import IntegrityError
from annals.plans.intake import sql
from annals.plans.intake.feeds import (
    GAMES_FEED,
    PLAYERS_FEED,
    game_details_csv_load,
    load_feed,
    players_csv_load,
    store_games,
    upsert_games,
)
from annals.plans.intake.tables import LEAGUE_TABLES, import_csv, import_league
from annals.plans.quality.audits import domain_violations
from annals.sources.csv import write_csv
from annals.sources.inputs import SCHEMAS, validate_inputs, read_input
from annals.sources.tables import Table
from tests.support import assert_matches_sql, assert_rows_equal, get_file_mtimes


@pytest.fixture
def lines(spark, awkward_dir):
    return read_input(spark, awkward_dir, "csv_lines")


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "query, expected",
    [
        (game_details_csv_load, sql.PARSED_BOX_SCORE_LINES),
        (players_csv_load, sql.PARSED_PLAYER_LINES),
    ],
    ids=["game_details", "players"],
)
def test_each_line_is_parsed_or_rejected_with_reason(
    spark, request, query, expected, data
):
    data_dir = request.getfixturevalue(data)
    loaded_df = query(spark, data_dir)
    assert_matches_sql(loaded_df.drop("reason"), data_dir, expected)
    statuses_df = loaded_df.selectExpr("accepted", "reason <> ''").distinct()
    assert_rows_equal(statuses_df, [(True, None), (False, True)])


def test_repeated_loads_store_each_line_exactly_once(spark, lines, folder):
    load_feed(lines.filter("line_no < 40"), PLAYERS_FEED, folder)
    load_feed(lines, PLAYERS_FEED, folder)
    load_feed(lines, PLAYERS_FEED, folder)
    valid_df = Table(spark, folder, PLAYERS_FEED.records).read()
    rejected_df = Table(spark, folder, PLAYERS_FEED.quarantine).read()
    source_df = lines.filter("feed = 'players' AND line_no > 1")
    assert_rows_equal(
        valid_df.select("line_id").union(rejected_df.select("line_id")), source_df
    )
    assert_rows_equal(
        rejected_df.drop("reason"), source_df.join(valid_df, "line_id", "left_anti")
    )


def test_strict_load_reports_first_invalid_line_and_writes_nothing(lines, folder):
    with pytest.raises(IntegrityError, match=r"players\.csv, line \d+: "):
        load_feed(lines, PLAYERS_FEED, folder, strict=True)
    assert not Path(folder).exists()


def test_games_upsert_is_idempotent_when_replaying_old_lines(
    spark, awkward_dir, lines, folder
):
    table = store_games(read_input(spark, awkward_dir, "games"), folder)
    upsert_games(lines, folder)
    rejected_df = Table(spark, folder, GAMES_FEED.quarantine).read()
    upsert_games(lines.filter("line_no < 40"), folder)
    expected_sql = f"SELECT * EXCLUDE (origin) FROM ({sql.GAMES_CSV_UPSERT})"
    assert_matches_sql(table.read().drop("line_id"), awkward_dir, expected_sql)
    assert_rows_equal(Table(spark, folder, GAMES_FEED.quarantine).read(), rejected_df)
    with pytest.raises(IntegrityError, match="games: repeated key at game_id="):
        table.upsert(table.read().union(table.read()))


def test_csv_export_import_round_trip(spark, small_dir, tmp_path, folder):
    details_df = read_input(spark, small_dir, "game_details").drop(
        "loaded_at", "remark"
    )
    write_csv(details_df, str(tmp_path / "csv"))
    import_csv(spark, "game_details", str(tmp_path / "csv"), folder)
    validate_inputs(spark, folder, "game_details")
    imported_df = read_input(spark, folder, "game_details")
    assert_rows_equal(
        details_df, imported_df.filter("loaded_at IS NOT NULL AND remark IS NULL")
    )


def test_league_import_validates_all_headers_first_and_is_resumable(
    spark, tmp_path, folder
):
    source_dir = tmp_path / "delivery"
    source_dir.mkdir()

    def write_source_csv(name, *records, columns=slice(None)):
        header = ",".join(StructType.fromDDL(SCHEMAS[name]).names[columns])
        (source_dir / f"{name}.csv").write_text("\n".join([header, *records]))

    for name in LEAGUE_TABLES:
        write_source_csv(name)
    write_source_csv("teams", columns=slice(2))
    with pytest.raises(IntegrityError, match="lacks the columns .'city'."):
        import_league(spark, str(source_dir), folder)
    assert get_file_mtimes(folder) == {}

    write_source_csv("teams", '7,"",NULL', ",,")
    write_source_csv("games", "1,2020-01-02 or so,2019,7,8,1")
    with pytest.raises(PySparkException, match="is no date"):
        import_league(spark, str(source_dir), folder)
    write_source_csv("games", "1,1970-01-03,2019,7,8,1")
    totals_df = import_league(spark, str(source_dir), folder).filter(
        "column_name = 'game_date_est'"
    )
    assert_rows_equal(totals_df, [("games", "game_date_est", 1, 0, 1, 2)])
    mtimes_before = get_file_mtimes(folder)
    import_league(spark, str(source_dir), folder)
    assert get_file_mtimes(folder) == mtimes_before
    assert_rows_equal(
        read_input(spark, folder, "teams"), [(7, "", "NULL"), (None, None, None)]
    )


def test_strict_domain_audit_reports_unknown_label(spark, awkward_dir, empty_dir):
    assert domain_violations(spark, empty_dir, strict=True).isEmpty()
    with pytest.raises(
        IntegrityError, match="players_scd: unknown label '' .* of contract_type"
    ):
        domain_violations(spark, awkward_dir, strict=True)
