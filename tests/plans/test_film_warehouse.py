"""The film warehouse's stored tables under reruns, stops and late credits."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from annals.errors import IntegrityError
from annals.operators.cumulative import cumulate_backfill
from annals.operators.scd import scd2_backfill
from annals.plans.films.bitemporal import get_history_known_in, build_bitemporal_history
from annals.plans.films.exports import export_history, export_snapshot, import_snapshot
from annals.plans.films.history import actors_scd_increment
from annals.plans.films.model import (
    CAREER_SPEC,
    ACTOR_VERSIONING,
    build_actor_snapshot,
    build_actor_versions,
    read_credits,
)
from annals.plans.films.warehouse import (
    FilmWarehouse,
    rebuild_history,
    run_film_warehouse,
)
from annals.runtime.session import settings
from annals.sources.inputs import loaded_since, read_input
from annals.sources.loads import LoadFolder
from tests.support import Interrupted, assert_rows_equal, get_file_mtimes, write_inputs

FIRST = 2017


@pytest.fixture
def credits(spark, awkward_dir):
    return read_credits(spark, awkward_dir)


@pytest.fixture
def warehouse(spark, folder):
    return FilmWarehouse(spark, folder, FIRST)


def assert_matches_rebuild(warehouse, credits):
    last_year = warehouse.actors.last_period()
    assert_rows_equal(
        warehouse.actors.read(),
        cumulate_backfill(credits, CAREER_SPEC, FIRST, last_year),
    )
    for year in warehouse.history.periods():
        expected_df = scd2_backfill(warehouse.actors.read(), ACTOR_VERSIONING, year)
        assert_rows_equal(warehouse.history.read(year), expected_df)


def test_incremental_scd_matches_expected_history(spark, tmp_path):
    ratings = {
        ("A", "Sam"): [(2018, 8.5), (2018, 9.0), (2019, 8.5), (2021, 6.0)],
        ("B", "Sam"): [(2019, 8.0), (2020, 7.0), (2021, 6.5)],
        ("C", "Kit"): [(2021, 7.5)],
        ("D", "Lee"): [(2019, None), (2020, None), (2021, 9.0)],
        ("E", "Max"): [(2018, 5.0), (2019, None)],
    }
    rows = [
        {"actorid": actorid, "actor": name, "year": year, "rating": rating}
        for (actorid, name), films in ratings.items()
        for year, rating in films
    ]
    history_df = actors_scd_increment(spark, write_inputs(tmp_path, actor_films=rows))
    assert_rows_equal(
        history_df.drop("actor", "current_year"),
        [
            ("A", "star", True, 2018, 2019, "historical"),
            ("A", "star", False, 2020, 2020, "closed"),
            ("A", "bad", True, 2021, 2021, "changed"),
            ("B", "good", True, 2019, 2019, "historical"),
            ("B", "average", True, 2020, 2021, "extended"),
            ("C", "good", True, 2021, 2021, "new"),
            ("D", None, True, 2019, 2020, "closed"),
            ("D", "star", True, 2021, 2021, "changed"),
            ("E", "bad", True, 2018, 2019, "historical"),
            ("E", "bad", False, 2020, 2021, "extended"),
        ],
    )


def test_loads_are_idempotent(warehouse, credits):
    for _ in range(2):
        warehouse.seed(credits)
        warehouse.backfill_history(credits, FIRST)
        warehouse.load_year(credits, FIRST + 1)
        warehouse.load_history_year(FIRST + 1)
    assert_matches_rebuild(warehouse, credits)


def test_rejects_out_of_order_loads(warehouse, credits):
    warehouse.backfill(credits, 2019)
    warehouse.backfill_history(credits, FIRST)
    with pytest.raises(IntegrityError, match="actors: cannot load 2021 without 2020"):
        warehouse.load_year(credits, 2021)
    with pytest.raises(
        IntegrityError, match="actor_history: cannot load 2019 without 2018"
    ):
        warehouse.load_history_year(2019)
    with pytest.raises(IntegrityError, match="before its snapshot"):
        warehouse.load_history_year(2020)


@pytest.mark.parametrize("table", ["actors", "actor_history"])
def test_restart_completes_partial_year_and_skips_loaded_years(
    spark, awkward_dir, folder, credits, monkeypatch, table
):
    original_publish = LoadFolder.publish

    def crash_in_2019(self, load):
        if (self.spec.name, load.scope) == (table, "2019..2019"):
            raise Interrupted
        original_publish(self, load)

    run_film_warehouse(spark, awkward_dir, folder, 2018, FIRST)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(LoadFolder, "publish", crash_in_2019)
        run_film_warehouse(spark, awkward_dir, folder, 2020, FIRST)
    warehouse = run_film_warehouse(spark, awkward_dir, folder, 2020, FIRST)

    assert len(warehouse.actors.loads()) == len(warehouse.history.loads()) == 3
    assert warehouse.history.periods() == [2018, 2019, 2020]
    assert_matches_rebuild(warehouse, credits)
    raw_df = read_input(spark, awkward_dir, "actor_films")
    assert_rows_equal(
        warehouse.unusable.read(),
        raw_df.exceptAll(raw_df.dropna(subset=["actorid", "year"])),
    )

    mtimes_before = get_file_mtimes(folder)
    run_film_warehouse(spark, awkward_dir, folder, 2020, FIRST)
    assert get_file_mtimes(folder) == mtimes_before


def test_max_steps_stops_run_between_snapshot_and_history_loads(
    spark, awkward_dir, folder
):
    run_film_warehouse(spark, awkward_dir, folder, 2019, FIRST)
    warehouse = run_film_warehouse(spark, awkward_dir, folder, 2021, FIRST, max_steps=1)
    assert (warehouse.actors.last_period(), warehouse.history.last_period()) == (
        2020,
        2019,
    )


def test_missing_input_fails_before_writing(spark, tmp_path, folder):
    with pytest.raises(IntegrityError, match="actor_films"):
        run_film_warehouse(spark, str(tmp_path), folder, 2020)
    assert not Path(folder).exists()


@pytest.mark.parametrize("lean", [False, True])
def test_restatement_matches_rebuild_and_is_idempotent(spark, folder, credits, lean):
    warehouse = FilmWarehouse(spark, folder, FIRST, lean)
    is_late = loaded_since("2022-01-01")
    warehouse.backfill(credits.filter(~is_late), 2021)
    for year in (2018, 2019, 2021):
        warehouse.backfill_history(credits.filter(~is_late), year)
    drift_rows = warehouse.drift(credits).collect()
    for _ in range(2):
        affected_df = warehouse.restate(credits, credits.filter(is_late))
    assert_rows_equal(affected_df.filter("restated_from <= 2021"), drift_rows)
    assert warehouse.history.periods() == [2018, 2019, 2021]
    assert_matches_rebuild(warehouse, credits)


def test_snapshot_export_import_round_trip(spark, credits, folder):
    export_snapshot(build_actor_snapshot(credits), folder)
    assert list(Path(folder).glob("*.csv.gz"))
    assert_rows_equal(import_snapshot(spark, folder), build_actor_snapshot(credits))


def test_import_rejects_unknown_quality_class(spark, credits, folder):
    export_snapshot(
        build_actor_snapshot(credits).withColumn("quality_class", lit("great")), folder
    )
    with pytest.raises(SparkRuntimeException, match="unknown label 'great'"):
        import_snapshot(spark, folder).collect()


def test_history_export_is_globally_sorted_across_files(spark, credits, folder):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_history(build_actor_versions(credits), folder)
    files = sorted(Path(folder).glob("*.csv"))
    rows = [
        row for path in files for row in csv.DictReader(path.read_text().splitlines())
    ]
    sort_keys = [(row["actorid"], row["start_year"]) for row in rows]
    assert len(files) > 1 and sort_keys == sorted(sort_keys)
    assert [int(row["row_no"]) for row in rows] == list(range(1, len(rows) + 1))


def test_incremental_load_cannot_overwrite_only_stored_year(spark, small_dir, folder):
    credits = read_credits(spark, small_dir)
    warehouse = FilmWarehouse(spark, folder)
    warehouse.rebuild_year(credits, 2021)
    warehouse.backfill_history(credits, 2021)
    mtimes_before = get_file_mtimes(folder)
    with pytest.raises(IntegrityError, match="cannot load 2021 without 2020"):
        warehouse.load_year(credits, 2021)
    with pytest.raises(IntegrityError, match="cannot load 2021 without 2020"):
        warehouse.load_history_year(2021)
    assert get_file_mtimes(folder) == mtimes_before


def test_history_rebuild_requires_contiguous_snapshots(
    spark, credits, folder, tmp_path
):
    warehouse = FilmWarehouse(spark, folder, FIRST)
    warehouse.backfill(credits, 2019)
    warehouse.rebuild_year(credits, 2021)
    history_table = rebuild_history(warehouse.actors, str(tmp_path / "elsewhere"), 2018)
    assert_rows_equal(history_table.read(), build_actor_versions(credits, 2018, FIRST))
    with pytest.raises(IntegrityError, match=r"without the snapshots of \[2020\]"):
        rebuild_history(warehouse.actors, folder, 2021)


def test_point_in_time_history_excludes_late_arriving_credits(credits):
    history_df = build_bitemporal_history(credits, FIRST, 2021, 2023)
    as_of_df = get_history_known_in(history_df, 2020).fillna({"end_year": 2020})
    assert_rows_equal(
        as_of_df,
        build_actor_versions(credits.filter(~loaded_since("2021-01-01")), 2020, FIRST),
    )
