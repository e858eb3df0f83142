"""Tests that every streaming job matches the batch result after a crash and micro-batch replay."""

from __future__ import annotations

from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from annals.errors import IntegrityError
from annals.plans.films.corrections import REJECTED_CHANGES
from annals.plans.films.model import summarize_snapshots
from annals.plans.films.sql import INVALID_CHANGES
from annals.plans.games.box_scores import UNIDENTIFIED_LINES
from annals.plans.games.sql import LINES_WITHOUT_PLAYER
from annals.plans.players.model import with_years_as_text
from annals.runtime.session import SHUFFLE_PARTITIONS_CONF
from annals.sources.inputs import read_input
from annals.sources.tables import Table
from annals.streaming import basketball, films, sql
from annals.streaming.replay import replay
from tests.support import Interrupted, assert_matches_sql

EXPECTED_TABLE_SQL = {
    films.ActorSnapshots: sql.STREAM_ACTOR_SNAPSHOTS,
    films.ActorHistory: sql.STREAM_ACTORS_SCD,
    films.CreditHistory: sql.STREAM_CREDIT_HISTORY,
    films.LoadLateness: sql.STREAM_LOAD_LATENESS,
    basketball.PlayerStates: sql.STREAM_PLAYER_STATES,
    basketball.GameTotals: sql.STREAM_GAME_TOTALS,
    basketball.LatestLines: sql.STREAM_GAME_DETAILS_UPSERT,
    basketball.ScoringStreaks: sql.STREAM_SCORING_STREAKS,
    basketball.TeamForm: sql.STREAM_TEAM_FORM,
}
# Comparison views for jobs whose output table holds more than the reference SQL returns.
FLATTENED_VIEWS = {
    films.ActorSnapshots: lambda job: summarize_snapshots(job.table.read()).drop(
        "current_year"
    ),
    films.CreditHistory: lambda job: job.versions(),
    basketball.PlayerStates: lambda job: with_years_as_text(job.table.read()).drop(
        "year"
    ),
    basketball.GameTotals: lambda job: job.table.read().drop("revision"),
    basketball.TeamForm: lambda job: job.table.read().drop("games"),
}
EXPECTED_QUARANTINES = {
    films.CreditHistory: (REJECTED_CHANGES, INVALID_CHANGES),
    basketball.LatestLines: (UNIDENTIFIED_LINES, LINES_WITHOUT_PLAYER),
}


def create_job(job_type, spark, folder, data_dir):
    if job_type in (basketball.GameTotals, basketball.ScoringStreaks):
        return job_type(spark, folder, read_input(spark, data_dir, "games"))
    return job_type(spark, folder)


def write_landing_file(
    data_dir: str, table_name: str, landing_dir: Path, start: float, end: float
) -> None:
    """Write a table slice as one landing file. ``start`` and ``end`` are fractions of the row count."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    landing_dir.mkdir(exist_ok=True)
    table_slice = table[int(start * len(table)) : int(end * len(table))]
    pq.write_table(table_slice, landing_dir / f"rows [{start}, {end}].parquet")


def assert_final_state(job, data_dir):
    view = FLATTENED_VIEWS.get(type(job), lambda job: job.table.read())
    assert_matches_sql(view(job), data_dir, EXPECTED_TABLE_SQL[type(job)])
    if type(job) in EXPECTED_QUARANTINES:
        spec, expected_sql = EXPECTED_QUARANTINES[type(job)]
        assert_matches_sql(
            Table(job.spark, job.folder, spec).read(), data_dir, expected_sql
        )


@pytest.mark.parametrize("job_type", EXPECTED_TABLE_SQL)
def test_output_is_exactly_once_with_crashes_before_and_after_publish(
    spark, awkward_dir, tmp_path, folder, monkeypatch, job_type
):
    landing_dir = tmp_path / "landing"
    original_publish = Table.publish

    def run_job():
        job = create_job(job_type, spark, folder, awkward_dir)
        job.catch_up(job.read_files(str(landing_dir)))
        return job

    def run_with_crash(after_publishing):
        def failing_publish(table, load):
            is_output = table.spec == job_type.output
            if after_publishing or not is_output:
                original_publish(table, load)
            if is_output:
                raise Interrupted

        with monkeypatch.context() as patch:
            patch.setattr(Table, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="Interrupted"):
                run_job()

    write_landing_file(awkward_dir, job_type.source, landing_dir, 0.1, 1)
    run_job()
    write_landing_file(awkward_dir, job_type.source, landing_dir, 0, 0.1)
    run_with_crash(after_publishing=False)
    run_with_crash(after_publishing=True)
    assert_final_state(run_job(), awkward_dir)


@pytest.mark.parametrize("job_type", EXPECTED_TABLE_SQL)
def test_micro_batch_writes_only_affected_rows(
    spark, small_dir, tmp_path, folder, job_type
):
    job = create_job(job_type, spark, folder, small_dir)
    landing_dir = tmp_path / "landing"
    small_fraction = (
        3.5 / pq.read_metadata(f"{small_dir}/{job.source}.parquet").num_rows
    )
    for batch_ranges in [
        [(0, 0.5), (0.5 + small_fraction, 1)],
        [(0.5, 0.5 + small_fraction)],
    ]:
        for start, end in batch_ranges:
            write_landing_file(small_dir, job.source, landing_dir, start, end)
        job.catch_up(job.read_files(str(landing_dir)))
    assert [load.mode for load in job.table.loads()] == ["upsert", "upsert"]
    initial_df, incremental_df = (
        spark.read.parquet(f"{job.table.path}/{load.name}")
        for load in job.table.loads()
    )
    assert 0 < incremental_df.count() < initial_df.count() / 4
    assert_final_state(job, small_dir)


@pytest.mark.parametrize(
    "job_type", [films.ActorHistory, films.LoadLateness, basketball.TeamForm]
)
def test_restart_with_missing_checkpoint_fails(
    spark, small_dir, tmp_path, folder, job_type
):
    job = job_type(spark, folder)
    landing_dir = tmp_path / "landing"
    write_landing_file(small_dir, job.source, landing_dir, 0, 0.5)
    job.catch_up(job.read_files(str(landing_dir)))
    restored_dir = copytree(
        folder, tmp_path / "restored", ignore=ignore_patterns("_checkpoints")
    )
    with pytest.raises(IntegrityError, match="is missing"):
        job_type(spark, str(restored_dir)).catch_up(job.read_files(str(landing_dir)))


def test_actor_history_matches_sql_after_each_micro_batch(
    spark, small_dir, tmp_path, folder
):
    job = films.ActorHistory(spark, folder)
    landing_dir = tmp_path / "actor_films.parquet"
    expected_sql = sql.STREAM_ACTORS_SCD.replace(
        "actor_films", f"'{landing_dir}/*.parquet'"
    )
    for start, end in [(0.6, 1), (0.6, 0.6), (0, 0.3), (0.3, 0.6)]:
        write_landing_file(small_dir, job.source, landing_dir, start, end)
        job.catch_up(job.read_files(str(landing_dir)))
        assert_matches_sql(job.table.read(), small_dir, expected_sql)


def test_multi_file_table_is_replayed_in_place(spark, small_dir, tmp_path, folder):
    for i in range(5):
        write_landing_file(
            small_dir, "games", tmp_path / "games.parquet", i / 5, (i + 1) / 5
        )
    job = basketball.TeamForm(spark, folder)
    replay(job, str(tmp_path))
    assert [load.scope for load in job.table.loads()] == [
        "batch-0",
        "batch-1",
        "batch-2",
    ]
    assert_final_state(job, small_dir)


def test_state_partition_count_is_scoped_to_job(spark, small_dir, folder):
    partitions_before = spark.conf.get(SHUFFLE_PARTITIONS_CONF)
    job = films.LoadLateness(spark, folder, state_partitions=2)
    replay(job, small_dir)
    assert len(list(Path(folder).glob("_checkpoints/*/state/0/[0-9]*"))) == 2
    assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == partitions_before
    assert_final_state(job, small_dir)
