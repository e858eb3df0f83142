"""Tests for input schema validation and scratch directories."""

from __future__ import annotations

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from annals.errors import IntegrityError
from annals.runtime.scratch import CHECKPOINT_DIR_CONF, materialize, new_scratch_path
from annals.sources.inputs import SCHEMAS, validate_inputs, read_input
from tests.support import create_arrow_table, assert_rows_equal


def test_sample_tables_match_declared_schemas(spark, small_dir):
    validate_inputs(spark, small_dir, *SCHEMAS)


def test_validation_reports_all_schema_errors(spark, tmp_path):
    pq.write_table(
        create_arrow_table("team_id string, city string", []),
        tmp_path / "teams.parquet",
    )
    with pytest.raises(IntegrityError) as exc_info:
        validate_inputs(spark, str(tmp_path), "teams", "games")
    assert str(exc_info.value).split("; ") == [
        "teams.team_id should be bigint but is string",
        "teams.nickname should be string but is missing",
        "games cannot be read (PATH_NOT_FOUND)",
    ]


def test_narrower_type_is_accepted_and_upcast(spark, tmp_path):
    teams = create_arrow_table(
        "team_id int, nickname string, city string, extra int", [(7,)]
    )
    pq.write_table(teams, tmp_path / "teams.parquet")
    validate_inputs(spark, str(tmp_path), "teams")
    assert_rows_equal(read_input(spark, str(tmp_path), "teams"), [(7, None, None)])


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_CONF) in path for path in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")
