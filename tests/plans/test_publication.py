"""Tests for publishing history reports over given year ranges."""

from __future__ import annotations

from pathlib import Path

import pytest

from annals.errors import IntegrityError
from annals.plans.films.sql import QUALITY_CLASS_CENSUS
from annals.plans.players.sql import PLAYER_COHORT_RETENTION
from annals.plans.reports.publication import publish_reports
from annals.views import find_stored_tables
from tests.support import assert_matches_sql


def test_rerun_with_different_years_overwrites_previous_output(
    spark, awkward_dir, folder
):
    publish_reports(spark, awkward_dir, folder, (1960, 2030), (1990, 2030))
    publish_reports(spark, awkward_dir, folder, (1970, 2021), (1996, 2022))
    tables = find_stored_tables(spark, folder)
    assert len(tables) == 8
    assert_matches_sql(
        tables["quality_class_census"].read(), awkward_dir, QUALITY_CLASS_CENSUS
    )
    retention = tables["player_cohort_retention"].read()
    assert_matches_sql(retention, awkward_dir, PLAYER_COHORT_RETENTION)


def test_inverted_year_range_fails_before_writing(spark, awkward_dir, folder):
    with pytest.raises(IntegrityError, match="lies after the last"):
        publish_reports(spark, awkward_dir, folder, (1970, 2021), (2022, 1996))
    assert not Path(folder).exists()
