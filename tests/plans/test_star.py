"""Tests for yearly star schema loads, crash recovery and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from annals.errors import IntegrityError
from annals.plans.films.model import read_credits
from annals.plans.films.sql import FILM_STAR_SCHEMA_LOAD
from annals.plans.films.star import FilmStarSchema
from tests.support import Interrupted, assert_matches_sql, get_file_mtimes


def test_keys_are_stable_after_crash_and_orphan_facts_are_rejected(
    spark, small_dir, folder, monkeypatch
):
    def crash(*_):
        raise Interrupted

    credits = read_credits(spark, small_dir)
    star = FilmStarSchema(spark, folder)
    star.catch_up(credits, 2020)
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(star.facts, "publish", crash)
        star.catch_up(credits, 2021)
    with pytest.raises(IntegrityError, match="a dimension lacks"):
        star.catch_up(credits.withColumn("film_id", lit("unheard of")), 2021)

    star.catch_up(credits, 2021)
    mtimes_before = get_file_mtimes(folder)
    star.catch_up(credits, 2021)
    assert get_file_mtimes(folder) == mtimes_before
    assert_matches_sql(star.credits(), small_dir, FILM_STAR_SCHEMA_LOAD)
