"""Star schema for the film warehouse, with surrogate keys that are stable across loads.

Keys are assigned in order of version start and first film appearance, so a new year only adds
higher keys, and incremental yearly loads produce the same keys as a single backfill.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, nvl2, sequence

from annals.errors import IntegrityError
from annals.operators.cumulative import cumulate_step
from annals.operators.numbering import sort_with_row_number
from annals.operators.scd import scd2_step
from annals.plans.films.model import (
    CAREER_SPEC,
    FIRST_YEAR,
    LAST_YEAR,
    QUALITY_BANDS,
    ACTOR_VERSIONING,
    build_actor_versions,
    filter_credits_in_scope,
    read_credits,
)
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.loads import TableSpec
from annals.sources.tables import PeriodTable, Table

UNKNOWN_FILM_KEY = 0
ACTOR_DIMENSION = TableSpec(
    name="dim_actor_version",
    schema="""
        actor_key bigint, actorid string, quality_class string, is_active boolean,
        start_year int, end_year int""",
    primary_key=("actor_key",),
    labels={"quality_class": QUALITY_BANDS.labels},
)
FILM_DIMENSION = TableSpec(
    "dim_film",
    "film_key bigint, filmid string, first_year int",
    primary_key=("film_key",),
)
CREDIT_FACTS = TableSpec(
    name="fact_credit",
    schema="actor_key bigint, film_key bigint, votes int, rating float, year int",
    period="year",
)
_CLASS_SPEC = replace(CAREER_SPEC, carry=(), items=None)
_CLASS_VERSIONING = replace(ACTOR_VERSIONING, carry=())


class FilmStarSchema:
    """The ``actors`` and ``films`` dimensions and the ``facts`` table, stored in one directory.

    Dimensions are written once per load, before the facts that reference them, so loads are
    idempotent and can resume after a failure.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self.actors = Table(spark, base_dir, ACTOR_DIMENSION)
        self.films = Table(spark, base_dir, FILM_DIMENSION)
        self.facts = PeriodTable(spark, base_dir, CREDIT_FACTS)

    def catch_up(
        self, credits: DataFrame, target_year: int, first_year: int = FIRST_YEAR
    ) -> None:
        """Backfill new tables to ``target_year``, or load the missing years incrementally."""
        if not self.facts.periods():
            unknown_film = self.spark.range(
                UNKNOWN_FILM_KEY, UNKNOWN_FILM_KEY + 1, numPartitions=1
            )
            unknown_film = unknown_film.selectExpr(
                "id AS film_key", "NULL AS filmid", "NULL AS first_year"
            )
            self.films.append(unknown_film, "unknown")
            versions = build_actor_versions(credits, target_year, first_year)
            self._load(credits, versions, first_year, target_year)
        for year in range(self.facts.last_period() + 1, target_year + 1):
            self._load(credits, self._open_versions(credits, year), year, year)

    def credits(self) -> DataFrame:
        """Return every stored credit joined to its film and effective actor version."""
        joined = self.facts.read().join(self.actors.read(), "actor_key")
        return joined.join(self.films.read(), "film_key").select(
            *("actor_key", "film_key", "actorid", "filmid", "year", "votes", "rating"),
            *("quality_class", "start_year", "end_year"),
        )

    def _open_versions(self, credits: DataFrame, year: int) -> DataFrame:
        """Derive the versions ending in ``year`` from those ending in the previous year."""
        previous = self.actors.read().filter(col("end_year") == year - 1)
        previous = previous.withColumns(
            {"current_year": lit(year - 1), "film_count": lit(0)}
        )
        snapshot = cumulate_step(previous, credits, _CLASS_SPEC, year)
        return scd2_step(previous, snapshot, _CLASS_VERSIONING, year).filter(
            col("end_year") == year
        )

    def _load(
        self, credits: DataFrame, versions: DataFrame, first_year: int, last_year: int
    ) -> None:
        credits = filter_credits_in_scope(
            credits, first_year, last_year
        ).withColumnRenamed("film_id", "filmid")
        tag = f"{first_year}..{last_year}"
        run_concurrently(
            self.spark,
            lambda: self._load_actors(versions, first_year, tag),
            lambda: self._load_films(credits, tag),
        )
        years = explode(sequence(greatest("start_year", lit(first_year)), "end_year"))
        active_versions = self.actors.read().filter(
            col("is_active") & (col("end_year") >= first_year)
        )
        facts = (
            credits.join(
                active_versions.withColumn("year", years), ["actorid", "year"], "left"
            )
            .join(self.films.read(), "filmid", "left")
            .withColumn("film_key", nvl2("filmid", "film_key", lit(UNKNOWN_FILM_KEY)))
        )
        facts = materialize(facts.select(self.facts.schema.names), "facts")
        if orphan_count := facts.filter(
            "actor_key IS NULL OR film_key IS NULL"
        ).count():
            raise IntegrityError(
                f"{CREDIT_FACTS.name}: a dimension lacks {orphan_count} credits' keys"
            )
        self.facts.replace(facts, first_year, last_year)

    def _load_actors(self, versions: DataFrame, first_year: int, tag: str) -> None:
        if not self.actors.has(tag):
            existing = self.actors.read()
            versions = materialize(
                versions.select(existing.drop("actor_key").columns), "versions"
            )
            natural_key = ["start_year", "actorid"]
            extended_versions = versions.filter(col("start_year") < first_year).join(
                existing.filter(col("end_year") == first_year - 1).select(
                    "actor_key", *natural_key
                ),
                natural_key,
            )
            new_versions = _assign_surrogate_keys(
                versions.filter(col("start_year") >= first_year),
                natural_key,
                "actor_key",
                existing,
            )
            self.actors.upsert(new_versions.unionByName(extended_versions), tag)

    def _load_films(self, credits: DataFrame, tag: str) -> None:
        if not self.films.has(tag):
            existing = self.films.read()
            by_film = credits.filter("filmid IS NOT NULL").groupBy("filmid")
            new_films = by_film.agg(F.min("year").alias("first_year")).join(
                existing, "filmid", "left_anti"
            )
            new_films = materialize(new_films, "films")
            self.films.append(
                _assign_surrogate_keys(
                    new_films, ["first_year", "filmid"], "film_key", existing
                ),
                tag,
            )


def film_star_schema_load(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Backfill to the previous year, load ``year``, and return credits with surrogate keys."""
    credits = read_credits(spark, data_dir)
    star = FilmStarSchema(spark, new_scratch_path(spark, "star"))
    star.catch_up(credits, year - 1)
    star.catch_up(credits, year)
    return star.credits()


def _assign_surrogate_keys(
    new_rows: DataFrame, order: list[str], key_col: str, existing: DataFrame
) -> DataFrame:
    """Assign sequential keys to new rows in ``order``, starting after the maximum existing key."""
    max_key = existing.agg(F.max(key_col)).first()[0] or 0
    return sort_with_row_number(new_rows, order, key_col).withColumn(
        key_col, col(key_col) + max_key
    )
