"""CSV feed definitions and their ingestion jobs.

Each input row has ``line_id``, ``feed``, ``file_name``, ``line_no`` and ``line``. Lines are
validated independently, so a malformed line never affects others and no file has to fit in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    get,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from annals.errors import IntegrityError
from annals.functions.csv_fields import parse_field, split_fields
from annals.operators.latest import get_latest_per_key
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import SCHEMAS, read_input
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

LINE_POSITION_COLUMNS = ["file_name", "line_no"]
_SOURCE_SCHEMA = "line_id bigint, file_name string, line_no int"


@dataclass(frozen=True)
class Feed:
    """A feed's name, DDL schema in file order, and required (non-empty) fields."""

    name: str
    schema: str
    required: tuple[str, ...]

    @property
    def fields(self) -> StructType:
        """The schema as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    @property
    def records(self) -> TableSpec:
        """The table spec for accepted records, including source line metadata."""
        return TableSpec(f"{self.name}_records", f"{_SOURCE_SCHEMA}, {self.schema}")

    @property
    def quarantine(self) -> TableSpec:
        """The table spec for rejected lines, including the raw text and rejection reason."""
        return TableSpec(
            f"{self.name}_quarantine", f"{_SOURCE_SCHEMA}, line string, reason string"
        )


GAMES_FEED = Feed("games", SCHEMAS["games"], required=("game_id",))
BOX_SCORE_FEED = Feed(
    "game_details",
    """game_id bigint, team_id bigint, team_city string, player_id bigint, player_name string,
    pts int""",
    required=("game_id",),
)
PLAYERS_FEED = Feed(
    "players",
    "player_name string, current_season int, is_active boolean",
    required=("player_name", "current_season"),
)
FEEDS = {feed.name: feed for feed in (GAMES_FEED, BOX_SCORE_FEED, PLAYERS_FEED)}

# line_id is the source line that last upserted the game, or null for rows from the initial load.
GAMES = TableSpec(
    "games",
    f"{SCHEMAS['games']}, line_id bigint",
    primary_key=("game_id",),
    bucket_by="game_id",
)


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each non-header line of the feed into typed fields or a rejection ``reason``."""
    fields = feed.fields
    data_lines = lines.filter((col("feed") == feed.name) & (col("line_no") > 1))
    # A generator makes Spark split each line once; a plain column is inlined into every filter.
    tokenized = data_lines.withColumn(
        "_texts", explode(array(split_fields(col("line"))))
    )
    raw_values = {
        field.name: get("_texts", index) for index, field in enumerate(fields)
    }
    typed = tokenized.withColumns(
        {f.name: parse_field(raw_values[f.name], f.dataType) for f in fields}
    )

    field_count = size("_texts")
    reason = (
        when(isnull("line"), "no text")
        .when(isnull("_texts"), "broken quoting")
        .when(
            field_count != len(fields),
            format_string(f"%d fields instead of {len(fields)}", field_count),
        )
    )
    for field in fields:
        parse_failed = (raw_values[field.name] != "") & isnull(field.name)
        reason = reason.when(
            parse_failed, f"{field.name} is no {field.dataType.simpleString()}"
        )
    for name in feed.required:
        reason = reason.when(isnull(name), f"{name} is empty")

    values = [when(isnull("reason"), col(name)).alias(name) for name in fields.names]
    validated = typed.withColumn("reason", reason)
    return validated.select(
        "line_id", *LINE_POSITION_COLUMNS, "line", "reason", *values
    )


def split_feed(lines: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_feed`` into accepted and rejected lines."""
    parsed = parse_feed(lines, feed)
    return parsed.filter("reason IS NULL"), parsed.filter("reason IS NOT NULL")


def load_feed(lines: DataFrame, feed: Feed, folder: str, strict: bool = False) -> None:
    """Append a feed's accepted records to their table and its rejected lines to the quarantine.

    Previously loaded lines are skipped. With ``strict``, any rejected line raises
    ``IntegrityError`` before anything is written.
    """
    spark = lines.sparkSession
    line_keys = lines.select(LINE_POSITION_COLUMNS)
    accepted, rejected = split_feed(lines, feed)
    if strict and (first_error := rejected.orderBy("line_id").first()):
        raise IntegrityError(
            f"{first_error.file_name}, line {first_error.line_no}: {first_error.reason}"
        )
    run_concurrently(
        spark,
        lambda: Table(spark, folder, feed.records).append_unseen(accepted, line_keys),
        lambda: Table(spark, folder, feed.quarantine).append_unseen(
            rejected, line_keys
        ),
    )


def store_games(games: DataFrame, folder: str) -> Table:
    """Initialize the games table with the distinct rows of ``games``, unless it already exists."""
    table = Table(games.sparkSession, folder, GAMES)
    table.replace(games.distinct().withColumn("line_id", lit(None)), tag="initial")
    return table


def amended_games(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest row per game across ``stored`` and the feed's accepted ``records``."""
    combined = stored.unionByName(records.select(stored.columns))
    return get_latest_per_key(combined, GAMES.primary_key, ["line_id"])


def upsert_games(lines: DataFrame, folder: str) -> None:
    """Upsert the games feed into the games table, quarantining rejected lines.

    A game's latest accepted line overwrites all its values, so replaying an older file
    is a no-op.
    """
    spark = lines.sparkSession
    line_keys = lines.select(LINE_POSITION_COLUMNS)
    accepted, rejected = split_feed(lines, GAMES_FEED)
    # Materialize the records to avoid parsing them again.
    records = materialize(accepted.select(*GAMES_FEED.fields.names, "line_id"), "games")
    apply_updates = partial(amended_games, records=records)
    run_concurrently(
        spark,
        lambda: Table(spark, folder, GAMES).merge(
            records.select("game_id"), apply_updates
        ),
        lambda: Table(spark, folder, GAMES_FEED.quarantine).append_unseen(
            rejected, line_keys
        ),
    )


def game_details_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the box-score feed and return each line's typed record or rejection reason."""
    return _load_and_report_lines(spark, data_dir, BOX_SCORE_FEED)


def players_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the player status feed and return each line's typed record or rejection reason."""
    return _load_and_report_lines(spark, data_dir, PLAYERS_FEED)


def games_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the games, upsert the games feed, and return every game with its ``origin``.

    The origin is 'inserted', 'updated' or 'unchanged'.
    """
    folder = new_scratch_path(spark, "intake")
    games = store_games(read_input(spark, data_dir, "games"), folder)
    columns = GAMES_FEED.fields.names
    before = games.read().select("game_id", struct(*columns).alias("before"))
    upsert_games(read_input(spark, data_dir, "csv_lines"), folder)
    origin = (
        when(isnull("before"), "inserted")
        .when(col("before") == struct(*columns), "unchanged")
        .otherwise("updated")
    )
    return (
        games.read()
        .join(before, "game_id", "left")
        .select(*columns, origin.alias("origin"))
    )


def _load_and_report_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    folder = new_scratch_path(spark, "intake")
    load_feed(read_input(spark, data_dir, "csv_lines"), feed, folder)
    records = Table(spark, folder, feed.records)
    quarantine = Table(spark, folder, feed.quarantine)
    lines = records.read().unionByName(quarantine.read(), allowMissingColumns=True)
    is_accepted = isnull("reason").alias("accepted")
    return lines.select("line_id", is_accepted, "reason", *feed.fields.names)
