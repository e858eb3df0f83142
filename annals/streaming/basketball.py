"""Streaming jobs that update the basketball tables from status rows, box scores and results.

Jobs that take ``games`` treat it as a static table. A box-score line with no matching game is
treated as belonging to an unknown game and is not matched again later.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, inline, row_number

from annals.operators.joins import semi_join
from annals.operators.sequences import get_longest_streak
from annals.operators.states import summarize_activity, get_states_as_of
from annals.operators.timeline import Timeline
from annals.plans.games.box_scores import (
    UNIDENTIFIED_LINES,
    LINE_KEY,
    LINE_SCHEMA,
    filter_identified_lines,
    get_latest_lines,
)
from annals.plans.games.model import (
    GAME_ORDER,
    POINTS_THRESHOLD,
    WINDOW_GAMES,
    get_max_points_per_game,
    explode_game_teams,
    with_game_columns,
)
from annals.plans.games.totals import LINE_COLUMNS, RUNNING_TOTALS, RunningTotals
from annals.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    LEDGER,
    PLAYER_LIFECYCLE,
    with_years_as_text,
)
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import new_scratch_path
from annals.sources.inputs import read_input, with_sized_session
from annals.sources.loads import TableSpec
from annals.sources.tables import Table
from annals.streaming.job import AggregatingJob, RecomputingJob, StreamJob
from annals.streaming.replay import replay


@dataclass
class PlayerStates(AggregatingJob):
    """Maintains one ledger row per player name for ``season``, from status rows in any order."""

    source = "players"
    output = TableSpec("live_player_states", LEDGER.schema, upsert_key=("player_name",))

    season: int = LAST_SEASON

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        summary_df = summarize_activity(
            stream_df, PLAYER_LIFECYCLE, FIRST_SEASON, self.season
        )
        return get_states_as_of(summary_df, PLAYER_LIFECYCLE, self.season)


@dataclass
class GameTotals(StreamJob):
    """Aggregates points and wins at three grains. A win whose lines span batches counts once."""

    source = "game_details"
    columns = LINE_COLUMNS
    output = RUNNING_TOTALS

    games: DataFrame

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        RunningTotals(self.spark, self.folder).add(batch_df, self.games, tag)


class LatestLines(StreamJob):
    """Upserts the latest box-score line per game and player, quarantining null player ids.

    Each batch is deduplicated against existing rows, so an older line never overwrites a newer one.
    """

    source = "game_details"
    output = TableSpec(
        "live_box_scores",
        LINE_SCHEMA,
        upsert_key=LINE_KEY,
        bucket_by="game_id",
        gather_buckets=False,
    )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        quarantine = Table(self.spark, self.folder, UNIDENTIFIED_LINES)
        lines_df = filter_identified_lines(batch_df)

        def merge_latest(existing_df: DataFrame) -> DataFrame:
            return get_latest_lines(existing_df.unionByName(lines_df))

        run_concurrently(
            self.spark,
            partial(quarantine.append, batch_df.filter("player_id IS NULL"), tag),
            partial(self.table.merge, lines_df.select(*LINE_KEY), merge_latest, tag),
        )


@dataclass
class ScoringStreaks(RecomputingJob):
    """Tracks each player's longest and current scoring streak, ordering late games by game date."""

    source = "game_details"
    columns = ("player_id", "game_id", "pts")
    seen = TableSpec(
        "seen_lines",
        "player_id bigint, game_date date, game_id bigint, pts int",
        bucket_by="player_id",
    )
    output = TableSpec(
        "scoring_streaks",
        """player_id bigint, games_played bigint, last_game_id bigint, longest_streak bigint,
        current_streak bigint""",
        upsert_key=("player_id",),
    )

    games: DataFrame
    threshold: int = POINTS_THRESHOLD

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        games_df = semi_join(self.games, batch_df.select("game_id"))
        return with_game_columns(
            get_max_points_per_game(batch_df), games_df, "game_date"
        )

    def derive(self, facts_df: DataFrame) -> DataFrame:
        max_points_df = facts_df.groupBy("player_id", *GAME_ORDER).agg(
            expr("max(pts) AS pts")
        )
        timeline = Timeline.of_reduced(
            max_points_df, facts_df, ["player_id"], GAME_ORDER
        )
        return get_longest_streak(timeline, col("pts") > self.threshold).selectExpr(
            "player_id",
            "events AS games_played",
            "latest_event AS last_game_id",
            "streak_length AS longest_streak",
            "current_streak",
        )


@dataclass
class TeamForm(StreamJob):
    """Tracks each team's record over a rolling window of its latest ``stretch_games`` dated games.

    Each row stores only the games in the window, since an evicted game can never re-enter it.
    """

    source = "games"
    output = TableSpec(
        "team_form",
        """team_id bigint, stretch_games bigint, wins bigint, home_wins bigint, start_date date,
        end_date date, last_game_id bigint,
        games array<struct<game_date: date, game_id: bigint, won: int, home_won: int>>""",
        upsert_key=("team_id",),
    )

    stretch_games: int = WINDOW_GAMES

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(
            "game_date_est IS NOT NULL AND home_team_id <> visitor_team_id"
        )
        team_games_df = explode_game_teams(
            valid_df.withColumnRenamed("game_date_est", "game_date")
        )
        return team_games_df.select("team_id", *GAME_ORDER, "won", "home_won")

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        self.table.merge(batch_df.select("team_id"), partial(self._form, batch_df), tag)

    def _form(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        games_df = (
            existing_df.select("team_id", inline("games"))
            .unionByName(batch_df)
            .distinct()
        )
        # Spark applies the top-N limit before the shuffle, so no task gets a team's full history.
        recency_window = Window.partitionBy("team_id").orderBy(*map(desc, GAME_ORDER))
        ranked_df = games_df.withColumn("age", row_number().over(recency_window))
        by_team = ranked_df.filter(col("age") <= self.stretch_games).groupBy("team_id")
        return by_team.agg(
            expr("count(*) AS stretch_games"),
            expr("sum(won) AS wins"),
            expr("sum(home_won) AS home_wins"),
            expr("min(game_date) AS start_date"),
            expr("max(game_date) AS end_date"),
            expr("min_by(game_id, age) AS last_game_id"),
            expr(
                "sort_array(collect_list(struct(game_date, game_id, won, home_won))) AS games"
            ),
        )


def stream_player_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all status rows in batches, and return each name's current retirement state."""
    job = PlayerStates(spark, new_scratch_path(spark, "stream"))
    replay(job, data_dir)
    return with_years_as_text(job.table.read()).drop("year")


@with_sized_session("game_details")
def stream_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all box scores in batches, and return the points and wins at three grains."""
    job = GameTotals(
        spark, new_scratch_path(spark, "stream"), read_input(spark, data_dir, "games")
    )
    replay(job, data_dir)
    return job.table.read().drop("revision")


@with_sized_session("game_details")
def stream_game_details_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all box scores in batches, and return the latest line per game and player."""
    job = LatestLines(spark, new_scratch_path(spark, "stream"))
    replay(job, data_dir)
    return job.table.read()


@with_sized_session("game_details")
def stream_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all box scores in batches, and return each player's longest and current streak."""
    games_df = read_input(spark, data_dir, "games")
    job = ScoringStreaks(spark, new_scratch_path(spark, "stream"), games_df)
    replay(job, data_dir)
    return job.table.read()


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all games in batches, and return each team's wins in its latest 90 games."""
    job = TeamForm(spark, new_scratch_path(spark, "stream"))
    replay(job, data_dir)
    return job.table.read().drop("games")
