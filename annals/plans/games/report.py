"""End-to-end basketball analysis as a single restartable job."""

from __future__ import annotations

import hashlib
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from annals.functions.conditions import all_of
from annals.operators.grains import get_top_k
from annals.operators.joins import union_all
from annals.operators.sequences import find_max_rolling_sums
from annals.operators.timeline import Timeline
from annals.plans.games.model import (
    GAME_ORDER,
    POINTS_THRESHOLD,
    WINDOW_GAMES,
    read_box_scores,
    with_team_name,
)
from annals.plans.games.scoring import FEATURED_PLAYER, get_longest_streak_by_name
from annals.plans.games.totals import (
    GAME_TOTALS,
    GRAINS,
    IS_TEAM_GAME,
    preaggregate_lines,
    aggregate_by_grain,
)
from annals.plans.players.ledger import catch_up_ledger
from annals.plans.players.model import LAST_SEASON
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.csv import export_once
from annals.sources.inputs import (
    validate_inputs,
    pin_inputs,
    read_input,
    with_sized_session,
)
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

INPUTS = ("players", "game_details", "games", "teams")
TEAM_GAMES = TableSpec(
    "team_games",
    "team_id bigint, game_id bigint, game_date date, won int, home_won int",
)
_ALL_GAMES = "all-games"
ANSWER_SCHEMA = (
    "question string, team_id bigint, player_id bigint, season int, answer bigint"
)
# Stores one report per combination of options.
REPORT = TableSpec(
    "league_report",
    f"{ANSWER_SCHEMA}, player_name string, stretch_games int, points_threshold int",
)

# Maps each question answered from the persisted totals to its grain and ranking measure.
LEADER_QUESTIONS = {
    "top_team_by_wins": ("team", "total_team_wins"),
    "top_player_for_team": ("player_team", "total_points"),
    "top_player_in_season": ("player_season", "total_points"),
}


@dataclass(frozen=True)
class ReportOptions:
    """Report parameters: scoring streak player, team window size and streak points threshold."""

    player_name: str
    stretch_games: int = WINDOW_GAMES
    points_threshold: int = POINTS_THRESHOLD

    @property
    def tag(self) -> str:
        """A short hash of the options that identifies their stored report."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]


@with_sized_session("game_details", "players")
def run_league_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: ReportOptions,
    last_season: int = LAST_SEASON,
) -> DataFrame:
    """Validate the inputs, write the ledger and totals, then write, export and return the report.

    Completed outputs in ``output_dir`` are kept, so a restart writes only what is missing and a run
    with different options reuses the ledger and totals. These are pinned to the first run's input
    files, so changed inputs raise ``IntegrityError`` and require a new output directory.
    """
    validate_inputs(spark, input_dir, *INPUTS)
    pin_inputs(spark, input_dir, output_dir, *INPUTS)
    details, games = read_box_scores(spark, input_dir)
    players = read_input(spark, input_dir, "players")
    teams = read_input(spark, input_dir, "teams")
    totals_table = Table(spark, output_dir, GAME_TOTALS)
    team_games_table = Table(spark, output_dir, TEAM_GAMES)

    def write_totals() -> None:
        if not totals_table.has(_ALL_GAMES):
            preaggregated = materialize(
                preaggregate_lines(details, games, "game_date"), "reduced-lines"
            )
            team_games_table.replace(
                preaggregated.filter(IS_TEAM_GAME).filter("team_id IS NOT NULL"),
                _ALL_GAMES,
            )
            totals_table.replace(
                with_team_name(aggregate_by_grain(preaggregated), teams), _ALL_GAMES
            )

    run_concurrently(
        spark, write_totals, lambda: catch_up_ledger(players, output_dir, last_season)
    )

    report_table = Table(spark, output_dir, REPORT)
    option_cols = {name: lit(value) for name, value in asdict(options).items()}
    if not report_table.has(options.tag):
        results = answers(
            totals_table.read(), team_games_table.read(), details, games, options
        )
        report_table.append(results.withColumns(option_cols), options.tag)
    matches_options = all_of(col(name) == value for name, value in option_cols.items())
    report = report_table.read().filter(matches_options).drop(*option_cols)
    export_once(report, f"{output_dir}/league_report_csv", options.tag)
    return report


def answers(
    totals: DataFrame,
    team_games: DataFrame,
    details: DataFrame,
    games: DataFrame,
    options: ReportOptions,
) -> DataFrame:
    """Return one row for each of the five questions that has an answer, in a single partition."""
    results = []
    for question, (grain, measure) in LEADER_QUESTIONS.items():
        leader = get_top_k(totals.filter(col("grain") == grain), GRAINS[grain], measure)
        results.append(_format_answer(question, leader, measure))
    timeline = Timeline.of_stored(team_games, ["team_id"], GAME_ORDER)
    best_windows = find_max_rolling_sums(timeline, options.stretch_games, col("won"))
    results.append(
        _format_answer(
            "best_90_game_stretch",
            get_top_k(best_windows, ["team_id"], "total"),
            "total",
        )
    )
    streak = get_longest_streak_by_name(
        details, games, options.player_name, options.points_threshold
    )
    results.append(
        _format_answer("named_player_longest_streak", streak, "streak_length")
    )
    return union_all(results).repartition(1)


def league_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the league report for the featured player and return the stored answers."""
    options = ReportOptions(FEATURED_PLAYER)
    return run_league_report(
        spark, data_dir, new_scratch_path(spark, "league"), options
    )


def _format_answer(question: str, df: DataFrame, measure: str) -> DataFrame:
    key_exprs = [
        column if column in df.columns else f"NULL AS {column}"
        for column in ("team_id", "player_id", "season")
    ]
    return df.selectExpr(
        f"'{question}' AS question", *key_exprs, f"{measure} AS answer"
    )
