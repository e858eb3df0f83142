"""Points and wins per player and team, per player and season, and per team, in one table.

Box-score lines are not deduplicated, and null keys form their own groups. ``total_player_wins``
counts the lines whose team won. Distinct games won are counted at the team grain only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from annals.operators.grains import aggregate_by_grains
from annals.operators.joins import join_null_safe, semi_join
from annals.plans.games.model import (
    RESULT_COLUMNS,
    join_lines_to_games,
    read_box_scores,
    with_team_name,
    with_wins,
)
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import loaded_since, read_input, with_sized_session
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

GRAINS = {
    "player_team": ("player_id", "team_id"),
    "player_season": ("player_id", "season"),
    "team": ("team_id",),
}
GROUP_KEY = ("grain", "player_id", "team_id", "season")
_GROUP_SCHEMA = "grain string, player_id bigint, team_id bigint, season int"
# Input columns for the running totals, and the measures stored per group.
LINE_COLUMNS = ("game_id", "team_id", "player_id", "pts")
RUNNING_MEASURES = ("total_points", "total_player_wins", "total_team_wins")

GAME_TOTALS = TableSpec(
    name="game_totals",
    schema=f"""{_GROUP_SCHEMA}, player_name string, team_name string, total_points bigint,
        total_player_wins bigint, total_team_wins bigint, total_home_wins bigint""",
    upsert_key=("grain", "player_id"),
)
# A group's revision is 0 if only the first load had lines for it, and increases with each update.
RUNNING_TOTALS = TableSpec(
    name="running_totals",
    schema=f"""{_GROUP_SCHEMA}, total_points bigint, total_player_wins bigint,
        total_team_wins bigint, revision int""",
    upsert_key=GROUP_KEY,
    bucket_by="player_id",
)
COUNTED_WINS = TableSpec(
    "counted_wins",
    "team_id bigint, game_id bigint, won int, home_won int",
    bucket_by="game_id",
)
# Predicates for the two grains produced by preaggregate_lines.
IS_SCORER = "grain = 'scorer'"
IS_TEAM_GAME = "grain = 'team_game'"


def preaggregate_lines(
    details: DataFrame, games: DataFrame, *game_columns: str
) -> DataFrame:
    """Pre-aggregate box-score lines for the totals with one scan, one join and one aggregation.

    Scorer rows hold ``points`` and ``player_wins`` per player, team, season and player name.
    Team-game rows hold ``won``, ``home_won`` and the ``game_columns``. Map-side partial
    aggregation prevents a very large game or team from skewing the shuffle.
    """
    lines = with_wins(
        join_lines_to_games(details, games, "season", *game_columns, *RESULT_COLUMNS)
    )
    grains = {
        "scorer": ("player_id", "team_id", "season", "player_name"),
        "team_game": ("team_id", "game_id", "won", "home_won", *game_columns),
    }
    preaggregated = aggregate_by_grains(
        lines.withColumn("player_win", col("won")),
        grains,
        points=F.sum("pts"),
        player_wins=F.sum("player_win"),
    )
    scorer_measures = {
        name: when(expr(IS_SCORER), col(name)) for name in ("points", "player_wins")
    }
    return preaggregated.withColumns(scorer_measures)


def aggregate_by_grain(preaggregated: DataFrame) -> DataFrame:
    """Roll up the output of ``preaggregate_lines`` to totals at all ``GRAINS``."""
    # Aggregate team-game rows (null player) together with scorer rows to avoid a join.
    totals = aggregate_by_grains(
        preaggregated,
        GRAINS,
        player_name=F.max("player_name"),
        total_points=F.sum("points"),
        total_player_wins=F.sum("player_wins"),
        team_wins=expr("count_if(won = 1)"),
        home_wins=expr("count_if(home_won = 1)"),
    )
    groups_with_lines = totals.filter("total_player_wins IS NOT NULL")
    return groups_with_lines.selectExpr(
        *GROUP_KEY,
        "if(grain = 'team', NULL, player_name) AS player_name",
        "total_points",
        "total_player_wins",
        "if(grain = 'team', team_wins, NULL) AS total_team_wins",
        "if(grain = 'team', home_wins, NULL) AS total_home_wins",
    )


def game_totals(details: DataFrame, games: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute the ``GAME_TOTALS`` rows for all box scores."""
    return with_team_name(aggregate_by_grain(preaggregate_lines(details, games)), teams)


class RunningTotals:
    """Stored totals, updated incrementally without rereading earlier box-score lines.

    A second table tracks counted wins, so a late-arriving line does not double-count a team win.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.totals = Table(spark, folder, RUNNING_TOTALS)
        self.counted_wins = Table(spark, folder, COUNTED_WINS)

    def add(self, details: DataFrame, games: DataFrame, tag: str) -> None:
        """Add one load's box-score lines to the totals. Idempotent per ``tag``."""
        if self.totals.has(tag):
            return
        unnamed_lines = details.withColumn("player_name", lit(None).cast("string"))
        matched_games = semi_join(games, details.select("game_id"))
        preaggregated = materialize(
            preaggregate_lines(unnamed_lines, matched_games), "reduced-lines"
        )
        wins = preaggregated.filter("won = 1")
        self.counted_wins.append_unseen(wins, wins.select("team_id", "game_id"), tag)
        new_wins = self.counted_wins.read_load(tag)
        delta_rows = preaggregated.filter(IS_SCORER).unionByName(
            new_wins, allowMissingColumns=True
        )
        delta_totals = aggregate_by_grain(delta_rows).select(
            *GROUP_KEY,
            *RUNNING_MEASURES,
            lit(len(self.totals.loads())).alias("revision"),
        )
        delta_totals = materialize(delta_totals, "added-totals")

        def apply_delta(stored: DataFrame) -> DataFrame:
            sums = [F.sum(name).alias(name) for name in RUNNING_MEASURES]
            groups = stored.unionByName(delta_totals).groupBy(*GROUP_KEY)
            return groups.agg(*sums, expr("max(revision) AS revision"))

        self.totals.merge(delta_totals.select(*GROUP_KEY), apply_delta, tag)


@with_sized_session("game_details")
def game_totals_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the totals of all box scores at the three grains."""
    table = Table(spark, new_scratch_path(spark, "totals"), GAME_TOTALS)
    details, games = read_box_scores(spark, data_dir)
    table.replace(game_totals(details, games, read_input(spark, data_dir, "teams")))
    return table.read()


@with_sized_session("game_details")
def game_totals_increment(
    spark: SparkSession, data_dir: str, new_from: str = "2022-01-01"
) -> DataFrame:
    """Merge lines loaded on or after ``new_from`` into the stored totals of earlier lines.

    Returns each group with new lines, with its points and team wins before and after the merge.
    """
    details, games = read_box_scores(spark, data_dir)
    is_new = loaded_since(new_from)
    running_totals = RunningTotals(spark, new_scratch_path(spark, "totals"))
    running_totals.add(details.filter(~is_new), games, "earlier")
    before = running_totals.totals.read()
    running_totals.add(details.filter(is_new), games, "new")
    after = running_totals.totals.read_load("new")

    def prefix_measures(totals: DataFrame, prefix: str) -> DataFrame:
        return totals.selectExpr(
            *GROUP_KEY,
            f"total_points AS {prefix}_points",
            f"total_team_wins AS {prefix}_team_wins",
        )

    return join_null_safe(
        prefix_measures(after, "new"), prefix_measures(before, "old"), GROUP_KEY, "left"
    ).selectExpr(
        *GROUP_KEY,
        "old_points",
        "new_points",
        "coalesce(old_team_wins, if(grain = 'team', 0, NULL)) AS old_team_wins",
        "new_team_wins",
    )
