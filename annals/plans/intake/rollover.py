"""Season rollover: apply a CSV delivery to the stored games, box-score lines, totals and ledger.

Results that depend on a table's previous state are written before that table changes, and every
write carries the delivery's tag. A restart therefore sees either the previous state or the
completed step, and nothing is double-counted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from annals.errors import IntegrityError
from annals.operators.integrity import find_changed_rows
from annals.operators.joins import (
    join_null_safe,
    prepare_lookup_table,
    semi_join,
    union_all,
)
from annals.plans.games.totals import GAME_TOTALS, GROUP_KEY, LINE_COLUMNS, game_totals
from annals.plans.intake.feeds import (
    BOX_SCORE_FEED,
    FEEDS,
    GAMES,
    GAMES_FEED,
    LINE_POSITION_COLUMNS,
    PLAYERS_FEED,
    amended_games,
    parse_feed,
    store_games,
)
from annals.plans.players.ledger import PlayerLedger, catch_up_ledger
from annals.plans.players.model import LAST_SEASON
from annals.runtime.concurrency import run_concurrently
from annals.runtime.scratch import materialize, new_scratch_path
from annals.sources.inputs import (
    SCHEMAS,
    validate_inputs,
    read_input,
    with_sized_session,
)
from annals.sources.loads import TableSpec
from annals.sources.tables import Table

# Lineage columns: the source file and line number, which are null for rows from the initial load.
_PLACE_SCHEMA = "file_name string, line_no int"
LEAGUE_LINES = TableSpec("league_lines", f"{SCHEMAS['game_details']}, {_PLACE_SCHEMA}")
LEAGUE_STATUSES = TableSpec("league_statuses", f"{SCHEMAS['players']}, {_PLACE_SCHEMA}")
LEAGUE_TEAMS = TableSpec("league_teams", SCHEMAS["teams"])
MOVED_TOTALS = TableSpec(
    "moved_totals",
    """grain string, player_id bigint, team_id bigint, season int, change_kind string,
    old_points bigint, new_points bigint, old_player_wins bigint, new_player_wins bigint,
    old_team_wins bigint, new_team_wins bigint""",
)
_COMPARED = {f"total_{name}": name for name in ("points", "player_wins", "team_wins")}
_COUNTED = (*LINE_COLUMNS, "player_name")
_INITIAL = "initial"


class LeagueWarehouse:
    """The games, box-score line, status, totals and ledger tables stored under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.games = Table(spark, folder, GAMES)
        self.lines = Table(spark, folder, LEAGUE_LINES)
        self.statuses = Table(spark, folder, LEAGUE_STATUSES)
        self.teams = Table(spark, folder, LEAGUE_TEAMS)
        self.totals = Table(spark, folder, GAME_TOTALS)
        self.moved = Table(spark, folder, MOVED_TOTALS)
        self.ledger = PlayerLedger(spark, folder)

    def initialize(self, input_dir: str, last_season: int) -> None:
        """Run the initial load, skipping tables that are already loaded."""
        names = ("game_details", "games", "teams", "players")
        validate_inputs(self.spark, input_dir, *names)
        details, games, teams, players = (
            read_input(self.spark, input_dir, name) for name in names
        )
        run_concurrently(
            self.spark,
            lambda: store_games(games, self.folder),
            lambda: self.lines.replace(_align_to_schema(details, self.lines), _INITIAL),
            lambda: self.statuses.replace(
                _align_to_schema(players, self.statuses), _INITIAL
            ),
            lambda: self.teams.replace(teams, _INITIAL),
            lambda: self.totals.replace(game_totals(details, games, teams), _INITIAL),
            lambda: catch_up_ledger(players, self.folder, last_season),
        )

    def roll_over(self, delivery: DataFrame, season: int) -> DataFrame:
        """Apply delivered CSV lines, add ``season`` to the ledger, and return the changed totals.

        Lines already loaded (by file and line number) are skipped; rejected lines are quarantined.
        """
        if season - 1 not in self.ledger.periods():
            raise IntegrityError(
                f"cannot roll over to {season} without the ledger of {season - 1}"
            )
        checksum = F.sum(xxhash64(*delivery.columns).cast("decimal(38)"))
        tag = f"delivery.{season}.{delivery.agg(checksum).first()[0] or 0}"
        accepted = {}

        def parse_and_quarantine(name: str) -> None:
            parsed = materialize(parse_feed(delivery, FEEDS[name]), name)
            rejected = parsed.filter("reason IS NOT NULL")
            quarantine = Table(self.spark, self.folder, FEEDS[name].quarantine)
            quarantine.append_unseen(
                rejected, rejected.select(LINE_POSITION_COLUMNS), tag
            )
            accepted[name] = parsed.filter("reason IS NULL")

        run_concurrently(
            self.spark, *[partial(parse_and_quarantine, name) for name in FEEDS]
        )
        run_concurrently(
            self.spark,
            partial(
                self._add_games,
                accepted[GAMES_FEED.name],
                accepted[BOX_SCORE_FEED.name],
                tag,
            ),
            partial(self._add_statuses, accepted[PLAYERS_FEED.name], season, tag),
        )
        return self.moved.read_load(tag)

    def _add_statuses(self, records: DataFrame, season: int, tag: str) -> None:
        if not self.statuses.has(tag):
            new_statuses = _get_new_records(records, self.statuses)
            self.ledger.load_year(
                self.statuses.read().unionByName(new_statuses), season
            )
            self.statuses.append(new_statuses, tag)

    def _add_games(
        self, game_records: DataFrame, line_records: DataFrame, tag: str
    ) -> None:
        new_lines = materialize(_get_new_records(line_records, self.lines), "new-lines")
        if not self.totals.has(tag):
            after = materialize(
                self._touched_totals(game_records, new_lines), "touched-totals"
            )
            before = self.totals.read(among=after.select(*GAME_TOTALS.upsert_key))
            snapshots = [
                totals.withColumnsRenamed(_COMPARED) for totals in (before, after)
            ]
            self.moved.append(
                find_changed_rows(*snapshots, GROUP_KEY, list(_COMPARED.values())), tag
            )
            self.totals.upsert(after, tag)
        self.lines.append(new_lines, tag)
        apply_updates = partial(amended_games, records=game_records)
        self.games.merge(game_records.select("game_id"), apply_updates, tag)

    def _touched_totals(
        self, game_records: DataFrame, new_lines: DataFrame
    ) -> DataFrame:
        """Return all totals for every team, and for players in games with updates or new lines.

        Stored totals are updated incrementally: subtract the affected games' old contribution and
        add the new one. A line only leaves a group when its season changes, which may remove the
        group or invalidate its player name. Only players with such lines are fully recomputed.
        """
        teams = self.teams.read()
        stored_totals = self.totals.read()
        stored_lines = self.lines.read().select(*_COUNTED)
        new_lines = new_lines.select(*_COUNTED)
        affected_game_ids = game_records.select("game_id").union(
            new_lines.select("game_id")
        )
        lines_before = materialize(
            _filter_lines_by_keys(stored_lines, affected_game_ids), "touched-lines"
        )
        lines_after = lines_before.unionByName(new_lines)
        old_games = materialize(
            self.games.read(among=affected_game_ids), "touched-games"
        )
        new_games = amended_games(old_games, game_records)

        measures = [*_COMPARED, "total_home_wins"]
        contributions = [
            stored_totals.filter("grain = 'team'"),
            semi_join(
                stored_totals.filter("grain <> 'team'"), lines_after.select("player_id")
            ),
            game_totals(lines_after, new_games, teams),
            game_totals(lines_before, old_games, teams).withColumns(
                {m: -col(m) for m in measures}
            ),
        ]
        name_aggs = [F.max(name).alias(name) for name in ("player_name", "team_name")]
        sums = [F.sum(name).alias(name) for name in measures]
        adjusted_totals = (
            union_all(contributions).groupBy(*GROUP_KEY).agg(*name_aggs, *sums)
        )

        rescheduled = join_null_safe(
            new_games, old_games, ["game_id", "season"], "left_anti"
        )
        recompute_ids = (
            semi_join(lines_before, rescheduled.select("game_id"))
            .select("player_id")
            .distinct()
        )
        recompute_ids = materialize(recompute_ids, "moved-players")
        career_lines = _filter_lines_by_keys(
            stored_lines.unionByName(new_lines), recompute_ids
        )
        games = amended_games(self.games.read(), game_records).drop("line_id")
        is_player = expr("grain <> 'team'")
        recomputed_totals = game_totals(career_lines, games, teams).filter(is_player)
        incremental_totals = join_null_safe(
            adjusted_totals, recompute_ids, ["player_id"], "left_anti", is_player
        )
        return incremental_totals.unionByName(recomputed_totals)


@with_sized_session("game_details", "players", "csv_lines")
def season_rollover_run(
    spark: SparkSession, data_dir: str, season: int = LAST_SEASON + 1
) -> DataFrame:
    """Initialize the warehouse, apply the new season's delivery, and return the changed totals."""
    warehouse = LeagueWarehouse(spark, new_scratch_path(spark, "league"))
    warehouse.initialize(data_dir, season - 1)
    return warehouse.roll_over(read_input(spark, data_dir, "csv_lines"), season)


def _filter_lines_by_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join lines to game or player keys, avoiding a shuffle unless there are too many keys."""
    return join_null_safe(
        lines, prepare_lookup_table(keys.distinct(), "keys"), keys.columns, "left_semi"
    )


def _get_new_records(records: DataFrame, table: Table) -> DataFrame:
    """Return the accepted records not yet in the table, aligned to its schema."""
    already_loaded = table.read().filter("file_name IS NOT NULL")
    return _align_to_schema(
        records.join(already_loaded, LINE_POSITION_COLUMNS, "left_anti"), table
    )


def _align_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    missing_fields = [field for field in table.schema if field.name not in rows.columns]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return rows.withColumns(null_columns).select(table.schema.names)
