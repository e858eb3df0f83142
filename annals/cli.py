"""Command-line interface. Run ``python -m annals --help`` to list the commands."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from annals.catalog import QUERIES_BY_SUBJECT, QUERIES, STREAM_JOBS
from annals.errors import IntegrityError
from annals.plans.films.corrections import (
    CreditStore,
    apply_corrections,
    initialize_warehouse,
)
from annals.plans.films.model import FIRST_YEAR, LAST_YEAR, read_credits
from annals.plans.films.star import FilmStarSchema
from annals.plans.films.warehouse import (
    FilmWarehouse,
    rebuild_history,
    run_film_warehouse,
)
from annals.plans.games.model import POINTS_THRESHOLD, WINDOW_GAMES, read_box_scores
from annals.plans.games.report import ReportOptions, run_league_report
from annals.plans.games.totals import RunningTotals
from annals.plans.intake.feeds import FEEDS, load_feed, store_games, upsert_games
from annals.plans.intake.rollover import LeagueWarehouse
from annals.plans.intake.tables import REQUIRED_COLUMNS, import_csv, import_league
from annals.plans.models.actor_class import run_rating_model
from annals.plans.models.home_win import run_home_win_model
from annals.plans.models.retirement import run_retirement_model
from annals.plans.models.styles import run_style_model
from annals.plans.players.ledger import catch_up_ledger
from annals.plans.players.model import FIRST_SEASON, LAST_SEASON
from annals.plans.reports.publication import publish_reports
from annals.runtime.session import build_session
from annals.sources.csv import LineBreaks, write_csv
from annals.sources.inputs import validate_inputs, loaded_since, read_input
from annals.sources.tables import Table
from annals.views import register_views, find_stored_tables

log = logging.getLogger(__name__)

PREVIEW_ROWS, PREVIEW_WIDTH = 50, 60
# Maps each model name to its training function and input tables.
MODELS = {
    "actor-rating": (run_rating_model, ["actor_films"]),
    "home-win": (run_home_win_model, ["games"]),
    "retirement": (run_retirement_model, ["players"]),
    "styles": (run_style_model, ["game_details", "games"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success or 1 on a data integrity error."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        print(_format_query_list())
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("annals").setLevel(logging.INFO)
    try:
        args.run(build_session(f"annals {args.command}", dict(args.conf)), args)
    except IntegrityError as error:
        log.error("%s", error)
        return 1
    return 0


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Import CSV files with a header row as a table in the input directory."""
    import_csv(
        spark, args.table, args.csv_path, args.input_dir, LineBreaks(args.line_breaks)
    )


def _import_league(spark: SparkSession, args: Namespace) -> None:
    """Import the six basketball input tables from CSV and report control totals."""
    _output_result(
        import_league(
            spark, args.csv_dir, args.input_dir, LineBreaks(args.line_breaks)
        ),
        args,
    )


def _film_warehouse(spark: SparkSession, args: Namespace) -> None:
    """Update the actor snapshots and history through the target year."""
    options = {
        "first_year": args.first_year,
        "lean": args.lean,
        "max_steps": args.max_steps,
    }
    run_film_warehouse(
        spark, args.input_dir, args.output_dir, args.target_year, **options
    )


def _rebuild_history(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the actor history as of a given year using only the stored snapshots."""
    actors = FilmWarehouse(spark, args.output_dir, lean=args.lean).actors
    rebuild_history(actors, args.output_dir, args.as_of)


def _film_star(spark: SparkSession, args: Namespace) -> None:
    """Update the star schema of credits, films and actor versions through the target year."""
    validate_inputs(spark, args.input_dir, "actor_films")
    credits = read_credits(spark, args.input_dir)
    FilmStarSchema(spark, args.output_dir).catch_up(
        credits, args.target_year, args.first_year
    )


def _history_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the eight film and player history reports and output their control totals."""
    year_ranges = tuple(args.film_years), tuple(args.player_years)
    _output_result(
        publish_reports(spark, args.input_dir, args.output_dir, *year_ranges), args
    )


def _restate_films(spark: SparkSession, args: Namespace) -> None:
    """Restate the stored snapshots and history for late-arriving credits."""
    validate_inputs(spark, args.input_dir, "actor_films")
    credits = read_credits(spark, args.input_dir)
    warehouse = FilmWarehouse(spark, args.output_dir, args.first_year, args.lean)
    affected_actors = warehouse.restate(
        credits, credits.filter(loaded_since(args.late_from))
    )
    log.info("restated %d actors", affected_actors.count())


def _verify_films(spark: SparkSession, args: Namespace) -> None:
    """Verify that the stored snapshots and history match a full rebuild from the credits."""
    validate_inputs(spark, args.input_dir, "actor_films")
    warehouse = FilmWarehouse(spark, args.output_dir, args.first_year, args.lean)
    drift = warehouse.drift(read_credits(spark, args.input_dir))
    actor_count, year = drift.selectExpr("count(*)", "min(differs_from)").first()
    if actor_count:
        raise IntegrityError(
            f"actors that differ from a rebuild: {actor_count}, the first in {year}"
        )


def _correct_credits(spark: SparkSession, args: Namespace) -> None:
    """Apply change feed upserts and deletes to the credits table, initializing it if needed."""
    validate_inputs(spark, args.input_dir, "actor_films", "actor_film_changes")
    store = CreditStore(spark, args.output_dir)
    if not store.credits.loads():
        store.initialize(read_input(spark, args.input_dir, "actor_films"))
    changes = read_input(spark, args.input_dir, "actor_film_changes")
    if args.warehouse_year is None:
        store.apply(changes)
    else:
        warehouse = FilmWarehouse(spark, args.output_dir, args.first_year, args.lean)
        initialize_warehouse(store, warehouse, args.warehouse_year)
        log.info(
            "restated %d actors", apply_corrections(store, warehouse, changes).count()
        )


def _player_ledger(spark: SparkSession, args: Namespace) -> None:
    """Update the ledger of new, retired and returning players through the target season."""
    validate_inputs(spark, args.input_dir, "players")
    players = read_input(spark, args.input_dir, "players")
    catch_up_ledger(players, args.output_dir, args.target_year, args.first_year)


def _league_report(spark: SparkSession, args: Namespace) -> None:
    """Write the player ledger and game totals, and answer the five league report questions."""
    options = ReportOptions(args.player, args.stretch_games, args.points_threshold)
    report = run_league_report(
        spark, args.input_dir, args.output_dir, options, args.last_season
    )
    report.show(truncate=False)


def _load_feed(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV feed, quarantining malformed lines."""
    validate_inputs(spark, args.input_dir, "csv_lines")
    lines = read_input(spark, args.input_dir, "csv_lines")
    load_feed(lines, FEEDS[args.feed], args.output_dir, args.strict)


def _upsert_games(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming games into the games table, initializing it if needed."""
    validate_inputs(spark, args.input_dir, "games", "csv_lines")
    store_games(read_input(spark, args.input_dir, "games"), args.output_dir)
    upsert_games(read_input(spark, args.input_dir, "csv_lines"), args.output_dir)


def _roll_over(spark: SparkSession, args: Namespace) -> None:
    """Load a season's feeds into the league warehouse, initializing it if needed."""
    validate_inputs(spark, args.input_dir, "csv_lines")
    league = LeagueWarehouse(spark, args.output_dir)
    league.initialize(args.input_dir, args.season - 1)
    _output_result(
        league.roll_over(read_input(spark, args.input_dir, "csv_lines"), args.season),
        args,
    )


def _add_totals(spark: SparkSession, args: Namespace) -> None:
    """Add the input box scores to the running totals. Idempotent per tag."""
    validate_inputs(spark, args.input_dir, "game_details", "games")
    RunningTotals(spark, args.output_dir).add(
        *read_box_scores(spark, args.input_dir), args.tag
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a model, then generate predictions."""
    run_model, tables = MODELS[args.model]
    validate_inputs(spark, args.input_dir, *tables)
    inputs = [read_input(spark, args.input_dir, table) for table in tables]
    _output_result(run_model(*inputs, f"{args.output_dir}/{args.model}"), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files in a landing directory."""
    job_type = STREAM_JOBS[args.table]
    options = _parse_options(job_type, args.set)
    if "games" in inspect.signature(job_type).parameters:
        if args.games_dir is None:
            raise SystemExit(f"{args.table} needs --games-dir")
        options["games"] = read_input(spark, args.games_dir, "games")
    job = job_type(spark, args.output_dir, **options)
    stream = job.read_files(args.landing_dir, maxFilesPerTrigger=args.files_per_batch)
    if args.every is None:
        job.catch_up(stream)
    else:
        job.start(stream, processingTime=args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query against an input directory."""
    query = QUERIES[args.name]
    _output_result(
        query(spark, args.input_dir, **_parse_options(query, args.set)), args
    )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the input and stored tables of some folders."""
    for folder in args.folders:
        register_views(spark, folder)
    _output_result(spark.sql(args.statement), args)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each keyed table into one load and print the directories that can be deleted."""
    for table in find_stored_tables(spark, args.output_dir).values():
        if isinstance(table, Table):
            for folder in table.compact():
                print(folder)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output is None:
        df.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)
    elif args.format == "parquet":
        df.write.parquet(args.output)
    else:
        write_csv(df, args.output, "gzip" if args.format == "csv.gz" else "none")


def _format_query_list() -> str:
    lines = []
    for subject, queries in QUERIES_BY_SUBJECT.items():
        lines.append(subject)
        for query in queries:
            options = [
                f"[{name}={default!r}]"
                for name, default in _get_default_options(query).items()
            ]
            lines.append(f"  {' '.join([query.__name__, *options])}")
            lines.append(f"      {query.__doc__.splitlines()[0].replace('``', '`')}")
    return "\n".join(lines)


def _get_default_options(target: Callable) -> dict[str, object]:
    """Return the default values of a query's or streaming job's optional parameters by name."""
    parameters = inspect.signature(target).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_options(
    target: Callable, pairs: Sequence[tuple[str, str]]
) -> dict[str, object]:
    defaults = _get_default_options(target)
    options = {}
    for name, text in pairs:
        if name not in defaults:
            raise SystemExit(
                f"{target.__name__} has no option {name!r}; it has {list(defaults)}"
            )
        try:
            options[name] = (
                text if isinstance(defaults[name], str) else json.loads(text.lower())
            )
        except ValueError:
            raise SystemExit(
                f"{name} takes a value like {defaults[name]}, not {text!r}"
            ) from None
    return options


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def build_parser() -> ArgumentParser:
    """Build the argument parser and its subcommands."""
    parser = ArgumentParser(
        prog="annals", description="History and sequence analytics on Spark."
    )
    key_value_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser(
        "list", help="List the queries, their options and what they return."
    )

    def add_command(
        name: str, run: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    dirs_parser = ArgumentParser(add_help=False)
    dirs_parser.add_argument(
        "input_dir", help="holds each input table as <name>.parquet"
    )
    dirs_parser.add_argument("output_dir", help="holds the stored tables")
    warehouse_parser = ArgumentParser(add_help=False)
    warehouse_parser.add_argument("--first-year", type=int, default=FIRST_YEAR)
    warehouse_parser.add_argument(
        "--lean", action="store_true", help="store no film lists"
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="a new folder for the result; else its top is shown"
    )
    output_parser.add_argument(
        "--format", choices=("parquet", "csv", "csv.gz"), default="parquet"
    )
    csv_parser = ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--line-breaks",
        choices=[mode.value for mode in LineBreaks],
        default=LineBreaks.NONE.value,
        help="how texts hold line breaks; with 'quoted', a file cannot be split over tasks",
    )

    cmd = add_command("import-league", _import_league, csv_parser, output_parser)
    cmd.add_argument("csv_dir")
    cmd.add_argument("input_dir")

    cmd = add_command("import-csv", _import_csv, csv_parser)
    cmd.add_argument("table", choices=REQUIRED_COLUMNS)
    cmd.add_argument("csv_path")
    cmd.add_argument("input_dir")

    cmd = add_command("film-warehouse", _film_warehouse, dirs_parser, warehouse_parser)
    cmd.add_argument("--target-year", type=int, required=True)
    cmd.add_argument("--max-steps", type=int, help="stop after this many years")

    cmd = add_command("restate-films", _restate_films, dirs_parser, warehouse_parser)
    cmd.add_argument(
        "--late-from", required=True, help="the earliest loaded_at of a late credit"
    )

    add_command("verify-films", _verify_films, dirs_parser, warehouse_parser)

    cmd = add_command("rebuild-history", _rebuild_history)
    cmd.add_argument("output_dir")
    cmd.add_argument("--as-of", type=int, required=True)
    cmd.add_argument(
        "--lean", action="store_true", help="read the snapshots without film lists"
    )

    cmd = add_command(
        "correct-credits", _correct_credits, dirs_parser, warehouse_parser
    )
    cmd.add_argument(
        "--warehouse-year", type=int, help="also keep the warehouse up to this year"
    )

    cmd = add_command("film-star", _film_star, dirs_parser)
    cmd.add_argument("--target-year", type=int, required=True)
    cmd.add_argument("--first-year", type=int, default=FIRST_YEAR)

    cmd = add_command("history-reports", _history_reports, dirs_parser, output_parser)
    year_range_kwargs = {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}
    cmd.add_argument(
        "--film-years", **year_range_kwargs, default=(FIRST_YEAR, LAST_YEAR)
    )
    cmd.add_argument(
        "--player-years", **year_range_kwargs, default=(FIRST_SEASON, LAST_SEASON)
    )

    cmd = add_command("player-ledger", _player_ledger, dirs_parser)
    cmd.add_argument("--target-year", type=int, required=True)
    cmd.add_argument("--first-year", type=int, default=FIRST_SEASON)

    cmd = add_command("league-report", _league_report, dirs_parser)
    cmd.add_argument("--player", required=True, help="whose scoring streak to report")
    cmd.add_argument("--stretch-games", type=int, default=WINDOW_GAMES)
    cmd.add_argument("--points-threshold", type=int, default=POINTS_THRESHOLD)
    cmd.add_argument("--last-season", type=int, default=LAST_SEASON)

    cmd = add_command("load-feed", _load_feed, dirs_parser)
    cmd.add_argument("--feed", choices=FEEDS, required=True)
    cmd.add_argument(
        "--strict", action="store_true", help="write nothing if a line is malformed"
    )

    add_command("upsert-games", _upsert_games, dirs_parser)

    cmd = add_command("roll-over", _roll_over, dirs_parser, output_parser)
    cmd.add_argument("--season", type=int, required=True)

    cmd = add_command("add-totals", _add_totals, dirs_parser)
    cmd.add_argument(
        "--tag", required=True, help="names the delivery, such as 2023-01-15"
    )

    cmd = add_command("train", _train, dirs_parser, output_parser)
    cmd.add_argument("--model", choices=MODELS, required=True)

    cmd = add_command("stream", _stream)
    cmd.add_argument("table", choices=STREAM_JOBS)
    cmd.add_argument("landing_dir")
    cmd.add_argument("output_dir")
    cmd.add_argument(
        "--games-dir", help="the input folder with games, for totals and streaks"
    )
    cmd.add_argument("--files-per-batch", type=int, default=1000)
    cmd.add_argument(
        "--every", help="such as '5 minutes'; else it stops once caught up"
    )
    cmd.add_argument(
        "--set", **key_value_kwargs, help="an option of the job, such as year=2023"
    )

    cmd = add_command("query", _query, output_parser)
    cmd.add_argument("name", choices=QUERIES, metavar="name")
    cmd.add_argument("input_dir")
    cmd.add_argument("--set", **key_value_kwargs, help="an option of the query")

    cmd = add_command("sql", _sql, output_parser)
    cmd.add_argument("statement")
    cmd.add_argument("folders", nargs="+")

    add_command("compact", _compact).add_argument("output_dir")
    return parser
