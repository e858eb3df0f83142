"""Registry of queries and streaming jobs by name, used by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from annals.plans.films import careers as film_careers
from annals.plans.films import (
    bitemporal,
    corrections,
    costars,
    exports,
    history,
    snapshots,
    star,
    trends,
)
from annals.plans.films import estimates as film_estimates
from annals.plans.games import (
    box_scores,
    form,
    leaders,
    report,
    scoring,
    standings,
    teammates,
    totals,
)
from annals.plans.games import careers as game_careers
from annals.plans.games import estimates as game_estimates
from annals.plans.intake import feeds, rollover
from annals.plans.models import actor_class, home_win, retirement, styles
from annals.plans.players import cohorts, contracts, ledger, rosters, status_history
from annals.plans.quality import audits
from annals.plans.reports import publication
from annals.plans.retail import engagement, tiers
from annals.streaming import basketball as live_basketball
from annals.streaming import films as live_films
from annals.streaming.job import StreamJob

Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_SUBJECT: dict[str, tuple[Query, ...]] = {
    "Film warehouse": (
        snapshots.actor_year_compress,
        snapshots.actors_seed_load,
        snapshots.actors_yearly_load,
        snapshots.actors_backfill,
        snapshots.actors_films_unnest,
        snapshots.actors_late_restatement,
        snapshots.film_warehouse_run,
        history.actor_change_runs,
        history.actors_scd_backfill,
        history.actors_scd_from_snapshots,
        history.actors_scd_increment,
        history.actors_scd_change_feed,
        history.actors_scd_delta,
        exports.actors_compressed_export,
        exports.actors_scd_ordered_export,
        corrections.actor_films_merge_changes,
        corrections.film_corrections_run,
        star.film_star_schema_load,
        bitemporal.actors_bitemporal_history,
    ),
    "Film analysis": (
        film_careers.actor_career_summary,
        film_careers.film_cast_prior_class,
        trends.quality_class_census,
        trends.quality_class_transitions,
        trends.quality_class_forecast,
        publication.history_reports_run,
        costars.costar_components,
        costars.costar_distance,
        film_estimates.approx_cumulative_actors,
        film_estimates.approx_votes_by_band,
    ),
    "Players": (
        ledger.player_state_yearly_load,
        ledger.player_state_backfill,
        ledger.player_state_catch_up,
        status_history.player_status_scd_backfill,
        status_history.player_status_scd_increment,
        cohorts.player_growth_accounting,
        cohorts.player_cohort_retention,
        cohorts.player_career_survival,
        cohorts.player_comebacks,
        contracts.players_scd_audit,
        contracts.players_scd_repair,
        contracts.players_scd_as_of,
        contracts.points_by_contract,
        contracts.player_career_timeline,
        rosters.roster_turnover,
        rosters.player_name_linkage,
    ),
    "Box scores and totals": (
        box_scores.game_details_latest,
        box_scores.player_game_outcomes,
        box_scores.team_game_outcomes,
        totals.game_totals_by_grain,
        totals.game_totals_increment,
        leaders.top_team_by_wins,
        leaders.top_player_for_team,
        leaders.top_player_in_season,
        leaders.scoring_leaders_by_grain,
        game_careers.player_season_cumulation,
        game_careers.player_scoring_class_history,
        teammates.teammate_pair_records,
        standings.season_standings,
        standings.team_strength_ratings,
        game_estimates.approx_players_by_grain,
        game_estimates.approx_season_points_quantiles,
        report.league_report_run,
    ),
    "Stretches and streaks": (
        form.team_rolling_wins,
        form.best_90_game_stretch,
        form.best_stretch_per_team,
        form.team_wins_last_90_days,
        form.team_win_streaks,
        scoring.named_player_longest_streak,
        scoring.scoring_streak_ids,
        scoring.longest_streak_per_player,
        scoring.player_best_scoring_stretch,
        scoring.player_team_stints,
        scoring.career_points_record,
    ),
    "Intake and data quality": (
        feeds.game_details_csv_load,
        feeds.players_csv_load,
        feeds.games_csv_upsert,
        rollover.season_rollover_run,
        audits.key_violations,
        audits.domain_violations,
        audits.orphan_references,
        audits.game_result_reconciliation,
    ),
    "Orders and events": (tiers.customer_tier_history, engagement.user_daily_states),
    "Models": (
        actor_class.predict_actor_class,
        home_win.predict_home_win,
        retirement.predict_player_retirement,
        styles.cluster_player_seasons,
    ),
    "Streaming": (
        live_films.stream_actor_snapshots,
        live_films.stream_actors_scd,
        live_films.stream_credit_history,
        live_films.stream_load_lateness,
        live_basketball.stream_player_states,
        live_basketball.stream_game_totals,
        live_basketball.stream_game_details_upsert,
        live_basketball.stream_scoring_streaks,
        live_basketball.stream_team_form,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}

# Streaming jobs keyed by output table name.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.output.name: job
    for job in (
        live_films.ActorSnapshots,
        live_films.ActorHistory,
        live_films.CreditHistory,
        live_films.LoadLateness,
        live_basketball.PlayerStates,
        live_basketball.GameTotals,
        live_basketball.LatestLines,
        live_basketball.ScoringStreaks,
        live_basketball.TeamForm,
    )
}
