"""Player growth accounting, cohort retention, career survival and comebacks.

The unpartitioned windows run over aggregates with one row per season or career length, never over
player-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_min,
    col,
    count_if,
    expr,
    lag,
    product,
    try_divide,
)

from annals.operators.states import summarize_activity, backfill_states
from annals.plans.players.model import (
    FIRST_SEASON,
    LAST_SEASON,
    PLAYER_LIFECYCLE,
    STATE_LABELS,
)
from annals.sources.inputs import read_input

# Maps each growth accounting column to the state it counts.
COUNTED_STATES = {
    "new_players": STATE_LABELS.new,
    "continued": STATE_LABELS.continued,
    "retired": STATE_LABELS.lapsed,
    "returned": STATE_LABELS.returned,
    "stayed_retired": STATE_LABELS.stayed_lapsed,
    "stale": STATE_LABELS.unknown,
}


def player_growth_accounting(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_SEASON,
    last_year: int = LAST_SEASON,
) -> DataFrame:
    """Return player counts by state, the active count and the retention rate per season."""
    players = read_input(spark, data_dir, "players")
    state = col(PLAYER_LIFECYCLE.state)
    ledger = backfill_states(players, PLAYER_LIFECYCLE, first_year, last_year)
    yearly_counts = ledger.groupBy("year").agg(
        *[
            count_if(state == label).alias(name)
            for name, label in COUNTED_STATES.items()
        ],
        expr("count_if(last_active_year = year) AS active"),
    )
    previous_active = lag("active").over(Window.orderBy("year"))
    return yearly_counts.withColumn(
        "retention", try_divide("continued", previous_active)
    )


def player_cohort_retention(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_SEASON,
    last_year: int = LAST_SEASON,
) -> DataFrame:
    """Return retention and active and continuously active counts per debut cohort and season."""
    player_seasons = _load_careers(spark, data_dir, first_year, last_year).selectExpr(
        "active_in",
        "active_in[0] AS cohort_year",
        f"posexplode(sequence(active_in[0], {last_year:d})) AS (years_since, season)",
    )
    cohorts = player_seasons.groupBy("cohort_year", "years_since").agg(
        expr("count(*) AS cohort_size"),
        expr("count_if(array_contains(active_in, season)) AS active"),
        # The active season at index n is n seasons after the debut only if none was missed.
        expr("count_if(get(active_in, years_since) = season) AS unbroken"),
    )
    return cohorts.selectExpr("*", "active / cohort_size AS retention")


def player_career_survival(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_SEASON,
    last_year: int = LAST_SEASON,
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of career lengths, including missed seasons.

    Careers that reach the last season are right-censored. Those already active in the first
    season are excluded because their start is unknown.
    """
    careers = _load_careers(spark, data_dir, first_year, last_year)
    length_counts = (
        careers.filter(array_min("active_in") > first_year)
        .groupBy(
            expr("array_max(active_in) - array_min(active_in) + 1 AS length"),
            expr(f"array_max(active_in) < {last_year:d} AS is_over"),
        )
        .agg(expr("count(*) AS careers"))
    )
    seasons_at_risk = length_counts.selectExpr(
        "*", "explode(sequence(1, length)) AS seasons"
    )
    life_table = seasons_at_risk.groupBy("seasons").agg(
        expr("sum(careers) AS at_risk"),
        expr("sum(if(length = seasons AND is_over, careers, 0)) AS ended"),
        expr("sum(if(length = seasons AND NOT is_over, careers, 0)) AS still_playing"),
    )
    conditional_survival = expr("1 - ended / at_risk")
    return life_table.withColumn(
        "survival", product(conditional_survival).over(Window.orderBy("seasons"))
    )


def player_comebacks(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_SEASON,
    last_year: int = LAST_SEASON,
) -> DataFrame:
    """Return each comeback with counts of seasons missed, played before and played from then on.

    The rows correspond to the ledger's 'Returned from Retirement' rows.
    """
    active_seasons = _load_careers(spark, data_dir, first_year, last_year).selectExpr(
        "player_name", "active_in", "posexplode(active_in) AS (seasons_before, season)"
    )
    return active_seasons.selectExpr(
        "player_name",
        "season",
        "season - get(active_in, seasons_before - 1) - 1 AS seasons_missed",
        "seasons_before",
        "size(active_in) - seasons_before AS seasons_after",
    ).filter("seasons_missed > 0")


def _load_careers(
    spark: SparkSession, data_dir: str, first_year: int, last_year: int
) -> DataFrame:
    """Return the sorted active seasons (``active_in``) of each player name that was ever active."""
    active_players = read_input(spark, data_dir, "players").filter("is_active")
    return summarize_activity(active_players, PLAYER_LIFECYCLE, first_year, last_year)
