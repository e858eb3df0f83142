"""Data model for the player tables. Status rows identify a player only by exact name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from annals.functions.lists import join_with_commas
from annals.operators.states import LifecycleSpec, StateLabels
from annals.sources.loads import TableSpec

FIRST_SEASON, LAST_SEASON = 1996, 2022

# The states of the retirement ledger.
STATE_LABELS = StateLabels(
    new="New",
    continued="Continued Playing",
    lapsed="Retired",
    returned="Returned from Retirement",
    stayed_lapsed="Stayed Retired",
    unknown="Stale",
)

PLAYER_LIFECYCLE = LifecycleSpec(
    key=("player_name",),
    period="current_season",
    flag="is_active",
    labels=STATE_LABELS,
    as_of="year",
    first_listed="first_active_year",
    last_active="last_active_year",
    state="yearly_active_state",
    active_periods="years_active",
)

LEDGER = TableSpec(
    name="player_ledger",
    schema="""
        player_name string, year int, first_active_year int, last_active_year int,
        yearly_active_state string, years_active array<int>""",
    primary_key=("player_name", "year"),
    labels={"yearly_active_state": STATE_LABELS},
    period="year",
)


def with_years_as_text(ledger_df: DataFrame) -> DataFrame:
    """Format ``years_active`` as a comma-separated string, such as ``1996,1997``."""
    return ledger_df.withColumn("years_active", join_with_commas(col("years_active")))
