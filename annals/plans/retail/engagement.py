"""Track each user's daily activity state from an event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    first,
    lag,
    lead,
    row_number,
    sequence,
    to_date,
    when,
)

from annals.functions.conditions import all_not_null, indicator
from annals.operators.states import StateLabels, classify_state
from annals.sources.inputs import read_input

# A day without events counts as inactive, so the "unknown" state never occurs.
DAILY_STATE_LABELS = StateLabels(
    "new", "retained", "churned", "returned", "dormant", "unknown"
)
DAYS_PER_WEEK = 7


def build_daily_states(events_df: DataFrame) -> DataFrame:
    """Return one row per user per day, from the user's first event to the last date in the log.

    Window functions run over active days only. Each active day is then exploded to fill in the
    inactive days that follow it.
    """
    activity_df = events_df.filter(all_not_null("user_id", "ts")).select(
        "user_id", to_date("ts").alias("last_active_date")
    )
    last_active_date = col("last_active_date")
    log_end_date = activity_df.select(F.max(last_active_date)).scalar()
    user_window = Window.partitionBy("user_id").orderBy(last_active_date)
    active_days_df = activity_df.distinct().withColumns(
        {
            "first_active_date": first(last_active_date).over(user_window),
            "days_active": row_number().over(user_window).cast("bigint"),
            "recent": array(
                *[
                    lag(last_active_date, i).over(user_window)
                    for i in range(DAYS_PER_WEEK)
                ]
            ),
            "until": date_sub(lead(last_active_date).over(user_window), 1),
        }
    )
    date_range = sequence(last_active_date, coalesce("until", log_end_date))
    daily_df = active_days_df.withColumn("activity_date", explode(date_range))

    activity_date = col("activity_date")
    recent_dates = col("recent")
    is_active = activity_date == last_active_date
    is_first_day = activity_date == col("first_active_date")
    inactive_days = (
        datediff(
            activity_date, when(is_active, recent_dates[1]).otherwise(last_active_date)
        )
        - 1
    )
    days_active_last_7 = sum(
        indicator(datediff(activity_date, recent_dates[i]) < DAYS_PER_WEEK)
        for i in range(DAYS_PER_WEEK)
    )
    return daily_df.select(
        "user_id",
        activity_date,
        classify_state(
            DAILY_STATE_LABELS, is_active, is_first_day, inactive_days
        ).alias("daily_state"),
        "first_active_date",
        last_active_date,
        "days_active",
        days_active_last_7.cast("bigint").alias("days_active_last_7"),
    )


def user_daily_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and active-day counts for each user and day.

    The state is one of new, retained, churned, returned or dormant.
    """
    return build_daily_states(read_input(spark, data_dir, "events"))
