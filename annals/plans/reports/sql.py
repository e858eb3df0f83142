"""DuckDB SQL for the control totals of the published reports, built from each report's query."""

import re

from annals.plans.films import sql as films
from annals.plans.players import sql as players


def _replace_year_range(
    statement: str, first: tuple[int, int], last: tuple[int, int]
) -> str:
    """Shift the year literals in a SQL statement to a new range.

    ``first`` and ``last`` are (old, new) pairs. Years at or after the old last year shift by the
    offset of ``last``; earlier years shift by the offset of ``first``.
    """

    def shift_year(match: re.Match) -> str:
        year = int(match[0])
        old_year, new_year = last if year >= last[0] else first
        return str(year - old_year + new_year)

    return re.sub(r"\b(19|20)\d\d\b", shift_year, statement)


def _build_control_totals_query(report_name: str, statement: str, columns: str) -> str:
    agg_exprs = [
        f"""{{'column_name': '{name}', 'row_count': count(*), 'value_count': count({name}),
              'total': sum({name})::DOUBLE, 'min_value': min({name})::DOUBLE,
              'max_value': max({name})::DOUBLE}}"""
        for name in columns.split()
    ]
    return f"""
        SELECT '{report_name}' AS report, unnest([{", ".join(agg_exprs)}], recursive := true)
        FROM ({statement})"""


_FILM_NUMBERS = {
    "actor_career_summary": """
        first_year last_year active_years comebacks longest_break film_count weighted_rating""",
    "film_cast_prior_class": "year cast_size stars good average bad unrated debuts comebacks",
    "quality_class_census": "current_year actors entered debuts mean_years_held",
    "quality_class_transitions": "moves share mean_years max_years",
    "quality_class_forecast": "forecast_year expected_actors",
}
_PLAYER_NUMBERS = {
    "player_growth_accounting": """
        year new_players continued retired returned stayed_retired stale active retention""",
    "player_cohort_retention": "cohort_year years_since cohort_size active unbroken retention",
    "player_career_survival": "seasons at_risk ended still_playing survival",
}

HISTORY_REPORTS_RUN = " UNION ALL ".join(
    _build_control_totals_query(
        report,
        _replace_year_range(getattr(module, report.upper()), *year_shifts),
        columns,
    )
    for module, year_shifts, reports in [
        (films, ((1970, 1967), (2021, 2022)), _FILM_NUMBERS),
        (players, ((1996, 1995), (2022, 2022)), _PLAYER_NUMBERS),
    ]
    for report, columns in reports.items()
)
