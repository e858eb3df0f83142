"""DuckDB reference queries for the feed loads. Each parses a whole line with a single regex."""

from annals.plans.games.sql import GAME_TOTALS_BY_GRAIN

_FIELD = '("(?:[^"]|"")*"|[^",]*)'
_FLAG = """CASE WHEN lower(trim({0}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
                WHEN lower(trim({0}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END"""
_READERS = {
    "text": "{0}",
    "flag": _FLAG,
    "int": "if(regexp_full_match({0}, ' *-?[0-9]+ *'), try_cast({0} AS INT), NULL)",
    "bigint": "if(regexp_full_match({0}, ' *-?[0-9]+ *'), try_cast({0} AS BIGINT), NULL)",
    "date": r"""if(regexp_full_match({0}, ' *\d\d\d\d-\d\d-\d\d *') AND trim({0}) >= '0001',
                   try_cast({0} AS DATE), NULL)""",
}


def _build_parse_query(feed: str, required: list[str], **fields: str) -> str:
    """Build a query returning each line's ``accepted`` flag and typed fields (null if rejected)."""
    pattern = "^" + ",".join([_FIELD] * len(fields)) + "$"
    raw_exprs = [
        f"regexp_extract(line, '{pattern}', {n}) AS raw_{f}"
        for n, f in enumerate(fields, 1)
    ]
    text_exprs = [
        f"""nullif(if(raw_{f}[1] = '"', replace(raw_{f}[2:-2], '""', '"'), raw_{f}), '')
            AS text_{f}""" for f in fields
    ]
    value_exprs = [
        f"{_READERS[dtype].format(f'text_{f}')} AS value_{f}"
        for f, dtype in fields.items()
    ]
    checks = [f"(text_{f} IS NULL) = (value_{f} IS NULL)" for f in fields]
    checks += [f"value_{f} IS NOT NULL" for f in required]
    return f"""
        SELECT line_id, {" AND ".join(checks)} AS accepted,
               {", ".join(f"if(accepted, value_{f}, NULL) AS {f}" for f in fields)}
        FROM (
            SELECT line_id, {", ".join(raw_exprs + text_exprs + value_exprs)}
            FROM csv_lines WHERE feed = '{feed}' AND line_no > 1
        )"""


# These two queries omit the rejection reason, which is free text.
PARSED_BOX_SCORE_LINES = _build_parse_query(
    "game_details",
    ["game_id"],
    game_id="bigint",
    team_id="bigint",
    team_city="text",
    player_id="bigint",
    player_name="text",
    pts="int",
)
PARSED_PLAYER_LINES = _build_parse_query(
    "players",
    ["player_name", "current_season"],
    player_name="text",
    current_season="int",
    is_active="flag",
)

_PARSED_GAME_LINES = _build_parse_query(
    "games",
    ["game_id"],
    game_id="bigint",
    game_date_est="date",
    season="int",
    home_team_id="bigint",
    visitor_team_id="bigint",
    home_team_wins="int",
)

GAMES_CSV_UPSERT = f"""
WITH delivered AS (
    SELECT DISTINCT ON (game_id) * EXCLUDE (line_id, accepted)
    FROM ({_PARSED_GAME_LINES}) WHERE accepted ORDER BY game_id, line_id DESC
),
different AS (SELECT * FROM delivered EXCEPT SELECT * FROM games)
SELECT *, if(game_id IN (SELECT game_id FROM games), 'updated', 'inserted') AS origin FROM different
UNION ALL
SELECT DISTINCT *, 'unchanged' FROM games ANTI JOIN different USING (game_id)
"""

SEASON_ROLLOVER_RUN = f"""
WITH all_games AS (SELECT * EXCLUDE (origin) FROM ({GAMES_CSV_UPSERT})),
all_lines AS (
    SELECT * FROM game_details
    UNION ALL BY NAME SELECT * FROM ({PARSED_BOX_SCORE_LINES}) WHERE accepted
),
o AS ({GAME_TOTALS_BY_GRAIN}),
n AS (
    WITH games AS (SELECT * FROM all_games), game_details AS (SELECT * FROM all_lines)
    SELECT * FROM ({GAME_TOTALS_BY_GRAIN})
),
sides AS (
    SELECT grain, player_id, team_id, season, count(*) AS present, bool_or(is_new) AS in_new,
           max(total_points) FILTER (NOT is_new) AS old_points,
           max(total_points) FILTER (is_new) AS new_points,
           max(total_player_wins) FILTER (NOT is_new) AS old_player_wins,
           max(total_player_wins) FILTER (is_new) AS new_player_wins,
           max(total_team_wins) FILTER (NOT is_new) AS old_team_wins,
           max(total_team_wins) FILTER (is_new) AS new_team_wins
    FROM (SELECT *, false AS is_new FROM o UNION ALL SELECT *, true FROM n) GROUP BY ALL
)
SELECT * EXCLUDE (present, in_new),
       CASE WHEN present = 2 THEN 'updated' WHEN in_new THEN 'inserted' ELSE 'deleted' END
           AS change_kind
FROM sides
WHERE (old_points, old_player_wins, old_team_wins)
    IS DISTINCT FROM (new_points, new_player_wins, new_team_wins)
"""
