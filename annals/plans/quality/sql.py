"""DuckDB reference SQL for the data quality audits."""

_KEY_CHECK = """
SELECT '{0}' AS table_name, {1}::VARCHAR AS key_1, {2}::VARCHAR AS key_2,
       if(count({1}) = 0 OR count({2}) = 0, 'null_key', 'duplicate') AS problem,
       count(*) AS row_count
FROM {0} GROUP BY key_1, key_2 HAVING problem = 'null_key' OR row_count > 1
"""
_ID_CHECK = """
SELECT '{0}', {1}::VARCHAR, NULL, if({1} IS NULL, 'null_key', 'duplicate'), count(*)
FROM {0} GROUP BY {1} HAVING {1} IS NULL OR count(*) > 1
"""

KEY_VIOLATIONS = "UNION ALL".join(
    [
        _KEY_CHECK.format("actor_films", "actorid", "filmid"),
        _KEY_CHECK.format("players", "player_name", "current_season"),
        _ID_CHECK.format("games", "game_id"),
        _KEY_CHECK.format("game_details", "game_id", "player_id"),
        _ID_CHECK.format("teams", "team_id"),
        _KEY_CHECK.format("players_scd", "player_id", "start_season"),
    ]
)

_LABEL_CHECK = """
SELECT '{0}' AS table_name, '{1}' AS column_name, {1}::VARCHAR AS bad_value, count(*) AS row_count
FROM {0} WHERE {1} NOT IN ({2}) GROUP BY {1}
"""

DOMAIN_VIOLATIONS = "UNION ALL".join(
    [
        _LABEL_CHECK.format(
            "players_scd", "court_role", "'guard', 'forward', 'center'"
        ),
        _LABEL_CHECK.format(
            "players_scd", "contract_type", "'rookie', 'standard', 'veteran', 'trial'"
        ),
        _LABEL_CHECK.format("games", "home_team_wins", "0, 1"),
        _LABEL_CHECK.format("actor_film_changes", "op", "'upsert', 'delete'"),
    ]
)

_LINK_CHECK = """
SELECT '{0}' AS check_name, {3} AS missing_id, count(*) AS row_count FROM {1}
WHERE {3} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {2} WHERE {2}.{3} = {1}.{3}) GROUP BY {3}
"""

ORPHAN_REFERENCES = "UNION ALL".join(
    [
        _LINK_CHECK.format("detail_without_game", "game_details", "games", "game_id"),
        _LINK_CHECK.format("game_without_detail", "games", "game_details", "game_id"),
        _LINK_CHECK.format("detail_without_team", "game_details", "teams", "team_id"),
        _LINK_CHECK.format(
            "detail_without_roster", "game_details", "player_seasons", "player_id"
        ),
        _LINK_CHECK.format("roster_without_team", "player_seasons", "teams", "team_id"),
    ]
)

GAME_RESULT_RECONCILIATION = """
WITH kept AS (
    SELECT * FROM game_details
    QUALIFY row_number() OVER (
        PARTITION BY game_id, team_id, player_id ORDER BY loaded_at DESC, pts DESC NULLS LAST) = 1
),
scores AS (SELECT game_id, team_id, sum(pts)::BIGINT AS points FROM kept GROUP BY ALL)
SELECT g.game_id,
       CASE WHEN h.points IS NULL OR v.points IS NULL THEN 'no_box_score'
            WHEN coalesce(home_team_wins, -1) NOT IN (0, 1) THEN 'no_result'
            WHEN h.points = v.points THEN 'tied'
            WHEN home_team_wins = (h.points < v.points)::INT THEN 'wrong_winner' END AS problem,
       home_team_wins, h.points AS home_points, v.points AS visitor_points
FROM (SELECT DISTINCT * FROM games) g
LEFT JOIN scores h ON h.game_id = g.game_id AND h.team_id = home_team_id
LEFT JOIN scores v ON v.game_id = g.game_id AND v.team_id = visitor_team_id
WHERE problem IS NOT NULL
"""
