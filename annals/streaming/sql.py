"""DuckDB batch queries that compute each streaming job's final result from the full input."""

from annals.plans.films.sql import WAREHOUSE
from annals.plans.games.sql import GAME_DETAILS_LATEST, GAME_VIEWS
from annals.plans.players.sql import LEDGER

STREAM_ACTOR_SNAPSHOTS = f"""
WITH {WAREHOUSE} SELECT * EXCLUDE (current_year) FROM snapshots WHERE current_year = 2021
"""

STREAM_ACTORS_SCD = f"""
WITH {WAREHOUSE} SELECT actorid, start_year, end_year, quality_class, is_active FROM versions
"""

STREAM_CREDIT_HISTORY = """
WITH changes AS (
    SELECT DISTINCT ON (actorid, filmid, changed_at) * FROM actor_film_changes
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND op IN ('upsert', 'delete')
    ORDER BY actorid, filmid, changed_at, change_id DESC
),
turning_points AS (
    SELECT * FROM changes
    WINDOW credit AS (PARTITION BY actorid, filmid ORDER BY changed_at)
    QUALIFY op IS DISTINCT FROM lag(op) OVER credit OR year IS DISTINCT FROM lag(year) OVER credit
         OR rating IS DISTINCT FROM lag(rating) OVER credit
)
SELECT actorid, filmid, changed_at AS valid_from, lead(changed_at) OVER credit AS valid_to,
       year, rating, lead(op) OVER credit AS ended_by
FROM turning_points
WINDOW credit AS (PARTITION BY actorid, filmid ORDER BY changed_at)
QUALIFY op = 'upsert'
"""

STREAM_LOAD_LATENESS = """
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS loaded_rows,
       count(*) FILTER (actorid IS NULL OR year IS NULL) AS unusable_rows,
       count(actorid) FILTER (year < year(loaded_at)) AS late_rows,
       min(year) FILTER (actorid IS NOT NULL AND year < year(loaded_at)) AS restate_from_year
FROM actor_films GROUP BY load_month
"""

STREAM_PLAYER_STATES = (
    f"WITH {LEDGER} SELECT * EXCLUDE (year) FROM ledger WHERE year = 2022"
)

STREAM_GAME_TOTALS = f"""
WITH {GAME_VIEWS}
SELECT 'player_team' AS grain, player_id, team_id, NULL::INT AS season,
       sum(pts)::BIGINT AS total_points, sum(won)::BIGINT AS total_player_wins,
       NULL::BIGINT AS total_team_wins
FROM lines GROUP BY player_id, team_id
UNION ALL
SELECT 'player_season', player_id, NULL, season, sum(pts)::BIGINT, sum(won)::BIGINT, NULL
FROM lines GROUP BY player_id, season
UNION ALL
SELECT 'team', NULL, team_id, NULL, sum(pts)::BIGINT, sum(won)::BIGINT,
       count(DISTINCT game_id) FILTER (won = 1)
FROM lines GROUP BY team_id
"""

STREAM_GAME_DETAILS_UPSERT = f"""
SELECT * EXCLUDE (deliveries, first_loaded_at) FROM ({GAME_DETAILS_LATEST})
"""

STREAM_SCORING_STREAKS = f"""
WITH {GAME_VIEWS},
played AS (
    SELECT player_id, count(*) AS games_played, arg_max(game_id, game_no) AS last_game_id
    FROM player_games GROUP BY player_id
)
SELECT played.*, coalesce(max(length), 0) AS longest_streak,
       coalesce(max(length) FILTER (last_game_no = games_played), 0) AS current_streak
FROM played LEFT JOIN scoring_streaks USING (player_id) GROUP BY ALL
"""

STREAM_TEAM_FORM = """
WITH dated AS (
    SELECT DISTINCT * FROM games WHERE game_date_est IS NOT NULL AND home_team_id <> visitor_team_id
),
sides AS (
    SELECT *, home_team_id AS team_id, 1 AS winning_result FROM dated
    UNION ALL SELECT *, visitor_team_id, 0 FROM dated
),
recent AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY game_date_est DESC, game_id DESC) <= 90
)
SELECT team_id, count(*) AS stretch_games,
       count(*) FILTER (home_team_wins = winning_result) AS wins,
       count(*) FILTER (home_team_wins = 1 AND winning_result = 1) AS home_wins,
       min(game_date_est) AS start_date, max(game_date_est) AS end_date,
       last(game_id ORDER BY game_date_est, game_id) AS last_game_id
FROM recent GROUP BY team_id
"""
