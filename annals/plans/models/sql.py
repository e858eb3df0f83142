"""DuckDB reference queries for each model's expected rows, excluding the prediction columns."""

from annals.plans.games.sql import DECIDED_GAMES, GAME_VIEWS

HELD_OUT_ACTOR_YEARS = """
SELECT actorid, year, avg(rating::DOUBLE) AS avg_rating FROM actor_films
WHERE actorid IS NOT NULL AND rating IS NOT NULL AND year BETWEEN 1970 AND 2021
GROUP BY actorid, year
QUALIFY year > greatest(2014, min(year) OVER (PARTITION BY actorid))
"""

HELD_OUT_GAMES = f"""
SELECT game_id, home_team_wins FROM ({DECIDED_GAMES})
WHERE season > 2017 AND game_date_est IS NOT NULL
"""

HELD_OUT_PLAYER_SEASONS = """
SELECT a.player_name, a.current_season AS season, NOT bool_or(b.is_active) AS retired
FROM players a
JOIN players b ON b.player_name = a.player_name AND b.current_season = a.current_season + 1
WHERE a.is_active AND b.is_active IS NOT NULL AND a.current_season BETWEEN 2016 AND 2021
GROUP BY ALL
"""

SEASON_RATES = f"""
WITH {GAME_VIEWS}
SELECT player_id, season, 36 * sum(pts) / sum(mins) AS pts_per_36,
       36 * sum(reb) / sum(mins) AS reb_per_36, 36 * sum(ast) / sum(mins) AS ast_per_36
FROM lines WHERE COLUMNS('^(player_id|season|pts|reb|ast)$') IS NOT NULL AND mins > 0
GROUP BY ALL HAVING sum(mins) >= 100
"""
