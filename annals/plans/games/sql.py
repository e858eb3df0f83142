"""DuckDB reference SQL for the game queries, using different algorithms from the Spark jobs."""

GAME_VIEWS = """
lines AS (
    SELECT d.*, season, game_date_est AS game_date,
           coalesce(team_id = CASE home_team_wins
               WHEN 1 THEN home_team_id WHEN 0 THEN visitor_team_id END, false)::INT AS won,
           coalesce(team_id = home_team_id AND home_team_wins = 1, false)::INT AS home_won
    FROM game_details d LEFT JOIN (SELECT DISTINCT * FROM games) USING (game_id)
),
team_games AS (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS game_no
    FROM (SELECT DISTINCT team_id, game_id, game_date, won, home_won FROM lines)
    WHERE team_id IS NOT NULL
),
player_games AS (
    SELECT player_id, game_id, game_date, max(pts) AS pts,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS game_no
    FROM lines WHERE player_id IS NOT NULL AND lines.pts IS NOT NULL
    GROUP BY player_id, game_id, game_date
),
scoring_streaks AS (
    SELECT player_id, failures, count(*) AS length, max(game_no) AS last_game_no,
           arg_min(game_id, game_no) AS first_game_id, arg_max(game_id, game_no) AS last_game_id
    FROM (
        SELECT *, game_no - row_number() OVER (PARTITION BY player_id ORDER BY game_no) AS failures
        FROM player_games WHERE pts > 10
    )
    GROUP BY player_id, failures
)"""

GAME_DETAILS_LATEST = """
SELECT game_id, player_id, team_id, player_name, pts, loaded_at,
       count(*) OVER line AS deliveries, min(loaded_at) OVER line AS first_loaded_at
FROM game_details WHERE player_id IS NOT NULL
WINDOW line AS (PARTITION BY game_id, player_id)
QUALIFY row_number() OVER (
    PARTITION BY game_id, player_id
    ORDER BY loaded_at DESC, pts DESC NULLS LAST, team_id DESC NULLS LAST,
             player_name DESC NULLS LAST) = 1
"""

PLAYER_GAME_OUTCOMES = f"""
WITH {GAME_VIEWS}
SELECT game_id, team_id, player_id, pts, season, nickname AS team_name, won AS player_win,
       home_won AS home_win,
       if(row_number() OVER (PARTITION BY game_id, team_id ORDER BY player_id, pts) = 1, won, 0)
           AS team_win
FROM lines LEFT JOIN teams USING (team_id)
"""

TEAM_GAME_OUTCOMES = f"""
WITH {GAME_VIEWS},
sides AS (
    SELECT game_id, home_team_id AS team_id, 'home' AS venue, visitor_team_id AS opponent_id
    FROM games
    UNION
    SELECT game_id, visitor_team_id, 'away', home_team_id
    FROM games WHERE visitor_team_id IS DISTINCT FROM home_team_id
)
SELECT game_id, team_id, game_date, venue, opponent_id, count(*) AS detail_rows,
       sum(pts)::BIGINT AS points, won
FROM lines LEFT JOIN sides USING (game_id, team_id) WHERE team_id IS NOT NULL GROUP BY ALL
"""

_LINES_BY_GRAIN = f"""{GAME_VIEWS},
by_grain AS (
    SELECT 'player_team' AS grain, * REPLACE (NULL AS season) FROM lines
    UNION ALL SELECT 'player_season', * REPLACE (NULL AS team_id) FROM lines
    UNION ALL SELECT 'team', * REPLACE (NULL AS player_id, NULL AS player_name, NULL AS season)
    FROM lines
)"""

GAME_TOTALS_BY_GRAIN = f"""
WITH {_LINES_BY_GRAIN}
SELECT grain, player_id, team_id, season, max(player_name) AS player_name,
       max(nickname) AS team_name, sum(pts)::BIGINT AS total_points,
       sum(won)::BIGINT AS total_player_wins,
       if(grain = 'team', count(DISTINCT game_id) FILTER (won = 1), NULL) AS total_team_wins,
       if(grain = 'team', count(DISTINCT game_id) FILTER (home_won = 1), NULL) AS total_home_wins
FROM by_grain LEFT JOIN teams USING (team_id) GROUP BY grain, player_id, team_id, season
"""

GAME_TOTALS_INCREMENT = f"""
WITH {_LINES_BY_GRAIN}
SELECT grain, player_id, team_id, season,
       (sum(pts) FILTER (is_old))::BIGINT AS old_points, sum(pts)::BIGINT AS new_points,
       if(grain = 'team', count(DISTINCT game_id) FILTER (won = 1 AND is_old), NULL)
           AS old_team_wins,
       if(grain = 'team', count(DISTINCT game_id) FILTER (won = 1), NULL) AS new_team_wins
FROM (SELECT *, loaded_at < TIMESTAMP '2022-01-01' AS is_old FROM by_grain)
GROUP BY grain, player_id, team_id, season HAVING NOT bool_and(is_old)
"""

TOP_TEAM_BY_WINS = f"""
WITH {GAME_VIEWS},
wins AS (
    SELECT 'all' AS wins_mode, team_id, sum(won)::BIGINT AS wins FROM team_games GROUP BY team_id
    UNION ALL SELECT 'home', team_id, sum(home_won)::BIGINT FROM team_games GROUP BY team_id
)
SELECT DISTINCT ON (wins_mode) wins_mode, team_id, nickname AS team_name, wins AS total_team_wins
FROM wins LEFT JOIN teams USING (team_id) ORDER BY wins_mode, wins DESC, team_id
"""

_TOP_SCORER = """
SELECT player_id, {0}, max(player_name) AS player_name, sum(pts)::BIGINT AS total_points
FROM lines WHERE player_id IS NOT NULL AND {0} IS NOT NULL
GROUP BY ALL HAVING count(pts) > 0 ORDER BY total_points DESC, player_id, {0} LIMIT 1
"""
TOP_PLAYER_FOR_TEAM = f"WITH {GAME_VIEWS} {_TOP_SCORER.format('team_id')}"
TOP_PLAYER_IN_SEASON = f"WITH {GAME_VIEWS} {_TOP_SCORER.format('season')}"

SCORING_LEADERS_BY_GRAIN = f"""
WITH {GAME_VIEWS},
boards AS (
    SELECT 'season' AS grain, * REPLACE (NULL AS team_id) FROM lines WHERE season IS NOT NULL
    UNION ALL SELECT 'team', * REPLACE (NULL AS season) FROM lines WHERE team_id IS NOT NULL
    UNION ALL SELECT 'career', * REPLACE (NULL AS season, NULL AS team_id) FROM lines
)
SELECT grain, season, team_id, player_id, max(player_name) AS player_name,
       sum(pts)::BIGINT AS total_points,
       (rank() OVER (PARTITION BY grain, season, team_id ORDER BY sum(pts) DESC))::INT AS standing
FROM boards WHERE player_id IS NOT NULL AND pts IS NOT NULL
GROUP BY grain, season, team_id, player_id QUALIFY standing <= 10
"""

TEAM_ROLLING_WINS = f"""
WITH {GAME_VIEWS}
SELECT team_id, game_id, game_date, game_no, won, (sum(won) OVER stretch)::BIGINT AS wins_last_90,
       (sum(home_won) OVER stretch)::BIGINT AS home_wins_last_90
FROM team_games WINDOW stretch AS (PARTITION BY team_id ORDER BY game_no ROWS 89 PRECEDING)
"""

BEST_90_GAME_STRETCH = f"""
WITH rolling AS ({TEAM_ROLLING_WINS}),
stretches AS (
    SELECT 'all' AS wins_mode, team_id, wins_last_90 AS wins FROM rolling
    UNION ALL SELECT 'home', team_id, home_wins_last_90 FROM rolling
)
SELECT DISTINCT ON (wins_mode) * FROM stretches ORDER BY wins_mode, wins DESC, team_id
"""

BEST_STRETCH_PER_TEAM = f"""
WITH rolling AS ({TEAM_ROLLING_WINS})
SELECT DISTINCT ON (e.team_id) e.team_id, e.wins_last_90 AS wins,
       e.game_no - s.game_no + 1 AS stretch_games, s.game_id AS first_game_id,
       e.game_id AS last_game_id, e.game_date AS end_date
FROM rolling e JOIN rolling s ON s.team_id = e.team_id AND s.game_no = greatest(1, e.game_no - 89)
ORDER BY e.team_id, wins DESC, e.game_no
"""

TEAM_WINS_LAST_90_DAYS = f"""
WITH {GAME_VIEWS},
days AS (SELECT DISTINCT team_id, game_date FROM team_games)
SELECT d.team_id, d.game_date, count(*) FILTER (g.game_date = d.game_date) AS games_today,
       count(*) FILTER (g.game_date = d.game_date AND won = 1) AS wins_today,
       count(*) AS games_last_90_days, count(*) FILTER (won = 1) AS wins_last_90_days
FROM days d
JOIN team_games g ON g.team_id = d.team_id AND g.game_date BETWEEN d.game_date - 89 AND d.game_date
GROUP BY d.team_id, d.game_date
"""

TEAM_WIN_STREAKS = f"""
WITH {GAME_VIEWS},
islands AS (
    SELECT *, game_no - row_number() OVER (PARTITION BY team_id, won ORDER BY game_no) AS island,
           game_no = count(*) OVER (PARTITION BY team_id) AS is_last
    FROM team_games
)
SELECT team_id, first(game_id ORDER BY game_no) AS first_game_id,
       last(game_id ORDER BY game_no) AS last_game_id,
       first(game_date ORDER BY game_no) AS start_date,
       last(game_date ORDER BY game_no) AS end_date,
       count(*) AS wins, bool_or(is_last) AS is_current,
       count(*) > coalesce(max(count(*)) OVER (
           PARTITION BY team_id ORDER BY island
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS is_record
FROM islands WHERE won = 1 GROUP BY team_id, island
"""

NAMED_PLAYER_LONGEST_STREAK = f"""
WITH {GAME_VIEWS},
named AS (
    SELECT player_name, max(pts) > 10 AS passes,
           sum((max(pts) <= 10)::INT) OVER (ORDER BY game_date, game_id) AS streak_id
    FROM lines WHERE player_name = 'Vorlan Ketheby' AND pts IS NOT NULL
    GROUP BY player_name, game_date, game_id
)
SELECT player_name, streak_id::BIGINT AS streak_id, count(*) FILTER (passes) AS streak_length,
       max(count(*)) OVER () AS largest_group
FROM named GROUP BY player_name, named.streak_id ORDER BY streak_length DESC, streak_id LIMIT 1
"""

SCORING_STREAK_IDS = f"""
WITH {GAME_VIEWS}
SELECT player_id, game_id, game_date, pts, pts > 10 AS over_10,
       count(*) FILTER (pts <= 10) OVER so_far AS streak_id,
       game_no - coalesce(max(game_no) FILTER (pts <= 10) OVER so_far, 0) AS streak_so_far
FROM player_games WINDOW so_far AS (PARTITION BY player_id ORDER BY game_no)
"""

LONGEST_STREAK_PER_PLAYER = f"""
WITH {GAME_VIEWS},
played AS (SELECT player_id, count(*) AS games_played FROM player_games GROUP BY player_id)
SELECT DISTINCT ON (player_id) player_id, coalesce(length, 0) AS streak_length,
       failures AS streak_id, first_game_id, last_game_id, games_played
FROM played LEFT JOIN scoring_streaks USING (player_id) ORDER BY player_id, length DESC, failures
"""

PLAYER_BEST_SCORING_STRETCH = f"""
WITH {GAME_VIEWS},
stretches AS (
    SELECT player_id, (sum(pts) OVER stretch)::BIGINT AS points,
           count(*) OVER stretch AS stretch_games,
           first_value(game_id) OVER stretch AS first_game_id,
           game_id AS last_game_id, game_date AS end_date, game_no
    FROM player_games WINDOW stretch AS (PARTITION BY player_id ORDER BY game_no ROWS 9 PRECEDING)
)
SELECT DISTINCT ON (player_id) * EXCLUDE (game_no)
FROM stretches ORDER BY player_id, points DESC, game_no
"""

PLAYER_TEAM_STINTS = f"""
WITH {GAME_VIEWS},
listed AS (
    SELECT player_id, game_id, game_date, min(team_id) AS team_id,
           row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS game_no
    FROM lines WHERE player_id IS NOT NULL AND lines.team_id IS NOT NULL AND game_date IS NOT NULL
    GROUP BY player_id, game_id, game_date
),
islands AS (
    SELECT *, game_no - row_number() OVER (
        PARTITION BY player_id, team_id ORDER BY game_no) AS island
    FROM listed
)
SELECT player_id, row_number() OVER stints AS stint_no, team_id, min(game_date) AS start_date,
       max(game_date) AS end_date, count(*) AS games_listed,
       lead(team_id) OVER stints AS next_team_id
FROM islands GROUP BY player_id, team_id, island
WINDOW stints AS (PARTITION BY player_id ORDER BY min(game_no))
"""

CAREER_POINTS_RECORD = f"""
WITH {GAME_VIEWS},
careers AS (
    SELECT game_date, player_id,
           (sum(pts) OVER (PARTITION BY player_id ORDER BY game_date))::BIGINT AS record_points
    FROM lines WHERE player_id IS NOT NULL AND pts IS NOT NULL AND game_date IS NOT NULL
),
best AS (
    SELECT DISTINCT ON (game_date) * FROM careers ORDER BY game_date, record_points DESC, player_id
)
SELECT *, lag(player_id) OVER (ORDER BY game_date) AS previous_player_id,
       lag(record_points) OVER (ORDER BY game_date) AS previous_points
FROM best b
WHERE NOT EXISTS (
    SELECT 1 FROM best e WHERE e.game_date < b.game_date AND e.record_points >= b.record_points
)
"""

_PLAYER_CAREERS = f"""{GAME_VIEWS},
played AS (
    SELECT player_id, season AS played_in, count(DISTINCT game_id) AS n, sum(pts) AS scored
    FROM lines WHERE player_id IS NOT NULL AND pts IS NOT NULL AND season BETWEEN 1996 AND 2022
    GROUP BY ALL
),
so_far AS (
    SELECT played.*, y::INT AS season
    FROM played JOIN range(1996, 2023) AS calendar(y) ON played_in <= y
)"""

PLAYER_SEASON_CUMULATION = f"""
WITH {_PLAYER_CAREERS}
SELECT player_id, season, sum(if(played_in = season, n, 0))::BIGINT AS games_played,
       sum(if(played_in = season, scored, 0))::BIGINT AS points, sum(n)::BIGINT AS career_games,
       sum(scored)::BIGINT AS career_points, season - max(played_in) AS seasons_idle,
       string_agg(concat(played_in, ':', scored), ',' ORDER BY played_in) AS season_points
FROM so_far GROUP BY player_id, season
"""

PLAYER_SCORING_CLASS_HISTORY = f"""
WITH {_PLAYER_CAREERS},
snapshots AS (
    SELECT player_id, season, max(played_in) = season AS is_active,
           arg_max(CASE WHEN scored > 20 * n THEN 'star' WHEN scored > 15 * n THEN 'good'
                        WHEN scored > 10 * n THEN 'average' ELSE 'bad' END, played_in)
               AS scoring_class
    FROM so_far GROUP BY player_id, season
)
SELECT player_id, scoring_class, is_active, min(season) AS start_season, max(season) AS end_season
FROM (
    SELECT *, season - row_number() OVER (
        PARTITION BY player_id, scoring_class, is_active ORDER BY season) AS island
    FROM snapshots
)
GROUP BY player_id, scoring_class, is_active, island
"""

DECIDED_GAMES = """
SELECT DISTINCT * FROM games
WHERE season IS NOT NULL AND home_team_id <> visitor_team_id AND home_team_wins IN (0, 1)
"""

SEASON_STANDINGS = f"""
WITH decided AS ({DECIDED_GAMES}),
sides AS (
    SELECT season, home_team_id AS team_id, home_team_wins = 1 AS won, true AS at_home FROM decided
    UNION ALL SELECT season, visitor_team_id, home_team_wins = 0, false FROM decided
),
records AS (
    SELECT season, team_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           count(*) FILTER (won AND at_home) AS home_wins,
           count(*) FILTER (won AND NOT at_home) AS away_wins, avg(won::INT) AS win_share
    FROM sides GROUP BY season, team_id
)
SELECT r.season, r.team_id, nickname AS team_name, r.* EXCLUDE (season, team_id),
       (SELECT count(*) + 1 FROM records o WHERE o.season = r.season AND o.wins > r.wins)::INT
           AS standing,
       r.wins - earlier.wins AS wins_change
FROM records r
LEFT JOIN teams USING (team_id)
LEFT JOIN records earlier ON earlier.team_id = r.team_id AND earlier.season = r.season - 1
"""

LEAGUE_REPORT_RUN = f"""
SELECT 'top_team_by_wins' AS question, team_id, NULL::BIGINT AS player_id, NULL::INT AS season,
       total_team_wins AS answer
FROM ({TOP_TEAM_BY_WINS}) WHERE wins_mode = 'all'
UNION ALL
SELECT 'top_player_for_team', team_id, player_id, NULL, total_points FROM ({TOP_PLAYER_FOR_TEAM})
UNION ALL
SELECT 'top_player_in_season', NULL, player_id, season, total_points FROM ({TOP_PLAYER_IN_SEASON})
UNION ALL
SELECT 'best_90_game_stretch', team_id, NULL, NULL, wins
FROM ({BEST_90_GAME_STRETCH}) WHERE wins_mode = 'all'
UNION ALL
SELECT 'named_player_longest_streak', NULL, NULL, NULL, streak_length
FROM ({NAMED_PLAYER_LONGEST_STREAK})
"""

LINES_WITHOUT_PLAYER = "SELECT * FROM game_details WHERE player_id IS NULL"

TEAM_RECORDS = f"""
SELECT season, team_id, wins + losses AS games_played, wins FROM ({SEASON_STANDINGS})
"""

# Baselines for the approximate queries: exact counts, and all input values for the quantiles.
EXACT_PLAYERS_BY_GRAIN = f"""
WITH {GAME_VIEWS}
SELECT ['team_season', 'team', 'season', 'all'][grouping(team_id, season) + 1] AS grain, team_id,
       season, count(*) AS detail_rows, count(DISTINCT player_id) AS players,
       count(DISTINCT game_id) AS games
FROM lines GROUP BY CUBE (team_id, season)
"""

SEASON_POINTS = f"""
WITH {GAME_VIEWS}
SELECT if(season IS NULL, 'all', 'season') AS grain, season, list(points) AS all_points
FROM (
    SELECT season, sum(pts)::BIGINT AS points FROM lines
    WHERE player_id IS NOT NULL AND season IS NOT NULL AND pts IS NOT NULL
    GROUP BY player_id, season
)
GROUP BY ROLLUP (season)
"""

TEAMMATE_PAIR_RECORDS = f"""
WITH {GAME_VIEWS},
played AS (
    SELECT *, count(*) OVER career AS games, sum(won) OVER career AS wins
    FROM (
        SELECT game_id, team_id, player_id, won, max(pts) AS pts FROM lines
        WHERE team_id IS NOT NULL AND player_id IS NOT NULL AND lines.pts IS NOT NULL GROUP BY ALL
    )
    WINDOW career AS (PARTITION BY team_id, player_id)
)
SELECT team_id, a.player_id AS player_a, b.player_id AS player_b, count(*) AS games_together,
       sum(a.won)::BIGINT AS wins_together, sum(a.pts::BIGINT + b.pts)::BIGINT AS points_together,
       max(a.games) - count(*) AS games_a_only, (max(a.wins) - sum(a.won))::BIGINT AS wins_a_only,
       max(b.games) - count(*) AS games_b_only, (max(b.wins) - sum(a.won))::BIGINT AS wins_b_only
FROM played a JOIN played b USING (game_id, team_id)
WHERE a.player_id < b.player_id GROUP BY 1, 2, 3
"""
