"""DuckDB reference SQL for the player queries, using different algorithms from the Spark jobs."""

_FLAGS = """
flags AS (
    SELECT player_name, current_season AS season, bool_or(is_active) AS flag
    FROM players WHERE player_name IS NOT NULL AND current_season BETWEEN 1996 AND 2022
    GROUP BY ALL
)"""

LEDGER = f"""{_FLAGS},
known AS (
    SELECT player_name, y::INT AS year, min(season) AS first_active_year,
           max(season) FILTER (flag) AS last_active_year,
           max(season) FILTER (flag AND season < y) AS last_before,
           bool_or(flag) FILTER (season = y) AS flag_now,
           string_agg(season::VARCHAR, ',' ORDER BY season) FILTER (flag) AS years_active
    FROM flags JOIN range(1996, 2023) AS calendar(y) ON season <= y
    GROUP BY player_name, y
),
ledger AS (
    SELECT player_name, year, first_active_year, last_active_year,
           CASE WHEN flag_now IS NULL THEN 'Stale'
                WHEN last_before IS NULL
                    THEN if(flag_now AND year = first_active_year, 'New', 'Stale')
                WHEN last_before = year - 1 THEN if(flag_now, 'Continued Playing', 'Retired')
                ELSE if(flag_now, 'Returned from Retirement', 'Stayed Retired')
           END AS yearly_active_state,
           years_active
    FROM known
)"""

PLAYER_STATE_BACKFILL = f"WITH {LEDGER} SELECT * FROM ledger"
PLAYER_STATE_YEARLY_LOAD = f"{PLAYER_STATE_BACKFILL} WHERE year <= 1997"
PLAYER_STATE_CATCH_UP = f"{PLAYER_STATE_BACKFILL} WHERE year >= 2018"

_STATUS_VERSIONS = f"""{_FLAGS},
versions AS (
    SELECT player_name, min(season) AS start_season, max(season) AS end_season, flag AS is_active
    FROM (
        SELECT *, season - row_number() OVER (
            PARTITION BY player_name, flag ORDER BY season) AS island
        FROM flags
    )
    GROUP BY player_name, flag, island
)"""

PLAYER_STATUS_SCD_BACKFILL = f"""
WITH {_STATUS_VERSIONS}
SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY start_season) - 1 AS version_no,
       end_season = 2022 AS is_open
FROM versions
"""

PLAYER_STATUS_SCD_INCREMENT = f"""
WITH {_STATUS_VERSIONS},
listed AS (
    SELECT player_name, bool_or(season = 2021) AS in_2021, bool_or(season = 2022) AS in_2022
    FROM flags GROUP BY player_name
)
SELECT versions.*,
       CASE WHEN end_season < 2021 THEN 'historical'
            WHEN end_season = 2021 THEN if(in_2022, 'closed', 'vanished')
            WHEN start_season < 2022 THEN 'extended'
            ELSE if(in_2021, 'changed', 'new') END AS change_kind
FROM versions JOIN listed USING (player_name)
"""

PLAYERS_SCD_AUDIT = """
WITH spans AS (
    SELECT player_id, start_season, end_season, count(*) AS copies FROM players_scd GROUP BY ALL
),
valid AS (SELECT * FROM spans WHERE start_season <= end_season),
reached AS (
    SELECT a.player_id, a.start_season, a.end_season, max(b.end_season)::BIGINT AS reach
    FROM valid a JOIN valid b ON b.player_id = a.player_id
     AND (b.start_season, b.end_season) < (a.start_season, a.end_season)
    GROUP BY ALL
)
SELECT * EXCLUDE (copies), 'null_bound' AS problem, NULL::BIGINT AS extent
FROM spans WHERE start_season IS NULL OR end_season IS NULL
UNION ALL
SELECT * EXCLUDE (copies), 'inverted', NULL FROM spans WHERE end_season < start_season
UNION ALL
SELECT * EXCLUDE (copies), 'repeated', copies FROM spans WHERE copies > 1
UNION ALL
SELECT * EXCLUDE (reach), 'overlap', least(end_season, reach) - start_season + 1
FROM reached WHERE start_season <= reach
UNION ALL
SELECT * EXCLUDE (reach), 'gap', start_season - reach - 1
FROM reached WHERE start_season > reach + 1
"""

_RULING = """
ruling AS (
    SELECT player_id, season::INT AS season, court_role, contract_type
    FROM (SELECT *, unnest(generate_series(start_season, end_season)) AS season FROM players_scd)
    QUALIFY row_number() OVER (
        PARTITION BY player_id, season
        ORDER BY start_season DESC, end_season DESC,
                 contract_type DESC NULLS LAST, court_role DESC NULLS LAST) = 1
)"""

PLAYERS_SCD_REPAIR = f"""
WITH {_RULING}
SELECT player_id, min(season) AS start_season, max(season) AS end_season, court_role, contract_type
FROM (
    SELECT *, season - row_number() OVER (
        PARTITION BY player_id, court_role, contract_type ORDER BY season) AS island
    FROM ruling
)
GROUP BY player_id, court_role, contract_type, island
"""

PLAYER_CAREER_TIMELINE = f"""
WITH {_RULING},
rosters AS (
    SELECT player_id, season, array_to_string(list_sort(list(DISTINCT team_id)), ',') AS team_ids
    FROM player_seasons WHERE season IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL
),
seasons AS (
    SELECT player_id, season, ruling.season IS NOT NULL AS under_contract, contract_type,
           court_role, coalesce(team_ids, '') AS team_ids
    FROM ruling FULL JOIN rosters USING (player_id, season)
)
SELECT player_id, min(season) AS start_season, max(season) AS end_season, under_contract,
       contract_type, court_role, team_ids
FROM (
    SELECT *, season - row_number() OVER (
        PARTITION BY player_id, under_contract, contract_type, court_role, team_ids
        ORDER BY season) AS island
    FROM seasons
)
GROUP BY player_id, under_contract, contract_type, court_role, team_ids, island
"""

INVALID_VERSIONS = (
    "SELECT * FROM players_scd WHERE (start_season <= end_season) IS NOT TRUE"
)

PLAYERS_SCD_AS_OF = """
SELECT DISTINCT player_id, court_role, contract_type, start_season,
       least(s.end_season, 2020) AS end_season, s.end_season >= 2020 AS is_open
FROM players_scd s WHERE start_season <= s.end_season AND start_season <= 2020
"""

POINTS_BY_CONTRACT = f"""
WITH {_RULING}
SELECT g.season, r.player_id IS NOT NULL AS matched, contract_type, court_role,
       count(*) AS detail_rows, count(DISTINCT d.player_id) AS player_count,
       sum(pts)::BIGINT AS total_points
FROM game_details d
LEFT JOIN (SELECT DISTINCT * FROM games) g USING (game_id)
LEFT JOIN ruling r ON r.player_id = d.player_id AND r.season = g.season
GROUP BY ALL
"""

PLAYER_GROWTH_ACCOUNTING = f"""
WITH {LEDGER}
SELECT year,
       count(*) FILTER (yearly_active_state = 'New') AS new_players,
       count(*) FILTER (yearly_active_state = 'Continued Playing') AS continued,
       count(*) FILTER (yearly_active_state = 'Retired') AS retired,
       count(*) FILTER (yearly_active_state = 'Returned from Retirement') AS returned,
       count(*) FILTER (yearly_active_state = 'Stayed Retired') AS stayed_retired,
       count(*) FILTER (yearly_active_state = 'Stale') AS stale,
       (SELECT count(*) FROM flags WHERE flag AND season = year) AS active,
       continued / nullif((SELECT count(*) FROM flags WHERE flag AND season = year - 1), 0)
           AS retention
FROM ledger GROUP BY year
"""

PLAYER_COHORT_RETENTION = f"""
WITH {_FLAGS},
played AS (
    SELECT min(season) OVER career AS cohort_year, season - cohort_year AS years_since,
           row_number() OVER career - 1 = years_since AS is_unbroken
    FROM flags WHERE flag WINDOW career AS (PARTITION BY player_name ORDER BY season)
),
cohorts AS (
    SELECT cohort_year, count(*) AS cohort_size FROM played WHERE years_since = 0 GROUP BY 1
)
SELECT cohort_year, years_since, cohort_size, count(is_unbroken) AS active,
       count(*) FILTER (is_unbroken) AS unbroken, active / cohort_size AS retention
FROM (SELECT *, unnest(range(0, 2023 - cohort_year))::INT AS years_since FROM cohorts)
LEFT JOIN played USING (cohort_year, years_since)
GROUP BY cohort_year, years_since, cohort_size
"""

PLAYER_CAREER_SURVIVAL = f"""
WITH {_FLAGS},
careers AS (
    SELECT max(season) - min(season) + 1 AS span, max(season) < 2022 AS is_over
    FROM flags WHERE flag GROUP BY player_name HAVING min(season) > 1996
),
life_table AS (
    SELECT n::INT AS seasons, count(*) AS at_risk, count(*) FILTER (span = n AND is_over) AS ended,
           count(*) FILTER (span = n AND NOT is_over) AS still_playing
    FROM careers JOIN range(1, 28) AS lengths(n) ON n <= span GROUP BY n
)
SELECT *, product(1 - ended / at_risk) OVER (ORDER BY seasons) AS survival FROM life_table
"""

PLAYER_COMEBACKS = f"""
WITH {LEDGER}
SELECT player_name, year AS season, year - max(f.season) FILTER (f.season < year) - 1
           AS seasons_missed,
       (count(*) FILTER (f.season < year))::INT AS seasons_before,
       (count(*) FILTER (f.season >= year))::INT AS seasons_after
FROM ledger JOIN flags f USING (player_name)
WHERE yearly_active_state = 'Returned from Retirement' AND flag GROUP BY player_name, year
"""

ROSTER_TURNOVER = """
WITH spots AS (
    SELECT DISTINCT player_id, team_id, season FROM player_seasons
    WHERE team_id IS NOT NULL AND season IS NOT NULL
),
arrivals AS (
    SELECT s.team_id, s.season,
           CASE WHEN bool_or(e.team_id = s.team_id AND e.season = s.season - 1) THEN 'stayed'
                WHEN bool_or(e.team_id = s.team_id) THEN 'returned'
                WHEN count(e.season) > 0 THEN 'transferred' ELSE 'debut' END AS kind
    FROM spots s LEFT JOIN spots e ON e.player_id = s.player_id AND e.season < s.season
    GROUP BY s.player_id, s.team_id, s.season
),
leavers AS (SELECT player_id, team_id, season + 1 AS season FROM spots EXCEPT SELECT * FROM spots)
SELECT team_id, season, count(*) AS roster_size, count(*) FILTER (kind = 'stayed') AS stayed,
       count(*) FILTER (kind = 'returned') AS returned,
       count(*) FILTER (kind = 'transferred') AS transferred,
       count(*) FILTER (kind = 'debut') AS debuts,
       (SELECT count(*) FROM leavers l WHERE l.team_id = a.team_id AND l.season = a.season)
           AS departed
FROM arrivals a GROUP BY team_id, season
"""

_NAME = r"trim(regexp_replace(lower(nfc_normalize(player_name)), '[ \x{00a0}]+', ' ', 'g'), ' ')"

PLAYER_NAME_LINKAGE = f"""
WITH spellings AS (
    SELECT DISTINCT player_name, {_NAME} AS name FROM players WHERE player_name IS NOT NULL
),
bearers AS (SELECT DISTINCT player_id, {_NAME} AS name FROM player_seasons),
pairs AS (
    SELECT s.player_name, b.player_id, count(DISTINCT r.season) AS shared
    FROM spellings s JOIN bearers b USING (name)
    LEFT JOIN players p ON p.player_name = s.player_name AND p.is_active
    LEFT JOIN player_seasons r ON r.player_id = b.player_id AND r.season = p.current_season
    GROUP BY ALL
)
SELECT player_name, count(pairs.player_id) AS candidates,
       first(pairs.player_id ORDER BY shared DESC, pairs.player_id) AS player_id,
       max(shared) AS shared_seasons
FROM spellings LEFT JOIN pairs USING (player_name) GROUP BY player_name
"""
