"""DuckDB reference queries for the film jobs, using different algorithms from the Spark code."""

_BAND = """CASE WHEN {0} > 8 THEN 'star' WHEN {0} > 7 THEN 'good'
                WHEN {0} > 6 THEN 'average' WHEN {0} IS NOT NULL THEN 'bad' END"""

# Snapshots use a range join with the calendar; versions use gaps-and-islands grouping.
WAREHOUSE = f"""
credits AS (
    SELECT * FROM actor_films WHERE actorid IS NOT NULL AND year BETWEEN 1970 AND 2021
),
actor_years AS (
    SELECT actorid, year, max(actor) AS actor, count(*) AS film_count,
           string_agg(filmid, ',' ORDER BY filmid) AS film_ids,
           sum(votes)::BIGINT AS total_votes, avg(rating::DOUBLE) AS avg_rating
    FROM actor_films WHERE actorid IS NOT NULL AND year IS NOT NULL
    GROUP BY actorid, year
),
snapshots AS (
    SELECT actorid, calendar.y::INT AS current_year,
           arg_max(actor, year) FILTER (actor IS NOT NULL) AS actor,
           arg_max({_BAND.format("avg_rating")}, year) FILTER (avg_rating IS NOT NULL)
               AS quality_class,
           bool_or(year = calendar.y) AS is_active,
           sum(film_count)::BIGINT AS film_count,
           coalesce(string_agg(film_ids, ',' ORDER BY year), '') AS film_ids,
           sum(total_votes)::BIGINT AS total_votes
    FROM actor_years JOIN range(1970, 2022) AS calendar(y) ON year BETWEEN 1970 AND calendar.y
    GROUP BY actorid, calendar.y
),
versions AS (
    SELECT actorid, max(actor) AS actor, quality_class, is_active,
           min(current_year) AS start_year, max(current_year) AS end_year
    FROM (
        SELECT *, current_year - row_number() OVER (
            PARTITION BY actorid, quality_class, is_active ORDER BY current_year) AS island
        FROM snapshots
    )
    GROUP BY actorid, quality_class, is_active, island
)"""

ACTOR_YEAR_COMPRESS = f"""
WITH {WAREHOUSE}
SELECT * REPLACE (coalesce(film_ids, '') AS film_ids), {_BAND.format("avg_rating")} AS quality_class
FROM actor_years
"""

ACTORS_BACKFILL = f"WITH {WAREHOUSE} SELECT * FROM snapshots"
ACTORS_SEED_LOAD = f"{ACTORS_BACKFILL} WHERE current_year = 1970"
ACTORS_YEARLY_LOAD = f"{ACTORS_BACKFILL} WHERE current_year = 2021"

ACTORS_FILMS_UNNEST = f"""
WITH {WAREHOUSE}
SELECT actorid,
       (row_number() OVER (PARTITION BY actorid ORDER BY year, filmid, film, votes, rating))::INT
           AS entry_no,
       film, filmid AS film_id, votes, rating
FROM credits
"""

ACTORS_LATE_RESTATEMENT = f"""
WITH rebuilt AS ({ACTORS_BACKFILL}),
punctual AS (SELECT * FROM actor_films WHERE loaded_at < TIMESTAMP '2022-01-01'),
earlier AS (WITH actor_films AS (SELECT * FROM punctual), {WAREHOUSE} SELECT * FROM snapshots)
SELECT n.actorid, n.current_year,
       o.film_count AS old_film_count, n.film_count AS new_film_count,
       o.quality_class AS old_quality_class, n.quality_class AS new_quality_class,
       o.is_active AS old_is_active, n.is_active AS new_is_active
FROM rebuilt n LEFT JOIN earlier o USING (actorid, current_year)
WHERE EXISTS (
    SELECT 1 FROM actor_films late
    WHERE late.actorid = n.actorid AND late.year BETWEEN 1970 AND n.current_year
      AND late.loaded_at >= TIMESTAMP '2022-01-01'
)
"""

FILM_WAREHOUSE_RUN = f"""
WITH {WAREHOUSE}
SELECT y::INT AS current_year,
       (SELECT count(*) FROM snapshots s WHERE s.current_year = y) AS actors,
       (SELECT count(*) FROM snapshots s WHERE s.current_year = y AND is_active) AS active_actors,
       (SELECT count(*) FROM credits WHERE year <= y) AS film_entries,
       (SELECT count(*) FROM versions WHERE start_year <= y) AS versions,
       (SELECT count(*) FROM versions WHERE start_year = y) AS opened_versions
FROM range(2017, 2022) AS calendar(y)
"""

ACTORS_SCD_BACKFILL = f"WITH {WAREHOUSE} SELECT *, 2021 AS current_year FROM versions"

ACTORS_SCD_INCREMENT = f"""
WITH {WAREHOUSE}
SELECT *, 2021 AS current_year,
       CASE WHEN end_year < 2020 THEN 'historical'
            WHEN end_year = 2020 THEN 'closed'
            WHEN start_year < 2021 THEN 'extended'
            WHEN start_year = min(start_year) OVER (PARTITION BY actorid) THEN 'new'
            ELSE 'changed' END AS change_kind
FROM versions
"""

ACTORS_SCD_CHANGE_FEED = f"""
WITH {WAREHOUSE}
SELECT n.actorid, n.actor, n.quality_class, n.is_active, n.end_year, o.start_year AS old_start_year,
       o.quality_class AS old_quality_class, o.is_active AS old_is_active
FROM versions n LEFT JOIN versions o ON o.actorid = n.actorid AND o.end_year = 2020
WHERE n.start_year = 2021
"""

ACTORS_SCD_DELTA = f"""
SELECT * EXCLUDE (current_year) FROM ({ACTORS_SCD_INCREMENT}) WHERE change_kind <> 'historical'
"""

ACTOR_CHANGE_RUNS = f"""
WITH {WAREHOUSE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY actorid ORDER BY start_year) - 1 AS run FROM versions
)
SELECT s.actorid, s.current_year, s.quality_class, s.is_active,
       p.quality_class AS previous_quality_class, p.is_active AS previous_is_active,
       (run > 0 AND s.current_year = start_year)::INT AS change_indicator, run AS streak_identifier
FROM snapshots s
JOIN numbered v ON v.actorid = s.actorid AND s.current_year BETWEEN start_year AND end_year
LEFT JOIN snapshots p ON p.actorid = s.actorid AND p.current_year = s.current_year - 1
"""

ACTORS_COMPRESSED_EXPORT = f"""
WITH {WAREHOUSE},
titles AS (
    SELECT actorid, count(*) - count(film) AS null_titles,
           coalesce(sum(length(film)), 0)::BIGINT AS title_chars
    FROM credits GROUP BY actorid
)
SELECT actorid, actor, quality_class, is_active, film_count, null_titles, title_chars, total_votes
FROM snapshots JOIN titles USING (actorid) WHERE current_year = 2021
"""

ACTORS_SCD_ORDERED_EXPORT = f"""
WITH {WAREHOUSE}
SELECT row_number() OVER (ORDER BY actorid, start_year) AS row_no, * EXCLUDE (actor) FROM versions
"""

ACTOR_FILMS_MERGE_CHANGES = """
WITH base AS (
    SELECT * FROM actor_films WHERE actorid IS NOT NULL AND filmid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY actorid, filmid
        ORDER BY loaded_at DESC, votes DESC NULLS LAST, rating DESC NULLS LAST,
                 year DESC NULLS LAST, film DESC NULLS LAST, actor DESC NULLS LAST) = 1
),
edits AS (
    SELECT * FROM actor_film_changes
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY actorid, filmid ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT actorid, filmid, actor, film, year, votes, rating, 'kept' AS origin
FROM base ANTI JOIN edits USING (actorid, filmid)
UNION ALL
SELECT e.actorid, e.filmid, e.actor, e.film, e.year, e.votes, e.rating,
       CASE WHEN b.actorid IS NULL THEN 'inserted' ELSE 'updated' END
FROM edits e LEFT JOIN base b USING (actorid, filmid) WHERE op = 'upsert'
"""

_SNAPSHOTS_TO_2022 = WAREHOUSE.replace("range(1970, 2022)", "range(1970, 2023)")
ACTORS_SCD_FROM_SNAPSHOTS = f"""
SELECT *, row_number() OVER (PARTITION BY actorid, current_year ORDER BY start_year) - 1
           AS streak_identifier
FROM (
    ({ACTORS_SCD_BACKFILL})
    UNION ALL (WITH {_SNAPSHOTS_TO_2022} SELECT *, 2022 AS current_year FROM versions)
)
"""

FILM_CORRECTIONS_RUN = f"""
WITH no_changes AS (SELECT * FROM actor_film_changes WHERE false),
starting AS (
    WITH actor_film_changes AS (SELECT * FROM no_changes)
    SELECT * FROM ({ACTOR_FILMS_MERGE_CHANGES})
),
corrected AS ({ACTOR_FILMS_MERGE_CHANGES}),
o AS (WITH actor_films AS (SELECT * FROM starting), {WAREHOUSE} SELECT * FROM versions),
n AS (WITH actor_films AS (SELECT * FROM corrected), {WAREHOUSE} SELECT * FROM versions)
SELECT actorid, start_year,
       CASE WHEN o.end_year IS NULL THEN 'inserted' WHEN n.end_year IS NULL THEN 'deleted'
            ELSE 'updated' END AS change_kind,
       o.end_year AS old_end_year, n.end_year AS new_end_year,
       o.quality_class AS old_quality_class, n.quality_class AS new_quality_class,
       o.is_active AS old_is_active, n.is_active AS new_is_active
FROM o FULL JOIN n USING (actorid, start_year)
WHERE (o.end_year, o.quality_class, o.is_active)
    IS DISTINCT FROM (n.end_year, n.quality_class, n.is_active)
"""

FILM_STAR_SCHEMA_LOAD = f"""
WITH {WAREHOUSE},
keyed AS (SELECT *, row_number() OVER (ORDER BY start_year, actorid) AS actor_key FROM versions),
films AS (
    SELECT filmid, row_number() OVER (ORDER BY min(year), filmid) AS film_key
    FROM credits WHERE filmid IS NOT NULL GROUP BY filmid
)
SELECT actor_key, coalesce(film_key, 0) AS film_key, c.actorid, filmid, year, votes, rating,
       quality_class, start_year, end_year
FROM credits c
LEFT JOIN films USING (filmid)
JOIN keyed v ON v.actorid = c.actorid AND year BETWEEN start_year AND end_year
"""

# Rebuild the full history for each system-time year, then merge runs with gaps-and-islands.
ACTORS_BITEMPORAL_HISTORY = f"""
WITH known_years AS (
    SELECT actorid, k, year, avg(rating::DOUBLE) AS mean
    FROM actor_films JOIN range(1970, 2024) AS knowledge(k) ON greatest(year, year(loaded_at)) <= k
    WHERE actorid IS NOT NULL AND year BETWEEN 1970 AND 2021 GROUP BY ALL
),
known_snapshots AS (
    SELECT actorid, k, y, bool_or(year = y) AS is_active,
           arg_max({_BAND.format("mean")}, year) FILTER (mean IS NOT NULL) AS quality_class
    FROM (SELECT *, unnest(generate_series(year, least(k, 2021))) AS y FROM known_years)
    GROUP BY ALL
),
believed AS (
    SELECT actorid, k, quality_class, is_active, min(y)::INT AS start_year,
           nullif(max(y), least(k, 2021))::INT AS end_year
    FROM (
        SELECT *, y - row_number() OVER (
            PARTITION BY actorid, k, quality_class, is_active ORDER BY y) AS island
        FROM known_snapshots
    )
    GROUP BY actorid, k, quality_class, is_active, island
)
SELECT actorid, start_year, end_year, quality_class, is_active,
       min(k)::INT AS known_from, max(k)::INT AS known_to
FROM (
    SELECT *, k - row_number() OVER (
        PARTITION BY actorid, start_year, end_year, quality_class, is_active ORDER BY k) AS island
    FROM believed
)
GROUP BY actorid, start_year, end_year, quality_class, is_active, island
"""

QUALITY_CLASS_CENSUS = f"""
WITH {WAREHOUSE},
debuts AS (SELECT actorid, min(year) AS debut FROM credits GROUP BY actorid)
SELECT current_year, s.quality_class, s.is_active, count(*) AS actors,
       count(*) FILTER (start_year = current_year) AS entered,
       count(*) FILTER (debut = current_year) AS debuts,
       avg(current_year - start_year + 1) AS mean_years_held
FROM snapshots s
JOIN debuts USING (actorid)
JOIN versions v ON v.actorid = s.actorid AND current_year BETWEEN start_year AND end_year
GROUP BY ALL
"""

QUALITY_CLASS_TRANSITIONS = f"""
WITH {WAREHOUSE}
SELECT a.quality_class AS from_class, a.is_active AS from_active,
       b.quality_class AS to_class, b.is_active AS to_active, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.quality_class, a.is_active) AS share,
       avg(b.start_year - a.start_year) AS mean_years, max(b.start_year - a.start_year) AS max_years
FROM versions a JOIN versions b ON b.actorid = a.actorid AND b.start_year = a.end_year + 1
GROUP BY 1, 2, 3, 4
"""

QUALITY_CLASS_FORECAST = f"""
WITH RECURSIVE {WAREHOUSE},
states AS (SELECT *, concat(quality_class, '/', is_active) AS state FROM snapshots),
shares AS (
    SELECT a.state AS source, b.state AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS share
    FROM states a JOIN states b ON b.actorid = a.actorid AND b.current_year = a.current_year + 1
    GROUP BY 1, 2
),
mix AS (
    SELECT 2021 AS y, state, count(*)::DOUBLE AS actors
    FROM states WHERE current_year = 2021 GROUP BY state
    UNION ALL
    SELECT y + 1, coalesce(target, state), sum(actors * coalesce(share, 1))
    FROM mix LEFT JOIN shares ON source = state WHERE y < 2031 GROUP BY 1, 2
),
wanted AS (
    SELECT *, unnest(range(2022, 2032))::INT AS y
    FROM (SELECT DISTINCT state, quality_class, is_active FROM states)
)
SELECT y AS forecast_year, quality_class, is_active, coalesce(actors, 0) AS expected_actors
FROM wanted LEFT JOIN mix USING (y, state)
"""

ACTOR_CAREER_SUMMARY = f"""
WITH {WAREHOUSE},
breaks AS (
    SELECT actorid, count(*) AS breaks, max(end_year - start_year + 1) AS longest
    FROM versions WHERE NOT is_active AND end_year < 2021 GROUP BY actorid
)
SELECT actorid, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS active_years, coalesce(max(breaks), 0) AS comebacks,
       coalesce(max(longest), 0) AS longest_break, count(*) AS film_count,
       first(filmid ORDER BY rating DESC, votes DESC NULLS LAST, filmid)
           FILTER (filmid IS NOT NULL AND rating IS NOT NULL) AS best_film_id,
       sum(rating::DOUBLE * votes) FILTER (votes > 0)
           / sum(votes) FILTER (votes > 0 AND rating IS NOT NULL) AS weighted_rating
FROM credits LEFT JOIN breaks USING (actorid) GROUP BY actorid
"""

FILM_CAST_PRIOR_CLASS = f"""
WITH {WAREHOUSE}
SELECT filmid, year, count(*) AS cast_size,
       count(*) FILTER (quality_class = 'star') AS stars,
       count(*) FILTER (quality_class = 'good') AS good,
       count(*) FILTER (quality_class = 'average') AS average,
       count(*) FILTER (quality_class = 'bad') AS bad,
       count(s.actorid) - count(quality_class) AS unrated,
       count(*) - count(s.actorid) AS debuts,
       count(*) FILTER (NOT is_active) AS comebacks
FROM (SELECT DISTINCT filmid, year, actorid FROM credits WHERE filmid IS NOT NULL) c
LEFT JOIN snapshots s ON s.actorid = c.actorid AND s.current_year = c.year - 1
GROUP BY filmid, year
"""

_CASTS = """
casts AS (
    SELECT DISTINCT actorid, filmid FROM actor_films
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL
),
costars AS (
    SELECT DISTINCT a.actorid AS one, b.actorid AS other FROM casts a JOIN casts b USING (filmid)
)"""

COSTAR_COMPONENTS = f"""
WITH RECURSIVE {_CASTS},
reach(actorid, origin) AS (
    SELECT one, one FROM costars GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin FROM reach JOIN costars ON one = actorid WHERE other > origin
),
circles AS (SELECT actorid, min(origin) AS circle_id FROM reach GROUP BY actorid),
sizes AS (
    SELECT circle_id, count(DISTINCT actorid) AS circle_actors,
           count(DISTINCT filmid) AS circle_films
    FROM circles JOIN casts USING (actorid) GROUP BY circle_id
)
SELECT actorid, circle_id, circle_actors, circle_films FROM circles JOIN sizes USING (circle_id)
"""

# Each iteration contains all visited actors; the recursion stops when no new actor is reached.
COSTAR_DISTANCE = f"""
WITH RECURSIVE {_CASTS},
source AS (SELECT actorid FROM casts GROUP BY actorid ORDER BY count(*) DESC, actorid LIMIT 1),
reach(step, actorid, distance) AS (
    SELECT 0, actorid, 0 FROM source
    UNION ALL
    SELECT step + 1, other, min(distance + (other <> one)::INT)
    FROM (SELECT * FROM reach QUALIFY max(distance) OVER () = step) JOIN costars ON one = actorid
    GROUP BY 1, 2
),
reached AS (SELECT actorid, min(distance) AS distance FROM reach GROUP BY actorid)
SELECT one AS actorid, (SELECT actorid FROM source) AS source_actorid, own.distance,
       min(other) FILTER (near.distance = own.distance - 1) AS via_actorid
FROM costars
LEFT JOIN reached own ON own.actorid = one
LEFT JOIN reached near ON near.actorid = other
GROUP BY one, own.distance
"""

INVALID_CHANGES = """
SELECT * FROM actor_film_changes
WHERE actorid IS NULL OR filmid IS NULL OR coalesce(op, '') NOT IN ('upsert', 'delete')
"""

# Baselines for the sketch-based queries: exact counts and the raw values behind the quantiles.
EXACT_CUMULATIVE_ACTORS = """
SELECT y AS year, count(actorid) FILTER (f.year = y) AS credit_rows,
       count(DISTINCT actorid) FILTER (f.year = y) AS actors_in_year,
       count(DISTINCT actorid) FILTER (f.year > y - 5) AS actors_last_5_years,
       count(DISTINCT actorid) AS actors_so_far
FROM range(1970, 2022) calendar(y) LEFT JOIN actor_films f ON f.year BETWEEN 1970 AND y
GROUP BY y
"""

VOTES_BY_BAND = f"""
SELECT year, {_BAND.format("rating")} AS quality_class, list(votes) AS all_votes
FROM actor_films WHERE year IS NOT NULL AND votes IS NOT NULL GROUP BY ALL
"""
