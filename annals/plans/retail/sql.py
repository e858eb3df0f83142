"""DuckDB reference SQL for the retail queries, using different algorithms from the Spark jobs."""

CUSTOMER_TIER_HISTORY = """
WITH spending AS (
    SELECT o_custkey AS c_custkey, year(o_orderdate) AS year, sum(price) AS total, count(price) AS n
    FROM (SELECT *, try_cast(o_totalprice::VARCHAR AS DECIMAL(38, 2)) AS price FROM orders)
    GROUP BY ALL
),
snapshots AS (
    SELECT c_custkey, y::INT AS y, bool_or(year = calendar.y) AS is_active,
           arg_max(CASE WHEN total > 400000 * n THEN 'star' WHEN total > 350000 * n THEN 'good'
                        WHEN total > 300000 * n THEN 'average' ELSE 'bad' END, year)
               FILTER (n > 0) AS tier
    FROM spending JOIN range(1995, 2002) AS calendar(y) ON year BETWEEN 1995 AND y
    GROUP BY c_custkey, calendar.y
),
islands AS (
    SELECT *, y - row_number() OVER (PARTITION BY c_custkey, tier, is_active ORDER BY y) AS island
    FROM snapshots
)
SELECT c_custkey, c_name, tier, is_active, min(y) AS start_year, max(y) AS end_year
FROM islands JOIN customer USING (c_custkey) GROUP BY c_custkey, c_name, tier, is_active, island
"""

USER_DAILY_STATES = """
WITH active AS (
    SELECT DISTINCT user_id, ts::DATE AS seen FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS activity_date
    FROM active
)
SELECT user_id, activity_date,
       CASE WHEN min(seen) = activity_date THEN 'new'
            WHEN max(seen) = activity_date
                THEN if(bool_or(seen = activity_date - 1), 'retained', 'returned')
            ELSE if(max(seen) = activity_date - 1, 'churned', 'dormant') END AS daily_state,
       min(seen) AS first_active_date, max(seen) AS last_active_date, count(*) AS days_active,
       count(*) FILTER (seen > activity_date - 7) AS days_active_last_7
FROM active JOIN calendar ON seen <= activity_date GROUP BY user_id, activity_date
"""
