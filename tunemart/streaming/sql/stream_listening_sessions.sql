-- uses: plays
WITH marked AS (
    SELECT user_id, start_time,
           coalesce(start_time >= lag(start_time) OVER in_order + INTERVAL 1800 SECOND, true) AS opens
    FROM plays
    WINDOW in_order AS (PARTITION BY user_id ORDER BY start_time)
)
SELECT user_id, min(start_time) AS first_played, max(start_time) AS last_played, count(*) AS plays
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY start_time) AS session_no FROM marked)
GROUP BY user_id, session_no
