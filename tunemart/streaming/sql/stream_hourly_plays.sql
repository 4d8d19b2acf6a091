-- uses: plays
SELECT date_trunc('hour', start_time) AS hour_start, nullif(level, '') AS level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM plays
GROUP BY ALL
