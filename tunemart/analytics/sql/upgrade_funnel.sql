-- uses: user_events
WITH first_step AS (
    SELECT user_id, min(ts) AS t1 FROM user_events WHERE page = 'NextSong' AND level = 'free' GROUP BY user_id
), second_step AS (
    SELECT user_id, min(ts) AS t2 FROM user_events JOIN first_step USING (user_id)
    WHERE page = 'Plans' AND ts > t1 GROUP BY user_id
), third_step AS (
    SELECT user_id, min(ts) AS t3 FROM user_events JOIN second_step USING (user_id)
    WHERE page = 'Subscribe' AND ts > t2 GROUP BY user_id
)
SELECT CAST(date_trunc('week', make_timestamp(t1 * 1000)) AS DATE) AS week_start, count(t1) AS listened,
       count(t2) AS saw_plans, count(t3) AS subscribed, avg(t3 - t1) / 3600000 AS mean_hours
FROM first_step
LEFT JOIN second_step USING (user_id)
LEFT JOIN third_step USING (user_id)
GROUP BY week_start
