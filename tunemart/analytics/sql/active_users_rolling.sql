-- uses: plays
WITH visits AS (
    SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day,
           CAST(min(start_time) OVER (PARTITION BY user_id) AS DATE) AS first_day
    FROM plays
)
SELECT play_date, count(DISTINCT user_id) FILTER (day = play_date) AS users_1d,
       count(DISTINCT user_id) FILTER (day > play_date - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = play_date) AS new_users
FROM (SELECT DISTINCT day AS play_date FROM visits)
JOIN visits ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
