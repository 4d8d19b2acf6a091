-- uses: plays
WITH weeks AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM plays)
)
SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY cohort_week) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
