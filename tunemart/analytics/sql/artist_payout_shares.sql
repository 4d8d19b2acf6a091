WITH paid AS (
    SELECT CAST(date_trunc('month', start_time) AS DATE) AS month_start, user_id, artist_id,
           count(*) OVER (PARTITION BY month_start, user_id) AS own_plays,
           count(*) OVER (PARTITION BY month_start) AS all_plays,
           count(DISTINCT user_id) OVER (PARTITION BY month_start) AS units
    FROM stored_songplays
    WHERE level = 'paid'
)
SELECT month_start, artist_id, name AS artist_name, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       units * count(*) / all_plays AS pooled_units, fsum(1 / own_plays) AS listener_units
FROM paid
LEFT JOIN stored_artists USING (artist_id)
GROUP BY month_start, artist_id, name, units, all_plays
