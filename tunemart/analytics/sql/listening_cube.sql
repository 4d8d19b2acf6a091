SELECT grouping(weekday, hour, level, gender) AS rolled_up, weekday, hour, level, gender, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, CAST(coalesce(sum(duration), 0) AS DECIMAL(28, 5)) AS seconds
FROM (
    SELECT isodow(start_time) <= 5 AS weekday, hour(start_time) AS hour, f.level, gender, user_id, duration
    FROM stored_songplays f
    LEFT JOIN stored_users USING (user_id)
    LEFT JOIN stored_songs USING (song_id)
)
GROUP BY CUBE (weekday, hour, level, gender)
HAVING count(*) > 0
