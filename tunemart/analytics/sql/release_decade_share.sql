SELECT *, plays / sum(plays) OVER (PARTITION BY month_start) AS share
FROM (
    SELECT CAST(date_trunc('month', start_time) AS DATE) AS month_start,
           CASE WHEN year > 0 THEN year // 10 * 10 END AS decade, count(*) AS plays, count(DISTINCT song_id) AS songs
    FROM stored_songplays
    LEFT JOIN stored_songs USING (song_id)
    GROUP BY ALL
)
