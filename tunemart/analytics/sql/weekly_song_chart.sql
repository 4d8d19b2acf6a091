WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, listeners DESC, song_id) AS place
    FROM (
        SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays,
               count(DISTINCT user_id) AS listeners
        FROM stored_songplays
        GROUP BY ALL
    )
)
SELECT c.week_start, c.place, c.song_id, s.title, c.plays, c.listeners, p.place AS previous_place
FROM placed c
LEFT JOIN placed p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
LEFT JOIN stored_songs s ON s.song_id = c.song_id
WHERE c.place <= 20
