SELECT from_song_id, song_id AS to_song_id, count(*) AS transitions, count(DISTINCT user_id) AS listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY from_song_id) AS probability
FROM (
    SELECT *, lag(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time, songplay_id) AS from_song_id
    FROM stored_songplays
    WHERE session_id IS NOT NULL
)
WHERE from_song_id <> song_id
GROUP BY from_song_id, song_id
