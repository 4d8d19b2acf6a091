SELECT u.user_id, u.level, count(f.songplay_id) AS plays, count(DISTINCT f.song_id) AS songs,
       count(DISTINCT f.artist_id) AS artists, count(DISTINCT CAST(f.start_time AS DATE)) AS active_days,
       CAST(coalesce(sum(s.duration), 0) AS DECIMAL(28, 5)) AS seconds,
       min(f.start_time) AS first_played, max(f.start_time) AS last_played,
       first(f.artist_id ORDER BY f.artist_plays DESC, f.artist_id) AS top_artist_id
FROM stored_users u
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY user_id, artist_id) AS artist_plays FROM stored_songplays) f
    ON f.user_id = u.user_id
LEFT JOIN stored_songs s ON s.song_id = f.song_id
GROUP BY u.user_id, u.level
