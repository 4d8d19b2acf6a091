SELECT f.songplay_id, f.start_time, f.user_id, f.level, f.song_id, f.artist_id, u.gender, u.level AS user_level,
       s.title, s.duration, s.year AS song_year, a.name AS artist_name, a.location AS artist_location,
       t.hour, t.week, t.weekday
FROM stored_songplays f
LEFT JOIN stored_users u ON u.user_id = f.user_id
LEFT JOIN stored_songs s ON s.song_id = f.song_id
LEFT JOIN stored_artists a ON a.artist_id = f.artist_id
LEFT JOIN (SELECT DISTINCT * FROM stored_time) t ON t.start_time = f.start_time
