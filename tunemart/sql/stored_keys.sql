-- Every dimension row's key, as text.
SELECT 'users' AS entity, CAST(user_id AS VARCHAR) AS key FROM stored_users
UNION ALL SELECT 'songs', song_id FROM stored_songs
UNION ALL SELECT 'artists', artist_id FROM stored_artists
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S') FROM stored_time
