-- Every foreign key value, as text, with the row that holds it.
SELECT 'songplays' AS child_table, CAST(songplay_id AS VARCHAR) AS child_key,
       unnest(['start_time', 'user_id', 'song_id', 'artist_id']) AS column_name,
       unnest(['time', 'users', 'songs', 'artists']) AS entity,
       unnest([strftime(start_time, '%Y-%m-%d %H:%M:%S'), CAST(user_id AS VARCHAR), song_id, artist_id]) AS key
FROM stored_songplays
UNION ALL
SELECT 'songs', song_id, 'artist_id', 'artists', artist_id FROM stored_songs WHERE artist_id IS NOT NULL
