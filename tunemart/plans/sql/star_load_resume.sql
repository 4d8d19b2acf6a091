-- uses: new_artists, new_songs, new_users, new_time, new_facts
SELECT 'artists' AS table_name, 1 AS committed_run, count(*) AS row_count FROM new_artists
UNION ALL SELECT 'songs', 1, count(*) FROM new_songs
UNION ALL SELECT 'users', 1, count(*) FROM new_users
UNION ALL SELECT 'time', 2, count(*) FROM new_time
UNION ALL SELECT 'songplays', 2, count(*) FROM new_facts
