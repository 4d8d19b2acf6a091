-- uses: fitting_plays, fitting_songs
SELECT 'artists' AS table_name, count(DISTINCT artist_id) AS row_count FROM fitting_songs
UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM fitting_songs
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM fitting_plays
UNION ALL SELECT 'time', count(DISTINCT start_time) FROM fitting_plays
UNION ALL SELECT 'songplays', count(*) FROM fitting_plays JOIN fitting_songs ON song = title AND artist = artist_name
UNION ALL SELECT 'song_staging_quarantine', count(reason) FROM screened_songs
UNION ALL SELECT 'log_staging_quarantine', count(reason) FROM screened_lines
UNION ALL SELECT 'rejected_staged_songs', count(*) FROM staged_songs ANTI JOIN fitting_songs USING (file_path)
UNION ALL SELECT 'rejected_staged_plays', count(*) FROM staged_plays ANTI JOIN fitting_plays USING (file_path, line_no)
