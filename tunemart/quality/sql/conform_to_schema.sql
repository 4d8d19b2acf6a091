-- uses: song_problems, play_problems
SELECT 'log_events' AS source_table, * FROM play_problems WHERE problem IS NOT NULL
UNION ALL
SELECT 'song_records', file_path, 1, column_name, problem FROM song_problems WHERE problem IS NOT NULL
